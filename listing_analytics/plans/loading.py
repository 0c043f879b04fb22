"""Loading numbered listing files into the text table one after another.

Each file is one Spark job: its rows are cast to text, checked, reduced to
the first row per VIN, and appended if the VIN is new.  A progress folder
records every completed file, so a stopped load resumes at the first file
not yet completed and reloading a file can never add a VIN twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.text import features_text
from listing_analytics.operators import tables
from listing_analytics.plans import pricing
from listing_analytics.schema import RAW_FEATURES
from listing_analytics.sources.files import file_number
from listing_analytics.streaming.batches import batch_output, complete_batches, read_batches


def listing_file_reader(listings: DataFrame, numbers: Iterable[int], staging: str) -> Callable[[int], DataFrame]:
    """Rows of file N of a listings table, told apart by ``source_file``, without the unused columns.

    The chosen files' rows are staged once under `staging`, partitioned by
    file number, so each later turn reads only its own partition instead of
    scanning the whole table again.
    """
    wanted = sorted(set(numbers))
    numbered = tables.drop_unused_columns(listings).withColumn("file_no", file_number(F.col("source_file")))
    numbered.where(F.col("file_no").isin(wanted)).write.partitionBy("file_no").parquet(staging)
    staged = listings.sparkSession.read.schema(numbered.schema).parquet(staging)

    def read(n: int) -> DataFrame:
        return staged.where(F.col("file_no") == n)

    return read


def completed_files(spark: SparkSession, progress: str) -> set[int]:
    """File numbers a previous run recorded as completed."""
    try:
        return {r["file_no"] for r in spark.read.parquet(progress).select("file_no").distinct().collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise


def load_files_in_turn(
    spark: SparkSession,
    read_file: Callable[[int], DataFrame],
    numbers: Iterable[int],
    folder: str,
    table: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load files in increasing number into the text table under `folder`.

    `read_file(n)` returns the raw rows of file n.  `table` names the
    catalog table (created under `folder` on first use); pass the same
    folder and table to resume.  `stop_after` ends the run after that many
    files, as an interrupted load would.  Returns the stored table, with
    ``file_no`` of the file that stored each VIN.
    """
    table = table or f"listing_files_{hashlib.sha1(folder.encode('utf-8')).hexdigest()[:12]}"
    progress = f"{folder}/completed_files"
    tables.ensure_table(spark, table, f"{folder}/table")
    done = completed_files(spark, progress)
    loaded = 0
    for n in sorted(set(numbers)):
        if n in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        raw = read_file(n)
        rows = tables.as_text(tables.drop_unused_columns(raw.drop("file_no"))).withColumn("file_no", F.lit(n))
        attempt = uuid.uuid4().hex[:12]
        tables.store_text_rows(spark, rows, table, f"{folder}/table", f"{folder}/checked/file_no={n}/attempt={attempt}")
        spark.createDataFrame([(n,)], "file_no int").write.mode("append").parquet(progress)
        loaded += 1
    return spark.table(table)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the load set aside, with their reason, once per file.

    A file reloaded after a stop writes a second attempt; only the first
    committed attempt of each file is kept.
    """
    checked = f"{folder}/checked"
    rows = spark.read.option("basePath", checked).parquet(checked).where(F.col("outcome") != "accepted")
    chosen = rows.groupBy("file_no").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, on=["file_no", "attempt"], how="left_semi").drop("attempt")


def load_and_score_export(spark: SparkSession, export: DataFrame, terms: DataFrame, folder: str, table: str) -> DataFrame:
    """Store an export's new cars in a standing listings table, then append their price predictions to a compact one.

    Both tables lie under `folder`; `table` names the first in the catalog.
    Each call is a run with a number of its own.  Cars that an earlier run has
    stored, but not scored because it stopped between the two tables, are
    scored first.  Loading an export again adds nothing.  Returns the compact
    table, see :func:`compact_predictions`.
    """
    known = tables.ensure_table(spark, table, f"{folder}/table")
    scored = complete_batches(spark, f"{folder}/compact")
    stored = {r["run"] for r in spark.table(table).select("run").distinct().collect()} if known else set()
    run = 1 + max(stored | set(scored), default=0)
    rows = tables.pruned_text_rows(export).withColumn("run", F.lit(run))
    for number in [*sorted(stored - set(scored)), run]:
        if number == run:
            tables.store_text_rows(spark, rows, table, f"{folder}/table", batch_output(f"{folder}/checked", run))
            spark.catalog.refreshTable(table)
        cars = pricing.raw_scored_test_rows(spark.table(table).where(F.col("run") == number), terms)
        compact = cars.select(F.col("prediction").alias("predictions"), "price", features_text(RAW_FEATURES).alias("predictors"))
        compact.write.parquet(batch_output(f"{folder}/compact", number))
    return compact_predictions(spark, folder)


def compact_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The standing compact table: the run that appended a row, its prediction, price and features."""
    return read_batches(spark, f"{folder}/compact").select(F.col("batch").cast("int").alias("run"), "predictions", "price", "predictors")
