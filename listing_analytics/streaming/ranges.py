"""Scaling ranges that follow arriving export files without a second look at earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.schema import SCALED_INPUTS
from listing_analytics.sources.files import file_number
from listing_analytics.streaming.batches import batch_output, file_stream, read_batches, run_until_caught_up

RANGES_DDL = "file_no int, column_name string, min_value double, max_value double"


def _file_ranges(rows: DataFrame) -> DataFrame:
    """(file_no, column_name, min_value, max_value) over the clean rows of each file; nulls for a file without any."""
    clean = clean_listings(rows, "eleven", extra=("file_no",)).select("file_no", *SCALED_INPUTS)
    every = clean.unionByName(rows.select("file_no").distinct(), allowMissingColumns=True)
    wide = every.groupBy("file_no").agg(*[f(c).alias(f"{f.__name__}__{c}") for c in SCALED_INPUTS for f in (F.min, F.max)])
    stacked = ", ".join(f"'{c}', `min__{c}`, `max__{c}`" for c in SCALED_INPUTS)
    return wide.selectExpr("file_no", f"stack({len(SCALED_INPUTS)}, {stacked}) AS (column_name, min_value, max_value)")


def keep_scaling_ranges(spark: SparkSession, source: str, schema, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Process the export files that have arrived in `source`; returns the ranges as they stood after each file.

    A file's rows hold the smallest and largest value of this and all earlier
    files, so the newest ones scale the next batch of listings.  They are kept
    in ``<folder>/ranges``; call again with the same folder to go on after a
    stop.  Files count in the order of their number, those without one last,
    and a number that is already stored is not taken up again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        found = _file_ranges(batch.withColumn("file_no", file_number(F.col("source_file"))))
        known = batch.sparkSession.createDataFrame([], RANGES_DDL)
        if batch_id:  # the first batch has nothing before it
            known = read_batches(batch.sparkSession, f"{folder}/ranges").where(F.col("batch") < batch_id)
        fresh = found.alias("f").join(known.select("file_no").distinct().alias("k"), F.col("f.file_no").eqNullSafe(F.col("k.file_no")), "left_anti")
        before = known.groupBy("column_name").agg(F.min("min_value").alias("low"), F.max("max_value").alias("high"))
        so_far = Window.partitionBy("column_name").orderBy(F.col("file_no").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
        fresh.join(before, "column_name", "left").select(
            "file_no",
            "column_name",
            F.least(F.min("min_value").over(so_far), F.col("low")).alias("min_value"),
            F.greatest(F.max("max_value").over(so_far), F.col("high")).alias("max_value"),
        ).write.parquet(batch_output(f"{folder}/ranges", batch_id))

    run_until_caught_up(file_stream(spark, source, schema, files_per_batch=files_per_batch), process, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/ranges").select("file_no", "column_name", "min_value", "max_value")
