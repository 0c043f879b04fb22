"""CSV exports in which some records have lost or gained a field.

In such a record every value after the gap stands in the wrong column, so a
mileage may pass as a price.  Spark's reader marks records whose number of
fields differs from the header's; they are set aside whole, with their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import parse_double
from listing_analytics.sources.files import read_listings_csv

#: Where the reader puts the text of a malformed record.
RECORD = "__record"


def _n_fields(record: str) -> F.Column:
    """The fields of a CSV record: its commas outside quotes, and one."""
    outside = F.regexp_replace(record, '"[^"]*"', "")
    return F.char_length(outside) - F.char_length(F.replace(outside, F.lit(","))) + 1


def read_marked(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All records of headered CSV files as text columns, with `file_name`, `reason` (ok, too_short, too_long) and, unless ok, `record`."""
    names = read_listings_csv(spark, paths).columns
    schema = ", ".join(f"`{c}` string" for c in [*names, RECORD])
    # Without pruning the reader splits every record in full, which the count of fields needs.
    rows = read_listings_csv(spark, paths, schema=schema, columnNameOfCorruptRecord=RECORD, columnPruning=False)
    reason = F.when(F.col(RECORD).isNull(), "ok").when(_n_fields(RECORD) < len(names), "too_short").otherwise("too_long")
    values = [F.when(F.col(RECORD).isNull(), F.col(c)).alias(c) for c in names]
    return rows.select(*values, F.col("_metadata.file_name").alias("file_name"), reason.alias("reason"), F.col(RECORD).alias("record"))


def set_aside(spark: SparkSession, paths: str | Sequence[str], folder: str) -> DataFrame:
    """Reads an export once into the table ``<folder>/records``, split by reason; returns its well-formed records as text columns."""
    marked = read_marked(spark, paths)
    marked.write.partitionBy("reason").parquet(f"{folder}/records")
    return _records(spark, folder).where("reason = 'ok'").drop("reason", "record")


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed records with their full text, file and reason."""
    return _records(spark, folder).where("reason != 'ok'").select("file_name", "reason", "record")


def summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: all records, the malformed ones by kind, and how many of the others have a price, with the sum of these."""
    price = parse_double("price")
    priced = F.when((F.col("reason") == "ok") & ~F.isnan(price), price)
    return _records(spark, folder).groupBy(F.col("file_name").alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason") == "too_short").alias("n_too_short"),
        F.count_if(F.col("reason") == "too_long").alias("n_too_long"),
        F.count(priced).alias("n_priced"),
        F.sum(priced).alias("total_price"),
    )


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/records")
