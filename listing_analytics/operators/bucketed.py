"""Tables bucketed by key, for merges that leave the stored rows where they are.

A predictions table grows with every run while a batch stays small, yet an
ordinary join shuffles both.  In a bucketed table rows lie in files by a hash
of the key, so Spark sends only the batch to the matching buckets and reads
the stored keys in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.operators.publish import first_row_per_key, new_keys_only
from listing_analytics.operators.tables import append_by_name


def create_bucketed_table(spark: SparkSession, table: str, ddl: str, location: str, key: str = "vin", buckets: int | None = None) -> None:
    """Declare `table` at `location`, bucketed by `key`; a table that exists stays as it is, rows and all.

    Spark joins bucket by bucket only if there are at least as many buckets as
    shuffle partitions, so that is their default number.  Choose it for the
    size that the table will grow to: a bucket should fit an executor's memory.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")


def merge_into_buckets(spark: SparkSession, rows: DataFrame, table: str, key: str = "vin", order: tuple[str, ...] = ()) -> None:
    """Append the rows whose key the table doesn't hold yet; its own rows are neither changed nor shuffled.

    With `order`, `rows` may repeat a key, and the first row of each by that order counts.
    """
    firsts = first_row_per_key(rows, key, order) if order else rows
    append_by_name(spark, new_keys_only(firsts, spark.table(table), key), table)
    spark.catalog.refreshTable(table)
