"""Database tables reached through JDBC.

The caller supplies the URL and connection properties (user, password,
driver); nothing here names a server.  Large tables are read in parallel
ranges of a numeric column, and writes go out from the executors in
batches, one transaction per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.schema import PREDICTION_COLUMNS

# Column types for a predictions table created by Spark through JDBC.
PREDICTIONS_JDBC_TYPES = (
    "vin VARCHAR(17), model VARCHAR(50), prediction DECIMAL(38,2), price DOUBLE PRECISION, "
    "difference DECIMAL(5,2), predictors VARCHAR(200), make VARCHAR(50), age INTEGER"
)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table as a DataFrame, optionally narrowed to `columns`.

    With a partition column and bounds, the table is read as
    `num_partitions` parallel range queries; the rows are the same.
    The column list is pushed into the query, so only those columns move.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    column_types: str | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to a database table from the executors, in batches.

    Validate rows first (see ``publish.conform_rows``): one refused row
    fails its partition's transaction, so only rows known to fit are sent.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if column_types is not None:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_predictions_jdbc(
    spark: SparkSession,
    new_rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert-only merge of validated prediction rows into a database table.

    VINs already in the table are skipped before writing, so the unique
    key never refuses a row.  Returns the table read back.
    """
    from listing_analytics.operators.publish import new_keys_only

    stored = read_jdbc(spark, url, table, properties, columns=["vin"])
    # The database is read lazily, so fix the new rows reliably before
    # writing: a retried task must not see rows this job inserted.
    pending = new_keys_only(new_rows.select(*PREDICTION_COLUMNS), stored).persist()
    fresh = pending.checkpoint()
    pending.unpersist()
    write_jdbc(fresh, url, table, properties, column_types=PREDICTIONS_JDBC_TYPES)
    return read_jdbc(spark, url, table, properties)
