"""Describing a table: its shape and schema as one small table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark type, row and column counts.

    The schema comes from metadata; the row count is one distributed count
    joined on as a single row.
    """
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    count = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return schema.crossJoin(F.broadcast(count)).select(
        "position", "column_name", "data_type", "n_rows", F.lit(len(fields)).alias("n_cols")
    )
