"""Numbering rows in order without gathering them into one task.

``row_number()`` over an unpartitioned window, or over a window holding one
large group, runs in a single task; ``orderBy(...).limit(k)`` keeps k rows
per task in memory.  That is right for one page (:func:`first_rows`).  Where
pages of any length are needed, rows are numbered by a global sort instead
(:func:`ordered_positions`):

1. Sort by (group, order).  Spark range-partitions the sort, so a large
   group is spread over many partitions, each holding a contiguous run.
2. Materialize the sorted rows with their partition index and an id that
   counts rows within the partition, so every later step sees the same
   layout even if tasks are retried.
3. Count rows per (partition, group) - at most one row per partition and
   group - and fold the counts of earlier partitions into an offset.
4. A row's position is its group's offset in its partition plus its index
   within that partition's run of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, order: Sequence[Column], group: str | None = None, output: str = "idx") -> DataFrame:
    """Add `output`: the 1-based position of each row in `order` (within `group`)."""
    grouped = df.withColumn("__group", F.col(group) if group is not None else F.lit(0))
    sorted_rows = grouped.orderBy(F.col("__group").asc_nulls_last(), *order).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")
    )
    kept = sorted_rows.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = kept.checkpoint()
    kept.unpersist()
    runs = fixed.groupBy("__part", "__group").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(F.col("__part").alias("__in"), F.col("__group").alias("__of"), "__first", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    same_run = (F.col("__part") == F.col("__in")) & F.col("__group").eqNullSafe(F.col("__of"))
    numbered = fixed.join(offsets, same_run).withColumn(output, F.col("__before") + F.col("__id") - F.col("__first") + 1)
    return numbered.drop("__part", "__group", "__id", "__first", "__before", "__in", "__of")


def first_rows(df: DataFrame, order: Sequence[Column], depth: int, output: str = "idx") -> DataFrame:
    """The first `depth` rows in `order`, numbered from 1, by Spark's top-k."""
    if depth >= 2**31:  # more than a limit can say
        return ordered_positions(df, order, output=output).where(F.col(output) <= depth)
    return df.orderBy(*order).limit(depth).withColumn(output, F.row_number().over(Window.orderBy(*order)))
