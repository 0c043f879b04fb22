"""Feature preparation: scaling ranges, min-max scaling, vectors and splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import round_half_even_exact
from listing_analytics.functions.text import split_bucket
from listing_analytics.schema import (
    SCALED_INPUTS,
    SPLIT_BUCKETS,
    SPLIT_SALT,
    TRAIN_BUCKETS,
)

Ranges = Mapping[str, tuple[float, float]]


def scaling_ranges_frame(df: DataFrame, columns: Sequence[str] = SCALED_INPUTS) -> DataFrame:
    """One row per column with its minimum and maximum, from one scan.

    All columns are aggregated together, so the input is read once and the
    aggregation is partial per task before its single tiny shuffle.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `min__{c}`, `max__{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {rows}) AS (column_name, min_value, max_value)")


def scaling_ranges(df: DataFrame, columns: Sequence[str] = SCALED_INPUTS) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column, fetched as driver-side numbers.

    Only 2 numbers per column reach the driver; they become literals of
    the scaling expression, so scaling itself is a plain projection.
    """
    rows = scaling_ranges_frame(df, columns).collect()
    return {r["column_name"]: (r["min_value"], r["max_value"]) for r in rows}


def scaled_value(c: str, low: float | None, high: float | None):
    """(x - min) * (1 / (max - min)) unrounded, or 0.5 for a constant column."""
    if low is None or high is None:
        return F.lit(None).cast("double")
    if high == low:
        return F.when(F.col(c).isNotNull(), F.lit(0.5))
    return (F.col(c) - F.lit(float(low))) * F.lit(1.0 / (float(high) - float(low)))


def minmax_scale(
    df: DataFrame,
    columns: Sequence[str] = SCALED_INPUTS,
    ranges: Ranges | None = None,
    digits: int = 3,
    suffix: str = "_Scaled",
) -> DataFrame:
    """Add ``<col>_Scaled`` in [0, 1] for each column, keeping the originals.

    Ranges default to those of `df` itself; pass `ranges` to scale by a
    range computed elsewhere (for example over a whole table while rows
    arrive in batches).  Values are rounded to `digits` decimals by their
    exact binary value.
    """
    if ranges is None:
        ranges = scaling_ranges(df, columns)
    missing = [c for c in columns if c not in ranges]
    if missing:
        raise ValueError(f"no scaling range for: {', '.join(missing)}")
    return df.withColumns(
        {f"{c}{suffix}": round_half_even_exact(scaled_value(c, *ranges[c]), digits) for c in columns}
    )


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack `columns`, in order, into one ML vector; a null raises an error."""
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")
    return assembler.transform(df)


def with_hash_split(
    df: DataFrame,
    key: str = "vin",
    salt: str = SPLIT_SALT,
    buckets: int = SPLIT_BUCKETS,
    train_buckets: int = TRAIN_BUCKETS,
) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') from a hash of `key`.

    The split is repeatable, independent of partitioning, and keeps every
    row of one key on the same side.
    """
    bucket = split_bucket(key, salt, buckets)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, F.lit("train")).otherwise(F.lit("test"))
    )


def hash_split(df: DataFrame, key: str = "vin", **kwargs) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the hashed split, without helper columns."""
    tagged = with_hash_split(df, key, **kwargs)
    train = tagged.where(F.col("split") == "train").drop("bucket", "split")
    test = tagged.where(F.col("split") == "test").drop("bucket", "split")
    return train, test


def with_random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = 42) -> DataFrame:
    """Add ``split`` drawn at random: each row lands in exactly one side.

    For tables without a key.  A seeded draw repeats on the same input
    partitioning; ``seed=None`` draws a fresh seed.
    """
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be two non-negative numbers with a positive sum")
    share = float(weights[0]) / float(sum(weights))
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("split", F.when(draw < F.lit(share), F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Spark's own random split into training and test frames."""
    train, test = df.randomSplit(list(weights), seed)
    return train, test


def split_sizes(tagged: DataFrame) -> DataFrame:
    """Row count of each side of a split."""
    return tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
