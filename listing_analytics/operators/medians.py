"""Exact medians of continuous values for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 20_000


def exact_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per group of `keys`, the exact median of each of `values`, under its own name; nulls don't count.

    An exact percentile has to hold every distinct value of a group.  So a
    first pass finds two values that the median certainly lies between; the
    second moves all values outside onto these two, which leaves the median as
    it is and about one value in 3,000 to hold.  The median of an even number
    is the mean of the middle two.  For up to some 100,000 groups, whose ranges
    are sent to every task.
    """
    margin = 3 / ACCURACY
    near = [F.percentile_approx(v, [0.5 - margin, 0.5 + margin], ACCURACY).alias(f"__range_{v}") for v in values]
    ranges = rows.groupBy(*keys).agg(*near).select(*[F.col(k).alias(f"__key_{k}") for k in keys], *[f"__range_{v}" for v in values])
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"__key_{key}"))
    moved = [F.when(F.col(v).isNotNull(), F.least(F.greatest(F.col(v), F.col(f"__range_{v}")[0]), F.col(f"__range_{v}")[1])) for v in values]
    return rows.join(F.broadcast(ranges), same).groupBy(*keys).agg(*[F.percentile(m, F.lit(0.5)).alias(v) for m, v in zip(moved, values, strict=True)])
