"""Column expressions producing or matching text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import double_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def features_text(cols: Sequence) -> Column:
    """The given feature values as text, each followed by one space.

    Whole numbers print as ``5.0`` and zeros as ``0.0``; the text always
    ends with a space.
    """
    parts = []
    for c in cols:
        parts += [double_text(_col(c)), F.lit(" ")]
    return F.concat(*parts)


def vector_text(vector_col) -> Column:
    """Text of an ML vector (dense or sparse), each value followed by a space."""
    from pyspark.ml.functions import vector_to_array

    values = vector_to_array(_col(vector_col))
    joined = F.array_join(F.transform(values, lambda v: double_text(v)), " ")
    return F.when(F.size(values) > 0, F.concat(joined, F.lit(" "))).otherwise(F.lit(""))


def percent_label(c) -> Column:
    """Absolute value of a decimal as a percentage label.

    Trailing zeros and a trailing point are dropped: -90.00 gives ``90%``,
    87.50 gives ``87.5%`` and 100.00 gives ``100%``.
    """
    text = F.abs(_col(c)).cast("string")
    trimmed = F.when(
        text.contains("."),
        F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ""),
    ).otherwise(text)
    return F.concat(trimmed, F.lit("%"))


def contains_keyword(c, keyword: str) -> Column:
    """Whether the lower-cased text contains `keyword`, also inside words."""
    return F.lower(_col(c)).contains(F.lit(keyword))


def split_bucket(key, salt: str, buckets: int) -> Column:
    """Repeatable bucket of a key: md5 of salt + key, first 8 hex digits.

    A null key counts as the empty string, so rows without a key still
    land in a bucket.  The bucket depends only on the key's UTF-8 bytes,
    never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(salt), F.coalesce(_col(key), F.lit(""))))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head % F.lit(buckets).cast("bigint")
