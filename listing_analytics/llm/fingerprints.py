"""Document fingerprints: the smallest shingle hashes of a text.

A fingerprint holds the `SIZE` smallest distinct hashes of the text's word
sequences.  The fingerprint of a whole follows from those of its parts (the
smallest of all their hashes), and fingerprints alone estimate how many
distinct sequences a text has, how alike two texts are, and how much of one is
in the other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from listing_analytics.llm import words

SIZE = 128
SHINGLE_WORDS = 3
_SPAN = float(1 << 63)


def smallest_hashes(items: np.ndarray) -> np.ndarray:
    """The `SIZE` smallest distinct values, ascending."""
    if len(items) > 8 * SIZE:
        for limit in (SIZE * 4, len(items)):
            few = np.unique(np.partition(items, limit - 1)[:limit] if limit < len(items) else items)
            if len(few) >= SIZE:
                return few[:SIZE]
        return few
    return np.unique(items)[:SIZE]


def _of_text(text: str | None, known: words.WordHashes) -> np.ndarray:
    return smallest_hashes(words.shingles(known.of(text, words.SPACED), SHINGLE_WORDS) >> np.uint64(1)).astype(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; that of null or of a text without words is empty."""
    known = words.WordHashes()
    return pd.Series([_of_text(text, known) for text in texts], dtype=object)


def fingerprints(*columns: str) -> Column:
    """A struct of the fingerprints of several text columns, under their names.

    A text that comes again in the same row or the next one is read once.
    Texts leave the Arrow batch one at a time, so a task holds no second copy.
    """

    @F.arrow_udf(StructType([StructField(c, ArrayType(LongType())) for c in columns]))
    def found(texts: pa.Array) -> pa.Array:
        known = words.WordHashes()

        @lru_cache(maxsize=2 * len(columns))
        def of(text: str | None) -> np.ndarray:
            return _of_text(text, known)

        marks = [[of(text.as_py()) for text in row] for row in zip(*texts.flatten(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([m[k] for m in marks], pa.list_(pa.int64())) for k in range(len(columns))], names=list(columns))

    return found(F.struct(*columns))


def merged(parts: DataFrame, key: str, column: str) -> DataFrame:
    """(key, column): one fingerprint for each key, from those of its parts.

    The hashes are cut down to the smallest of each key within every task
    before they are shuffled, so a key may have any number of parts.
    """
    hashes = parts.select(key, F.explode(column).alias("hash")).distinct()
    least = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("hash"))).where(F.col("rank") <= SIZE)
    found = least.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))
    return parts.select(key).distinct().join(found.withColumnRenamed(key, "__key"), F.col(key).eqNullSafe(F.col("__key")), "left").select(
        key, F.coalesce(column, F.array().cast("array<bigint>")).alias(column)
    )


def distinct_shingles(column: Column) -> Column:
    """The estimated number of distinct word sequences behind a fingerprint; exact for less than `SIZE`."""
    n = F.size(column)
    return F.when(n < SIZE, n.cast("double")).otherwise((SIZE - 1) * _SPAN / F.element_at(column, SIZE))


_LIKENESS = StructType([StructField("resemblance", DoubleType()), StructField("containment", DoubleType())])


@F.pandas_udf(_LIKENESS)
def likeness(first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Resemblance (shared part of the union) and containment (part of the first found in the second), each 0 to 1.

    Both come from the smallest hashes of the union.  Two empty fingerprints
    are equal, so both are 1; if only one is empty, both are 0.
    """

    def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
        if not len(a) or not len(b):
            return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
        union = np.union1d(a, b)
        if max(len(a), len(b)) == SIZE:  # else both are whole sets
            union = union[:SIZE]
        in_a, in_b = np.isin(union, a), np.isin(union, b)
        shared = (in_a & in_b).sum()
        return float(shared / len(union)), float(shared / max(in_a.sum(), 1))

    return pd.DataFrame([compare(a, b) for a, b in zip(first, second, strict=True)], columns=["resemblance", "containment"])


def as_text(column: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(column, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
