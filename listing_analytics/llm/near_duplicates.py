"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. A task turns each text into the set of its five-word shingles and the set
   into a sketch of `SIZE` coordinates.  Sketching throws all shingles
   into the coordinates' bins, round after round, and keeps the smallest value
   of the first round that reached a bin; from round `SIZE` on, each round
   fills one given bin.  So every coordinate is filled, long texts need about
   one round, and the share of equal coordinates of two sketches is close to
   the similarity of the sets.
2. Equal sets form a class, represented by its smallest id.  Only these
   representatives are compared, so copies never multiply.
3. Representatives that share a band of coordinates form a bucket.  Each is
   compared with the smallest id of its buckets on its whole shingle set.
   That alone joins most groups, and it takes one comparison per member.
4. In buckets whose members are still in different components, all pairs
   across components are compared as well, so no link found by a band is lost.
   Two bits of every coordinate tell beforehand which pairs can't be alike:
   the coordinates are concentrated so well around the similarity that a pair
   of similarity 0.75 fails this test less than once in a million times.
5. Components of the confirmed links give each document its group.

With 64 bands of 6 coordinates a pair of similarity 0.75 shares no band with a
probability of 4 in a million, and less above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from listing_analytics.llm import words
from listing_analytics.llm.graph import components
from listing_analytics.llm.memory import give_back
from listing_analytics.workspace import run_folder

SHINGLE_WORDS = 5
BANDS, ROWS = 64, 6
#: Coordinates of a sketch; the first ones make the bands, all of them the signature.
SIZE = 1536
#: Texts are alike if they share at least this many percent of their shingles.
PERCENT = 75

#: Most coordinates in which the signatures of alike texts may differ: of SIZE, 3/16 are expected to, and five standard deviations are allowed.
MOST_DIFFERENT = SIZE * 3 // 16 + round(5 * (SIZE * 3 / 16 * 13 / 16) ** 0.5)

_ROUNDS = words.mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64) << np.uint64(20))
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def sketch(items: np.ndarray) -> np.ndarray:
    """`SIZE` coordinates of a non-empty set of 64-bit items."""
    filled = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, max(1, 2 * SIZE // len(items))
    while done < SIZE and filled.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + step, SIZE), dtype=np.uint64)
        thrown = words.mix(items[None, :] ^ _ROUNDS[rounds.astype(np.intp), None])
        bins = ((thrown >> _HALF) * np.uint64(SIZE)) >> _HALF
        np.minimum.at(filled, bins.ravel().astype(np.intp), ((rounds[:, None] << _HALF) | (thrown & _LOW)).ravel())
        done += step
    for k in np.flatnonzero(filled == np.iinfo(np.uint64).max):
        filled[k] = (np.uint64(SIZE + k) << _HALF) | (words.mix(items ^ _ROUNDS[SIZE + k]) & _LOW).min()
    return filled


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates; equal bands at the same place give equal hashes."""
    rows = coordinates[: BANDS * ROWS].reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = words.mix(keys + rows[:, k])
    return keys.view(np.int64)


def signature(coordinates: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate: first all lower ones, then all upper ones, 64 to a number."""
    mixed = words.mix(coordinates)
    return np.concatenate([np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8)).view(np.int64) for k in (0, 1)])


def _may_be_alike(one: str, other: str) -> Column:
    """Whether the sizes and signatures in the structs `one` and `other` allow a similarity of PERCENT."""
    sizes = F.least(f"{one}.n_shingles", f"{other}.n_shingles") * 100 >= F.greatest(f"{one}.n_shingles", f"{other}.n_shingles") * PERCENT
    half = SIZE // 64

    def apart(k: int) -> Column:
        return F.get(f"{one}.signature", F.lit(k)).bitwiseXOR(F.get(f"{other}.signature", F.lit(k)))

    differing = reduce(Column.__add__, [F.bit_count(apart(k).bitwiseOR(apart(k + half))) for k in range(half)])
    return sizes & (differing <= MOST_DIFFERENT)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = words.WordHashes()
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"], strict=True):
            items = np.unique(words.shingles(known.of(text, words.SPACED), SHINGLE_WORDS))
            # Two independent sums tell sets apart; equal sets have equal sums.
            same = [int(words.mix(items ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (0, 1)]
            coordinates = sketch(items) if len(items) else None
            rows.append((key, len(items), *same, *((bands(coordinates), signature(coordinates)) if len(items) else (None, None))))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])
        del rows
        give_back()


@F.pandas_udf(BooleanType())
def _alike(first: pd.Series, second: pd.Series) -> pd.Series:
    known = words.WordHashes()

    @lru_cache(maxsize=8)
    def items(text: str) -> np.ndarray:
        return np.unique(words.shingles(known.of(text, words.SPACED), SHINGLE_WORDS))

    def judge(one: str, other: str) -> bool:
        a, b = items(one), items(other)
        if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= PERCENT * (len(a) + len(b) - shared)

    return pd.Series([judge(a, b) for a, b in zip(first, second, strict=True)], dtype=bool)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts are alike on their whole shingle sets."""
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.where(_alike("text_a", "text_b")).select("a", "b")


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per id: `id_column`, n_shingles, component_id (the smallest id of its group), kept (the id is that smallest one).

    Texts that are null, empty or only white space have no shingles and are
    linked with nothing.  Rows without an id are left out, as they can't be
    named in a group.  Of rows that repeat an id, the greatest text counts.
    """
    folder = run_folder(spark, "near_duplicates")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    kind = rows.schema["id"].dataType.simpleString()
    sketched = rows.mapInPandas(_sketched, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>")
    sketched = _stored(sketched, folder, "sketches")
    members = sketched.groupBy("id").agg(F.max(F.struct("n_shingles", "set_a", "set_b")).alias("m")).select("id", "m.*")
    classes = members.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("class"))

    keyed = sketched.join(classes.select(F.col("class").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("key")).distinct()
    keyed = _stored(keyed, folder, "bands")
    buckets = keyed.groupBy("key").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = _stored(keyed.join(buckets, "key").withColumnRenamed("id", "b"), folder, "buckets")
    stars = shared.where("a < b").select("a", "b").distinct()
    links = _stored(_confirmed(stars, rows), folder, "links")
    found = components(links, folder, "first")

    # Members of a bucket that their star did not join: compare them with all members of other components.
    traits = sketched.groupBy("id").agg(F.first(F.struct("n_shingles", "signature", "bands")).alias("traits")).withColumnRenamed("id", "b")
    split = shared.join(found.select(F.col("id").alias("b"), "component"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    mixed = split.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    placed = _stored(split.join(mixed, "key", "left_semi").join(traits, "b"), folder, "placed")
    heads = placed.where("a = b").select("key", F.col("component").alias("main"))
    apart = placed.join(heads, "key").where("component <> main").select("key", "main", F.col("b").alias("x"), F.col("component").alias("cx"), F.col("traits").alias("tx"))
    others = placed.select("key", F.col("b").alias("y"), F.col("component").alias("cy"), F.col("traits").alias("ty"), (F.col("a") == F.col("b")).alias("head"))
    rest = apart.join(others, "key").where("cx <> cy AND NOT head AND (cy = main OR x < y)").where(_may_be_alike("tx", "ty"))
    # A pair may share many bands; it is taken up at the first one.
    rest = rest.where(F.get(F.array_intersect("tx.bands", "ty.bands"), F.lit(0)) == F.col("key"))
    rest = rest.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    more = _stored(_confirmed(rest, rows), folder, "more_links")
    found = components(links.union(more), folder, "all")

    groups = classes.join(found.withColumnRenamed("id", "class"), "class", "left")
    groups = groups.select("set_a", "set_b", F.coalesce("component", "class").alias("component_id"))
    result = members.join(groups, ["set_a", "set_b"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
