"""Finding and removing benchmark passages in training documents.

Every task builds FM-indexes over shards of its documents and searches all
benchmark windows in each (see :mod:`phrase_index`).  The benchmark is the
query set: its windows reach the tasks in blocks of a fixed number of words,
one pass over the documents for each block, so neither side has to fit into a
task or the driver as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from listing_analytics.llm import words
from listing_analytics.llm.memory import give_back
from listing_analytics.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 10
#: Words of a shard; a longer document makes a shard of its own.
SHARD_WORDS = 1 << 18
#: Benchmark words that are sent to the tasks at once (some 80 MB of windows).
BLOCK_WORDS = 1_000_000


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


class Windows:
    """The distinct windows of some benchmark items, right-aligned word hashes, and the items that each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        known, found = words.WordHashes(), {}
        for item, text in items:
            hashes = known.of(text, words.ALPHANUMERIC)
            for k in range(max(len(hashes) - WINDOW_WORDS + 1, min(len(hashes), 1))):
                found.setdefault(hashes[k : k + WINDOW_WORDS].tobytes(), set()).add(item)
        self.items = [sorted(i for i in held if i is not None) for held in found.values()]
        self.lengths = np.array([len(w) // 8 for w in found], np.int64)
        self.phrases = np.zeros((len(found), WINDOW_WORDS), np.uint64)
        for row, window in zip(self.phrases, found, strict=True):
            row[WINDOW_WORDS - len(window) // 8 :] = np.frombuffer(window, np.uint64)


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Windows]:
    """The benchmark's windows in blocks; there is at least one, which may be empty."""
    held, size, first = [], 0, True
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        held.append((item, text))
        size += len(text or "") // 5 + 1
        if size >= BLOCK_WORDS:
            yield Windows(held)
            held, size, first = [], 0, False
    if held or first:
        yield Windows(held)


def _spans(places: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """The merged [start, end) spans of words that the windows cover."""
    order = np.argsort(places)
    starts, ends = places[order], np.maximum.accumulate((places + lengths)[order])
    heads = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[heads].tolist(), ends[np.append(heads[1:], len(starts)) - 1].tolist(), strict=True))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids and text hashes, word hashes) of as many rows as make a shard."""
    known, keys, held, size = words.WordHashes(), [], [], 0
    for batch in batches:
        for key, version, text in zip(batch["id"], batch["text_hash"], batch["text"], strict=True):
            keys.append((key, version))
            held.append(known.of(text, words.ALPHANUMERIC))
            size += len(held[-1])
            if size >= SHARD_WORDS:
                yield keys, held
                keys, held, size = [], [], 0
    if keys:
        yield keys, held


def benchmark_hits(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """For each row of `documents`: `id_column`, text_hash (xxhash64 of the text), n_words, spans and items.

    A window is ten consecutive words of a benchmark item, or all words of a
    shorter one.  `spans` are the merged [start, end) ranges of words inside
    an occurrence of a window, words counted from 0; `items` are the ids, as
    sorted text, of the items with an occurring window.  Null and empty texts
    have no words, so nothing is found in them; an item without an id still
    marks words, but isn't named.  Rows that repeat an id stay separate, with
    equal or with different texts.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text_hash long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"

    def search(block: Windows) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            windows = shared.value
            for keys, texts in _shards(batches):
                index = PhraseIndex(texts)
                phrase, place = index.find(windows.phrases, windows.lengths)
                document = np.searchsorted(index.starts, place, side="right") - 1
                order = np.argsort(document, kind="stable")
                phrase, place, document = phrase[order], place[order], document[order]
                spans, items = [[] for _ in keys], [[] for _ in keys]
                for part in np.split(np.arange(len(document)), np.flatnonzero(np.diff(document)) + 1) if len(document) else []:
                    d = document[part[0]]
                    spans[d] = _spans(place[part] - index.starts[d], windows.lengths[phrase[part]])
                    items[d] = sorted({i for p in np.unique(phrase[part]) for i in windows.items[p]})
                ids, versions = zip(*keys, strict=True)
                yield pd.DataFrame({"id": ids, "text_hash": versions, "n_words": [len(t) for t in texts], "spans": spans, "items": items})
                del index
                give_back()

        return rows.mapInPandas(searched, schema)

    found = [search(block) for block in _blocks(benchmark, item_column, item_text_column)]
    if len(found) == 1:
        return found[0].withColumnRenamed("id", id_column)
    # Every row comes back once from each block; equal rows are merged here and told apart again below.
    every = reduce(DataFrame.union, found).groupBy("id", "text_hash").agg(
        (F.count("*") / len(found)).cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"),
    )
    merged = every.select("id", "text_hash", "n_words", merged_spans("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"), "copies")
    apart = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")
    return apart.withColumnRenamed("id", id_column)


@F.pandas_udf(_SPANS)
def merged_spans(column: pd.Series) -> pd.Series:
    """Joins the overlapping and touching spans of each row."""

    def merge(spans: np.ndarray) -> list[tuple[int, int]]:
        pairs = np.array([(s["start"], s["end"]) for s in spans], np.int64).reshape(-1, 2)
        return _spans(pairs[:, 0], pairs[:, 1] - pairs[:, 0]) if len(pairs) else []

    return column.map(merge)


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def without_spans(documents: DataFrame, hits: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`documents` with the words of their hits' spans cut out, along with the punctuation between them.

    `hits` are those of the same documents.  They belong to an id and a text, so
    rows may repeat an id or have none.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text: str, ranges: np.ndarray) -> str:
            place = [(m.start(), m.end()) for m in _WORD.finditer(text)]
            kept, at = [], 0
            for span in ranges:
                kept.append(text[at : place[span["start"]][0]])
                at = place[span["end"] - 1][1]
            return "".join([*kept, text[at:]])

        return pd.Series([t if s is None or not len(s) else rest(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    marked = hits.where(F.size("spans") > 0).dropDuplicates([id_column, "text_hash"])
    marked = marked.select(F.col(id_column).alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text_column) == F.col("__hash"))
    joined = documents.join(marked, same, "left")
    return joined.withColumn(text_column, F.when(F.col("__spans").isNull(), F.col(text_column)).otherwise(cut(text_column, "__spans"))).select(documents.columns)
