"""An R-tree over whole-number vectors for inner-product search.

Sort-tile-recursive packing cuts the rows into slabs by one coordinate after
the other, so that leaves are full and their boxes small.  From the least and
largest value of each coordinate in a box follow bounds of the inner product
with any row in it.  A search takes up the most promising box first and skips
those that can't hold a score in the wanted range or one that reaches the best
found so far.

The first cut is Spark's range partitioning; each part becomes one tree of
about `TREE_ROWS` rows and one row of a table, so the index grows with the
data and no task ever holds more than a few trees.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.vectors import matrix

TREE_ROWS = 4096
LEAF_ROWS = 128
#: Queries that a task takes up together; bounds the scores it holds at once.
TOGETHER = 512
#: One in so many trees is searched ahead, for scores that later finds have to reach.
AHEAD = 16
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class Queries:
    """What to look for: per query a vector, the scores allowed (both ends included), and whose labels count.

    A row with the query's own id is never found.  With `same_label`, rows need
    the query's label, else any other one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; those beyond 64 bits are cut to the largest that fit."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2.0**52:
        return (a @ b.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(m) if m.size else m.astype(object) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LOWEST, HIGHEST).astype(np.int64)


def tiles(vectors: np.ndarray, order: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """The rows named in `order`, dealt into leaves of at most `LEAF_ROWS` by sort-tile-recursive packing."""
    leaves, left = -(-len(order) // LEAF_ROWS), vectors.shape[1] - axis
    if leaves <= 1 or left <= 0:
        yield from (order[i : i + LEAF_ROWS] for i in range(0, len(order), LEAF_ROWS))
        return
    slabs = leaves if left == 1 else min(leaves, int(np.ceil(round(leaves ** (1 / left), 9))))
    size = -(-leaves // slabs) * LEAF_ROWS
    order = order[np.argsort(vectors[order, axis], kind="stable")]
    for start in range(0, len(order), size):
        yield from tiles(vectors, order[start : start + size], axis + 1)


def _packed(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> bytes:
    leaves = list(tiles(vectors, np.argsort(ids, kind="stable")))
    order, out = np.concatenate(leaves), io.BytesIO()
    boxes = [np.array([edge(vectors[leaf], axis=0) for leaf in leaves]) for edge in (np.min, np.max)]
    small = np.float32 if np.abs(vectors).max(initial=0) < 2**24 else np.float64
    np.savez(out, ids=ids[order], labels=labels[order], vectors=vectors[order].astype(small), ends=np.cumsum([len(leaf) for leaf in leaves]), low=boxes[0], high=boxes[1])
    return out.getvalue()


def build(rows: DataFrame, count: int, width: int, path: str) -> DataFrame:
    """Writes trees over `rows` to `path` and returns that table.

    There are `count` rows of id, label (long) and vector, an array of at most
    `width` whole numbers held as doubles.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def tree() -> pa.RecordBatch:
            ids, labels, vectors = (np.concatenate(parts) for parts in zip(*held, strict=True))
            return pa.record_batch({"first_id": [int(ids.min())], "tree": [_packed(ids, labels, vectors)]})

        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                held.append((part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width)))
                size += part.num_rows
                if size >= 2 * TREE_ROWS:
                    yield tree()
                    held, size = [], 0
        if held:
            yield tree()

    # The id parts rows with equal vectors, however many there are.
    sliced = rows.select("id", "label", "vector").repartitionByRange(max(1, -(-count // TREE_ROWS)), F.get("vector", F.lit(0)), "id")
    sliced.mapInArrow(pack, "first_id long, tree binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _best(tree: dict[str, np.ndarray], q: Queries, chosen: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, score, id) of the first `k` rows in one tree for each of the `chosen` queries, by falling score, then id."""
    vectors, most, reach = q.vectors[chosen], q.most[chosen], least.copy()
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    upper = products(np.hstack([up, down]), np.hstack([tree["high"], tree["low"]]))
    lower = products(np.hstack([up, down]), np.hstack([tree["low"], tree["high"]]))
    upper[(lower > most[:, None]) | (upper < least[:, None])] = LOWEST
    queue = [(-int(bound), leaf) for leaf, bound in enumerate(upper.max(axis=0, initial=LOWEST)) if bound > LOWEST]
    heapq.heapify(queue)
    found = [np.empty(0, np.int64)] * 3
    while queue:
        leaf = heapq.heappop(queue)[1]
        active = np.flatnonzero((upper[:, leaf] > LOWEST) & (upper[:, leaf] >= reach))
        if not len(active):
            continue
        rows = slice(tree["ends"][leaf - 1] if leaf else 0, tree["ends"][leaf])
        ids, scores = tree["ids"][rows], products(vectors[active], tree["vectors"][rows].astype(np.float64))
        asked = chosen[active]
        fits = (scores >= reach[active, None]) & (scores <= most[active, None]) & (ids != q.ids[asked, None])
        fits &= (tree["labels"][rows] == q.labels[asked, None]) == q.same_label
        if len(ids) > k:  # a leaf's own first k are enough, with all that tie with the last of them
            scores[~fits] = LOWEST
            fits &= scores >= np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
        query, row = np.nonzero(fits)
        if not len(query):
            continue
        query, score, near = (np.concatenate(pair) for pair in zip(found, (active[query], scores[query, row], ids[row]), strict=True))
        order = np.lexsort((near, ~score, query))  # ~ turns the order round and can't overflow
        query, score, near = query[order], score[order], near[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        reach[query[last]] = score[last]
        found = [column[rank < k] for column in (query, score, near)]
    return chosen[found[0]], found[1], found[2]


def _searched(trees: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The first `k` rows of all `trees` for each query: query (its place), score, id, rank from 1."""
    shared = trees.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for batch in batches:
            for packed in batch["tree"]:
                tree = dict(np.load(io.BytesIO(packed.as_py())))
                for start in range(0, len(q.ids), TOGETHER):
                    chosen = np.arange(start, min(start + TOGETHER, len(q.ids)))
                    query, score, near = _best(tree, q, chosen, q.least[chosen], k)
                    yield pa.record_batch({"query": query, "score": score, "id": near})

    found = trees.select("tree").mapInArrow(search, "query long, score long, id long")
    first = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def search(trees: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The first `k` rows for each query by falling inner product, then id: query (its place), score, id, rank from 1.

    All queries go to every task, so callers pass them in blocks.  A few trees
    are searched ahead; whatever scores below their `k`-th find is then never
    shuffled.
    """
    ahead = _searched(trees.where(F.pmod(F.xxhash64("first_id"), F.lit(AHEAD)) == 0), queries, k).where(F.col("rank") == k).toPandas()
    least = queries.least.copy()
    least[ahead["query"]] = np.maximum(least[ahead["query"]], ahead["score"])
    return _searched(trees, Queries(queries.ids, queries.labels, queries.vectors, least, queries.most, queries.same_label), k)
