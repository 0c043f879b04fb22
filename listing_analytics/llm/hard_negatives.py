"""Hard negatives for training embeddings: rows of another label that score nearly as high as a true match.

Anchors are taken in blocks of about `BLOCK`, so what is sent to the tasks
stays small however many there are.  Each block asks the same tree twice: for
the nearest rows with the anchor's label, then for other labels within a share
of each such positive's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import box_tree
from listing_analytics.llm.vectors import is_usable
from listing_analytics.workspace import run_folder

BLOCK = 4096
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Rules:
    """How many positives an anchor has, how many negatives each of them gets, and their scores in hundredths of the positive's."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90


def _windows(positive: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most that a negative may score, from exact whole-number arithmetic."""
    whole = [int(score) for score in positive]
    least = [-(-rules.least_percent * score // 100) for score in whole]
    most = [rules.most_percent * score // 100 for score in whole]
    return np.array(least, np.int64), np.array(most, np.int64)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, rules: Rules = Rules()) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within the score window.

    `rows` has id, label and vector, an array of whole numbers; `is_anchor` says
    which of them are anchors.  Scores are inner products with the anchor, ties
    go to the smaller id.  Rows without an id, a label or a usable vector take
    no part; shorter vectors count as filled up with zeros.  Rows that repeat an
    id are rows of their own, but as an anchor an id counts once.  A positive
    whose window holds nothing has no row in the result.
    """
    folder = run_folder(spark, "hard_negatives")
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable("vector"))
    usable = usable.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    count, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    trees = box_tree.build(usable, count, width, f"{folder}/trees")
    anchors = usable.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    blocks = -(-anchors.count() // BLOCK)
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        ids, labels = np.array([a.id for a in chosen], np.int64), np.array([a.own.label for a in chosen], np.int64)
        vectors = np.array([a.own.vector + [0.0] * (width - len(a.own.vector)) for a in chosen]).reshape(-1, width)
        everything = np.full(len(ids), box_tree.LOWEST + 1), np.full(len(ids), box_tree.HIGHEST)
        positives = box_tree.search(trees, box_tree.Queries(ids, labels, vectors, *everything, same_label=True), rules.positives).toPandas()
        asked = positives["query"].to_numpy()
        windows = _windows(positives["score"].to_numpy(), rules)
        found = box_tree.search(trees, box_tree.Queries(ids[asked], labels[asked], vectors[asked], *windows, same_label=False), rules.negatives)
        pairs = spark.createDataFrame(
            list(zip(range(len(asked)), ids[asked].tolist(), positives["id"].tolist(), positives["score"].tolist(), strict=True)),
            "query long, anchor_id long, positive_id long, positive_score long",
        )
        found.join(pairs, "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/found/block={block}")
    return spark.read.schema(RESULT).parquet(f"{folder}/found/*") if blocks else spark.createDataFrame([], RESULT)
