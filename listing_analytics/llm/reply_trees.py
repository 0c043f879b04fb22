"""Conversations out of reply trees: the best branches, each from the first message to its last reply.

Paths are found by joining the table of replies with itself.  Each round
doubles the number of steps that a row spans, so a thread of a thousand
replies takes ten rounds.  These joins carry ids and scores alone; texts are
shuffled once, when a tree's messages are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm.chat_template import formatted
from listing_analytics.workspace import run_folder

#: Trees with more messages than this lose those on no chosen branch before their texts are brought together.
LARGE_TREE = 100_000
CHAT = "array<struct<branch: int, n_turns: int, text: string, trained: array<struct<start: int, end: int>>>>"


def _steps(spark: SparkSession, messages: DataFrame, folder: str) -> list[DataFrame]:
    """Tables of (tree, message, up, score, steps): 1, 2, 4, ... steps towards the root, until every row has got there.

    `up` is the message above those steps, or null beyond the root; `score` and
    `steps` sum up what lies below it.
    """
    nodes = messages.groupBy("tree", "message").agg(F.min("parent").alias("up"), F.max("score").alias("score"))
    parents = nodes.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    state = nodes.join(parents, ["tree", "up"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("up")).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"), F.lit(1).cast("long").alias("steps")
    )
    levels: list[DataFrame] = []
    while True:
        path = f"{folder}/steps_{len(levels)}"
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        levels.append(state)
        rows, open_rows = state.agg(F.count(F.lit(1)), F.count("up")).first()
        # A path can't have more steps than there are messages; what is still open then goes round in a circle.
        if not open_rows or 1 << (len(levels) - 1) > rows:
            return levels
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"), F.col("steps").alias("longer"))
        moved = state.where(F.col("up").isNotNull()).join(above, ["tree", "up"])
        state = state.where(F.col("up").isNull()).unionByName(
            moved.select("tree", "message", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("steps") + F.col("longer")).alias("steps"))
        )


def best_paths(spark: SparkSession, messages: DataFrame, branches: int) -> DataFrame:
    """(tree, branch, below, message): the messages on the first `branches` branches of each tree.

    A branch runs from a root to a message without replies.  Branches are
    numbered from 1 by the sum of their scores, highest first, then by their
    last message; `below` counts the messages that follow on the branch.
    """
    folder = run_folder(spark, "reply_trees")
    levels = _steps(spark, messages, folder)
    answered = levels[0].where(F.col("up").isNotNull()).select("tree", F.col("up").alias("message"))
    ends = levels[-1].where(F.col("up").isNull()).join(answered, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "message")
    ranked = ends.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    found = ranked.select("tree", "branch", F.lit(0).cast("long").alias("below"), "message")
    found.write.parquet(f"{folder}/paths/part=0")
    # The longest steps come first, so only the last rounds have to do with most of the messages.
    for number in reversed(range(len(levels) - 1)):
        further = levels[number].where(F.col("up").isNotNull()).select("tree", "message", "up")
        paths = spark.read.schema(found.schema).parquet(f"{folder}/paths/*")
        above = paths.join(further, ["tree", "message"]).select("tree", "branch", (F.col("below") + (1 << number)).alias("below"), F.col("up").alias("message"))
        above.write.parquet(f"{folder}/paths/part={number + 1}")
    return spark.read.schema(found.schema).parquet(f"{folder}/paths/*")


def conversations(spark: SparkSession, texts: DataFrame, replies: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each tree as formatted conversations: tree, branch, n_turns, text and the `trained` spans of it.

    `texts` has tree, message, role and text, `replies` has tree, message,
    parent and score; more columns are ignored.  A message whose parent is null
    or not there starts a conversation.  Rows that repeat a message all become
    turns, by role, then text.  Null ids count as ids of their own and a null
    score as 0.  Messages that reply to each other in a circle have no root and
    are left out.
    """
    # Inside a struct nulls are equal to each other, and a null id can't be taken for "no parent".
    tree, message = F.struct("tree").alias("tree"), F.struct("message").alias("message")
    parent = F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("message")))
    paths = best_paths(spark, replies.select(tree, message, parent.alias("parent"), "score"), branches)
    texts = texts.select(tree, message, "role", "text")
    large = F.broadcast(texts.groupBy("tree").count().where(F.col("count") > LARGE_TREE).select("tree"))  # one row for LARGE_TREE messages at most
    chosen = texts.join(large, "tree", "left_semi").join(paths.select("tree", "message").distinct(), ["tree", "message"], "left_semi")
    held = texts.join(large, "tree", "left_anti").unionByName(chosen).groupBy("tree").agg(F.collect_list(F.struct("message", "role", "text")).alias("messages"))
    ways = paths.groupBy("tree").agg(F.array_sort(F.collect_list(F.struct("branch", (-F.col("below")).alias("place"), "message"))).alias("ways"))

    @F.arrow_udf(CHAT)
    def chats(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for trees, routes in batches:
            yield pa.array([_chats(tree.as_py(), route.as_py()) for tree, route in zip(trees, routes, strict=True)], chat_type)

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    chat_type = pa.list_(pa.struct([("branch", pa.int32()), ("n_turns", pa.int32()), ("text", pa.string()), ("trained", spans)]))
    return held.join(ways, "tree").select("tree.tree", F.explode(chats("messages", "ways")).alias("chat")).select("tree", "chat.*")


def _chats(messages: list[dict], ways: list[dict]) -> list[dict]:
    """The formatted branches of one tree."""
    turns: dict[object, list[tuple[str | None, str | None]]] = {}
    for row in sorted(messages, key=lambda m: (m["role"] or "", m["text"] or "")):
        turns.setdefault(row["message"]["message"], []).append((row["role"], row["text"]))
    branches: dict[int, list[tuple[str | None, str | None]]] = {}
    for step in ways:
        branches.setdefault(step["branch"], []).extend(turns[step["message"]["message"]])
    found = []
    for branch, path in branches.items():
        text, spans = formatted(path)
        found.append({"branch": branch, "n_turns": len(path), "text": text, "trained": [{"start": a, "end": b} for a, b in spans]})
    return found
