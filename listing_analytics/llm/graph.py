"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to its smallest neighbour (or itself); `larger_only` moves only those above the node."""
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    back = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    ways = ways.union(back) if larger_only else back
    least = ways.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    moved = ways.join(least, "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        own = least.select(F.col("least").alias("a"), F.col("node").alias("b"))
        moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b")).union(own)
    return moved.where("a < b").distinct()


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """(id, component) for every id that has a link; component is the smallest id that can be reached.

    `links` has columns a < b.  Each round rewires the links towards smaller
    ids, so that in the end every node hangs on the smallest of its component;
    the number of rounds grows with the logarithm of the longest path.  Each
    round's links are written below `folder`, so a lost executor costs one
    round at most.
    """
    spark = links.sparkSession
    seen, number = None, 0
    while True:
        links = _stars(_stars(links, larger_only=True), larger_only=False)
        path = f"{folder}/components_{name}_{number}"
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen:
            break
        seen, number = state, number + 1
    roots = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(roots)
