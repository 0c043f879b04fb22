"""Balanced shards through a fixed number of virtual slots.

A record's id decides its slot for good.  Only the map from slots to shards
changes: it is drawn up from the bytes of each slot, stored under a version
number, and edited by moving as few slots as needed when shards are added or
data has grown unevenly.  Records therefore never need a new hash, and an old
version of the map still tells where a record was.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, bytes long, shard int, version int"


def virtual_slot(key: Column) -> Column:
    """The slot of a record, which depends on nothing but its id."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, key: str, size: str) -> dict[int, int]:
    """The bytes of each used slot: at most `SLOTS` numbers."""
    sums = records.groupBy(virtual_slot(F.col(key)).alias("slot")).agg(F.sum(size).alias("bytes"))
    return {row["slot"]: row["bytes"] for row in sums.collect()}


def new_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for every slot: the largest slots first, each to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return placed


def edited_map(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """`placed` with slots moved from the fullest to the emptiest shard until they differ by at most `tolerance` of the mean."""
    placed, held = dict(placed), {shard: set() for shard in range(shards)}
    for slot, shard in placed.items():
        held[shard].add(slot)
    loads = {shard: sum(sizes.get(s, 0) for s in slots) for shard, slots in held.items()}
    allowed = tolerance * sum(loads.values()) / shards
    while True:
        full, bare = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[full] - loads[bare]
        fitting = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if gap <= allowed or not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(sizes[s] - gap / 2), s))
        held[full].remove(slot)
        held[bare].add(slot)
        placed[slot] = bare
        loads[full] -= sizes[slot]
        loads[bare] += sizes[slot]


def store_map(spark: SparkSession, path: str, placed: dict[int, int], sizes: dict[int, int]) -> int:
    """Appends the map as the next version of the table at `path`; returns that version."""
    version = latest_version(spark, path) + 1
    rows = [(slot, sizes.get(slot, 0), shard, version) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest map at `path`; 0 if none is stored."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return 0
    return spark.read.schema(MAP_SCHEMA).parquet(path).agg(F.max("version")).first()[0] or 0


def stored_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, bytes, shard, version) of one version, the newest by default."""
    return spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == (version or latest_version(spark, path)))


def sharded(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """`records` with virtual_slot, shard and slot, the place in the shard from 0 without gaps.

    Places follow (virtual slot, id), so only the rows of one virtual slot are
    ever sorted together.  Rows with the same id, or with none, share a
    virtual slot and stand next to each other.
    """
    placed = records.withColumn("virtual_slot", virtual_slot(F.col(key)))
    counts = placed.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows")).join(slot_map.select("virtual_slot", "shard"), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(F.col(key).asc_nulls_first())) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(offsets), "virtual_slot")  # SLOTS rows at most
    return numbered.withColumn("slot", F.col("before") + F.col("within")).drop("before", "within")
