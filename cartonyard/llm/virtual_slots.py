"""Sharding by fixed virtual slots.

A record's key hashes to one of a fixed number of virtual slots, whatever the
number of shards.  Bytes are summed per slot, and a small map says which shard
holds each slot.  The map is stored in versions: rebalancing reads the latest,
moves as few slots as it needs to and writes the next version, so readers of
an earlier version stay right and most records never move.

Records with a null key share one slot.  An empty table has a map as well,
with the slots dealt in turn.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartonyard.plans.storage import VersionedTable

SLOTS = 8192
MAP_TYPE = T.StructType([T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType()),
                         T.StructField("slot_bytes", T.LongType())])


def virtual_slot(*key: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def edit_map(held: dict[int, int], sizes: list[int], shards: int, tolerance: float = 0.0005) -> dict[int, int]:
    """Slot to shard, changed where needed: slots of no or a closed shard find a new one, then full shards give some away.

    Shards end within ``tolerance`` of their mean size, or as near as whole slots allow.
    """
    held = {slot: shard for slot, shard in held.items() if shard < shards}
    loads = [0] * shards
    for slot, shard in held.items():
        loads[shard] += sizes[slot]
    mean = sum(sizes) / shards
    homeless = [slot for slot in range(len(sizes)) if slot not in held]
    for shard in range(shards):
        own = sorted((slot for slot, at in held.items() if at == shard), key=lambda slot: (-sizes[slot], slot))
        for slot in own:
            if sizes[slot] and loads[shard] - sizes[slot] >= mean * (1 - tolerance):
                loads[shard] -= sizes[slot]
                homeless.append(slot)
                del held[slot]
    counts = [0] * shards
    for shard in held.values():
        counts[shard] += 1
    emptiest = [(loads[shard], counts[shard], shard) for shard in range(shards)]
    heapq.heapify(emptiest)
    for slot in sorted(homeless, key=lambda slot: (-sizes[slot], slot)):
        load, count, shard = emptiest[0]
        held[slot] = shard
        heapq.heapreplace(emptiest, (load + sizes[slot], count + 1, shard))
    return held


class SlotMap:
    """The versioned slot-to-shard map stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = SLOTS):
        self.spark, self.slots = spark, slots
        self.table = VersionedTable(spark, folder)

    def rebalance(self, records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
        """Edit the map for the bytes that each slot holds now and store it as the next version."""
        rows = records.groupBy(virtual_slot(key, slots=self.slots).alias("slot")).agg(F.sum(size).alias("bytes")).collect()
        sizes = [0] * self.slots
        for row in rows:
            sizes[row.slot] = row.bytes or 0
        latest = self.table.read()
        held = {row.virtual_slot: row.shard for row in latest.collect()} if latest is not None else {}
        edited = edit_map(held, sizes, shards)
        return self.table.write(self.spark.createDataFrame(
            [(slot, edited[slot], sizes[slot]) for slot in range(self.slots)], MAP_TYPE).coalesce(1))

    def assign(self, records: DataFrame, key: str) -> DataFrame:
        """``records`` with virtual_slot, shard and place_in_shard, which counts each shard's records from 0 without gaps.

        Places are numbered within each slot and moved on by the records in
        the shard's earlier slots.
        """
        added = ("virtual_slot", "shard", "place_in_shard")
        kept = records.drop(*added).withColumn("virtual_slot", virtual_slot(key, slots=self.slots))
        places = self.table.read().select("virtual_slot", "shard")
        before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (places.join(kept.groupBy("virtual_slot").count(), "virtual_slot", "left")
                   .withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
        place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
        return (kept.withColumn("place", place.cast("long")).join(F.broadcast(offsets), "virtual_slot")
                .withColumn("place_in_shard", F.col("place") + F.col("offset")).drop("place", "offset"))
