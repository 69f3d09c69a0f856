"""Where every carton stood and from when until when, from the stream of scans.

The state is the placements themselves.  A micro-batch appends its own and
works out the stays of the cartons it names anew, from all their placements,
so the history is the same however late, often or in whatever order events
come.  Each carton's stays of its last micro-batch count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartonyard.streaming.common import read_batches, read_stream, run_to_end, write_batch

PLACEMENT_SCHEMA = "runningno string, event_id bigint, event_ts timestamp_ntz, shelve string"
STAY_SCHEMA = "runningno string, stay bigint, shelve string, from_ts timestamp_ntz, to_ts timestamp_ntz, events bigint"


def placements(events: DataFrame, cartons: DataFrame) -> DataFrame:
    """The distinct events that put a known carton on a shelf."""
    placed = events.filter(F.col("shelve").isNotNull()).select(F.col("serial_no").alias("runningno"), "event_id", "event_ts", "shelve")
    return placed.dropDuplicates(["event_id"]).join(cartons.select("runningno"), "runningno", "left_semi")


def stays(placed: DataFrame) -> DataFrame:
    """Neighbouring placements of a carton on the same shelf as one stay, which lasts until the next one."""
    carton = Window.partitionBy("runningno")
    in_time = carton.orderBy("event_ts", "event_id")
    moved = F.coalesce(F.lag("shelve").over(in_time) != F.col("shelve"), F.lit(True))
    numbered = (placed.dropDuplicates(["event_id"]).withColumn("moved", moved.cast("bigint"))
                .withColumn("stay", F.sum("moved").over(in_time)))
    found = numbered.groupBy("runningno", "stay", "shelve").agg(F.min("event_ts").alias("from_ts"), F.count("*").alias("events"))
    return found.select("runningno", "stay", "shelve", "from_ts", F.lead("from_ts").over(carton.orderBy("stay")).alias("to_ts"), "events")


def carton_location_history(spark: SparkSession, events_path: str, cartons: DataFrame, state: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Take in the scans that no earlier run with this ``state`` has seen, and return the whole history."""
    schema = spark.read.parquet(events_path).schema
    placed_dir, stays_dir = os.path.join(state, "placements"), os.path.join(state, "stays")

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(placements(batch, cartons), placed_dir, batch_id)
        known = read_batches(spark, placed_dir, PLACEMENT_SCHEMA, before=batch_id + 1)
        named = known.filter(F.col("micro_batch") == batch_id).select("runningno").distinct()
        write_batch(stays(known.join(named, "runningno", "left_semi")), stays_dir, batch_id)

    run_to_end(read_stream(spark, events_path, schema, files_per_batch).writeStream.foreachBatch(save),
               os.path.join(state, "checkpoint"))
    versions = read_batches(spark, stays_dir, STAY_SCHEMA)
    last = versions.groupBy("runningno").agg(F.max("micro_batch").alias("micro_batch"))
    return versions.join(last, ["runningno", "micro_batch"]).drop("micro_batch")


def replayed_history(spark: SparkSession, events: DataFrame, cartons: DataFrame, state: str, start, end) -> DataFrame:
    """The history with the placements from ``start`` until before ``end`` taken from ``events`` again, the others from ``state``."""
    inside = (F.col("event_ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("event_ts") < F.lit(end).cast("timestamp_ntz"))
    stored = read_batches(spark, os.path.join(state, "placements"), PLACEMENT_SCHEMA).drop("micro_batch")
    return stays(stored.filter(~inside).unionByName(placements(events.filter(inside), cartons)))
