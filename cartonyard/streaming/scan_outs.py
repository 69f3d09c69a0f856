"""Draining the scan-out queue as a stream.

Each event (event_id, ticket_no, serial_no, pallet_out, scan_ts) says a
ticket left on a carton.  Events are de-duplicated by id in checkpointed
state; each micro-batch resolves its tickets to pack details and cartons
and writes them under its batch id.  The result keeps each ticket's
latest scan, equal to resolving the whole queue at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonyard.operators import invoices as inv
from cartonyard.streaming.common import read_batches, read_stream, run_to_end, write_batch

RESOLVED_SCHEMA = ("ticket_no string, invoice string, pono string, carton_id string, lotno string, "
                   "pl_out_no string, part_matches boolean, scan_ts timestamp_ntz, event_id bigint")


def stream_scan_outs(spark: SparkSession, queue_path: str, pack_details: DataFrame, cartons: DataFrame,
                     state: str, files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(queue_path).schema
    out_dir = os.path.join(state, "resolved")

    def apply(batch: DataFrame, batch_id: int) -> None:
        scans = batch.withColumn("scan_order", F.struct("scan_ts", "event_id"))
        resolved = inv.latest_scan_outs(scans, pack_details, cartons)
        write_batch(resolved.select("*", "scan_order.scan_ts", "scan_order.event_id").drop("scan_order"), out_dir, batch_id)

    events = read_stream(spark, queue_path, schema, files_per_batch).dropDuplicates(["event_id"])
    run_to_end(events.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"))
    rows = read_batches(spark, out_dir, RESOLVED_SCHEMA)
    latest = rows.groupBy("ticket_no").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("ticket_no", "micro_batch")]),
                 F.struct("scan_ts", "event_id")).alias("_r"))
    return latest.select("ticket_no", "_r.*").drop("scan_ts", "event_id")
