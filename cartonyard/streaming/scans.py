"""Streaming jobs over the floor scans.

Each job reads the scan events as a stream, de-duplicates event ids in
checkpointed state, applies the batch operator of :mod:`cartonyard.operators.scans`
to every micro-batch and writes the batch's rows under its batch id.  The
final tables are read back from those folders, so a job stopped and
restarted at any point ends with the same result as one run over the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators import scans as S
from cartonyard.plans.storage import committed
from cartonyard.streaming.common import batch_folders, read_batches, read_stream, run_to_end, write_batch

STOCK_SCHEMA = "partno string, ctn bigint"
COUNT_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, emp_id string, scans bigint"
EVENT_SCHEMA = "event_id bigint, event_ts timestamp_ntz"
NEW_SCHEMA = EVENT_SCHEMA + ", emp_id string"
ARCHIVE_SCHEMA = "event_id bigint, day date"
TRACKING_SCHEMA = ("event_id bigint, whs string, factory string, rec_date date, invoice_no string, part_no string, "
                   "serial_no string, lot_no string, case_no bigint, shelve string, pallet_no string, "
                   "on_stock boolean, event_trigger string, emp_id string, message string")
SCANNED_SCHEMA = "receivingkey string, n bigint"
MESSAGE_SCHEMA = "receive_no string, message string"


PLACEMENT_SCHEMA = "serial_no string, partno string, home string, shelve string, events bigint"


def _in_stock(shelf: str):
    return F.col(shelf).isNotNull() & ~F.col(shelf).isin(*R.ON_HAND_EXCLUDED)


def _stock_flag(shelf: str):
    return F.when(_in_stock(shelf), 1).otherwise(0)


def carton_mirror_run(spark: SparkSession, events_path: str, cartons: DataFrame, state: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Apply the stream of carton scans to the carton table, across restarts.

    Repeats of an event are dropped and each carton's scans are folded to the
    latest shelf and a count, both in the stream's state store, so a
    micro-batch touches only the cartons it scans.  Every batch appends the
    new placements of those cartons (the placement history) and writes the
    per-part stock: the previous stock plus the batch's moves into and out of
    stock.  The result is the carton table with every applied event.
    """
    schema = spark.read.parquet(events_path).schema
    placed_dir, stock_dir = os.path.join(state, "placements"), os.path.join(state, "stock")
    carton_keys = cartons.select("runningno", "partno", "shelve", "is_check")
    if not committed(spark, os.path.join(stock_dir, "micro_batch=-1")):
        base = carton_keys.filter(_in_stock("shelve")).groupBy("partno").agg(F.count("*").alias("ctn"))
        write_batch(base, stock_dir, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("serial_no", "partno", "home", F.coalesce("last.shelve", "home").alias("shelve"), "events"),
                    placed_dir, batch_id)
        moved = read_batches(spark, placed_dir, PLACEMENT_SCHEMA).filter(F.col("micro_batch") == batch_id)
        earlier = (read_batches(spark, placed_dir, PLACEMENT_SCHEMA, before=batch_id)
                   .join(moved.select("serial_no"), "serial_no", "left_semi")
                   .groupBy("serial_no").agg(F.max_by(F.struct("shelve"), "micro_batch").alias("before")))
        before = F.when(F.col("before").isNull(), F.col("home")).otherwise(F.col("before.shelve"))
        moved = moved.join(earlier, "serial_no", "left").withColumn("shelve_before", before)
        delta = moved.groupBy("partno").agg(F.sum(_stock_flag("shelve") - _stock_flag("shelve_before")).alias("_d"))
        last = max(b for b in batch_folders(spark, stock_dir) if b < batch_id)
        prev = read_batches(spark, stock_dir, STOCK_SCHEMA).filter(F.col("micro_batch") == last).drop("micro_batch")
        stock = prev.join(delta, "partno", "full_outer").select(
            "partno", (F.coalesce("ctn", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("bigint").alias("ctn"))
        write_batch(stock, stock_dir, batch_id)

    serials = carton_keys.select(F.col("runningno").alias("serial_no"), "partno", F.col("shelve").alias("home"))
    events = (read_stream(spark, events_path, schema, files_per_batch).select("event_id", "serial_no", "event_ts", "shelve")
              .join(serials, "serial_no").dropDuplicates(["event_id"]))
    placements = events.groupBy("serial_no").agg(
        F.first("partno").alias("partno"), F.first("home").alias("home"), F.count("*").alias("events"),
        F.max(F.when(F.col("shelve").isNotNull(), F.struct("event_ts", "event_id", "shelve"))).alias("last"))
    run_to_end(placements.writeStream.outputMode("update").foreachBatch(apply), os.path.join(state, "checkpoint"))
    return mirrored_cartons(carton_keys, read_batches(spark, placed_dir, PLACEMENT_SCHEMA))


def mirrored_cartons(cartons: DataFrame, placements: DataFrame) -> DataFrame:
    """The carton table with each carton's latest placement applied."""
    latest = placements.groupBy(F.col("serial_no").alias("runningno")).agg(
        F.max_by(F.struct("shelve", "events"), "micro_batch").alias("_p"))
    j = cartons.join(latest, "runningno", "left")
    return j.select("runningno", "partno", F.coalesce("_p.shelve", "shelve").alias("shelve"),
                    F.when(F.col("_p").isNotNull(), F.lit(True)).otherwise(F.col("is_check")).alias("is_check"),
                    F.coalesce("_p.events", F.lit(0)).cast("bigint").alias("events"))


def scan_counts_stream(spark: SparkSession, events_path: str, state: str, width: str = "1 hour",
                       lateness: str = "4 days", files_per_batch: int | None = None) -> DataFrame:
    """Scans per employee in tumbling windows, whatever the order in which events arrive.

    The events of the last ``lateness`` before the latest one are the state of
    the stream: new events are compared with them, so repeats count once.
    Older ones leave it for an archive sorted by day.  An event that arrives
    later than that is compared with the archive of its day only, as the files
    of other days are skipped, and adds to the count already stored.
    """
    schema = spark.read.parquet(events_path).schema
    new_dir, recent_dir, archive_dir, out_dir = (os.path.join(state, name) for name in ("new", "recent", "archive", "counts"))
    late = F.expr(f"event_ts < _latest - INTERVAL {lateness}")

    def save(batch: DataFrame, batch_id: int) -> None:
        earlier = [b for b in batch_folders(spark, recent_dir) if b < batch_id]
        recent = read_batches(spark, recent_dir, EVENT_SCHEMA).where(F.col("micro_batch") == (earlier[-1] if earlier else -1))
        latest = recent.agg(F.max("event_ts")).first()[0]
        found = batch.select("event_id", "event_ts", "emp_id").dropDuplicates(["event_id"]).withColumn(
            "_latest", F.lit(latest).cast("timestamp_ntz"))
        new = found.where(~F.coalesce(late, F.lit(False))).join(recent, "event_id", "left_anti")
        days = latest and [row.day for row in found.where(late).select(F.to_date("event_ts").alias("day")).distinct().collect()]
        if days:
            stored = read_batches(spark, archive_dir, ARCHIVE_SCHEMA, before=batch_id).where(F.col("day").isin(days))
            new = new.unionByName(found.where(late).join(stored, "event_id", "left_anti"))
        write_batch(new.drop("_latest"), new_dir, batch_id)
        new = read_batches(spark, new_dir, NEW_SCHEMA).where(F.col("micro_batch") == batch_id)
        counts = new.groupBy(F.window("event_ts", width).alias("w"), "emp_id").agg(F.count("emp_id").alias("scans"))
        write_batch(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "emp_id", "scans"),
                    out_dir, batch_id)
        newest = max(filter(None, (latest, new.agg(F.max("event_ts")).first()[0])), default=None)
        kept = recent.unionByName(new.drop("emp_id")).drop("micro_batch").withColumn("_latest", F.lit(newest).cast("timestamp_ntz"))
        gone = kept.where(late).select("event_id", F.to_date("event_ts").alias("day"))
        write_batch(gone.repartitionByRange("day").sortWithinPartitions("day"), archive_dir, batch_id)
        write_batch(kept.where(~late).drop("_latest"), recent_dir, batch_id)

    run_to_end(read_stream(spark, events_path, schema, files_per_batch).writeStream.foreachBatch(save),
               os.path.join(state, "checkpoint"))
    return read_batches(spark, out_dir, COUNT_SCHEMA).groupBy("window_start", "window_end", "emp_id").agg(
        F.sum("scans").alias("scans")).select("window_start", "window_end", "emp_id", "scans")


def stream_carton_tracking(spark: SparkSession, events_path: str, cartons: DataFrame, state: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Tracking messages for each distinct change event that names a carton."""
    schema = spark.read.parquet(events_path).schema
    out_dir = os.path.join(state, "tracking")
    events = read_stream(spark, events_path, schema, files_per_batch).dropDuplicates(["event_id"])

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(S.tracking_messages(batch, cartons), out_dir, batch_id)

    run_to_end(events.writeStream.foreachBatch(save), os.path.join(state, "checkpoint"))
    return read_batches(spark, out_dir, TRACKING_SCHEMA).drop("micro_batch")


def stream_receipt_progress(spark: SparkSession, events_path: str, cartons: DataFrame, lines: DataFrame,
                            state: str, files_per_batch: int | None = None) -> DataFrame:
    """Live planned, received and remaining cartons per receipt.

    Received scans count each serial once (checkpointed de-duplication).
    Each micro-batch writes its new counts per receipt, the running totals
    (the previous totals plus the batch's counts, one row per receipt) and
    a progress message for every receipt it changed.  Receipts that it made
    complete go to the folder ``completed``, where later jobs take them.
    """
    schema = spark.read.parquet(events_path).schema
    counts_dir, totals_dir = os.path.join(state, "scanned"), os.path.join(state, "totals")
    msg_dir = os.path.join(state, "messages")
    received = (read_stream(spark, events_path, schema, files_per_batch)
                .filter(F.col("receive_type") == "R").select("serial_no").dropDuplicates(["serial_no"]))
    serials = cartons.select(F.col("runningno").alias("serial_no"), F.col("invoiceno").alias("receivingkey"))

    def save(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(serials, "serial_no").groupBy("receivingkey").agg(F.count("*").alias("n"))
        write_batch(new, counts_dir, batch_id)
        fresh = read_batches(spark, counts_dir, SCANNED_SCHEMA).filter(F.col("micro_batch") == batch_id) \
            .drop("micro_batch")
        earlier = [b for b in batch_folders(spark, totals_dir) if b < batch_id]
        prev = (read_batches(spark, totals_dir, SCANNED_SCHEMA).filter(F.col("micro_batch") == earlier[-1])
                .drop("micro_batch") if earlier else fresh.limit(0))
        totals = prev.unionByName(fresh).groupBy("receivingkey").agg(F.sum("n").cast("bigint").alias("n"))
        write_batch(totals, totals_dir, batch_id)
        so_far = read_batches(spark, totals_dir, SCANNED_SCHEMA).filter(F.col("micro_batch") == batch_id)
        touched = fresh.select("receivingkey")
        progress = S.receipt_scan_progress(lines.join(touched, "receivingkey", "left_semi"), so_far)
        write_batch(progress.filter("complete").select("receivingkey"), os.path.join(state, "completed"), batch_id)
        body = F.struct(F.col("receivingkey").alias("receive_no"), "plan_ctn", "rec_ctn",
                        F.col("remaining").alias("diff_ctn"), "complete")
        write_batch(progress.select(F.col("receivingkey").alias("receive_no"),
                                    F.to_json(body, {"ignoreNullFields": "false"}).alias("message")),
                    msg_dir, batch_id)

    run_to_end(received.writeStream.foreachBatch(save), os.path.join(state, "checkpoint"))
    done = batch_folders(spark, totals_dir)
    totals = read_batches(spark, totals_dir, SCANNED_SCHEMA)
    totals = totals.filter(F.col("micro_batch") == done[-1]) if done else totals
    return S.receipt_scan_progress(lines, totals)
