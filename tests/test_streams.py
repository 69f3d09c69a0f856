"""Streams over several micro-batches, stopped and restarted, end equal to
the batch computation over the whole table."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartonyard.operators import receiving as rcv
from cartonyard.operators import scans as S
from cartonyard.streaming import scans as stream_scans
from cartonyard.streaming.common import read_batches

from .conftest import data_dir
from .helpers import rows_of


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows, in table order, as ``parts`` files with rising times."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def staged(scratch, src, parts):
    """All parts in a staging folder; the stream folder gets them in two arrivals."""
    stage = os.path.join(scratch, "stage")
    paths = split_table(src, stage, parts)
    live = os.path.join(scratch, "live")
    os.makedirs(live)

    def arrive(upto):
        for p in paths[:upto]:
            target = os.path.join(live, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
    return live, arrive


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_carton_mirror_survives_restart(spark, scratch, tables):
    root = data_dir(tables)
    cartons = spark.read.parquet(os.path.join(root, "cartons.parquet"))
    events = spark.read.parquet(os.path.join(root, "scan_events.parquet"))
    live, arrive = staged(scratch, os.path.join(root, "scan_events.parquet"), 4)
    state = os.path.join(scratch, "state")
    arrive(2)
    stream_scans.carton_mirror_run(spark, live, cartons, state, files_per_batch=1)
    arrive(4)
    got = stream_scans.carton_mirror_run(spark, live, cartons, state, files_per_batch=1)
    assert rows_of(got.collect()) == rows_of(S.apply_scans(cartons, events).collect())


def test_carton_mirror_stock_and_history(spark, scratch):
    """The stock written after the last batch equals a recount of the final
    carton table; every batch keeps its placements."""
    from pyspark.sql import functions as F

    from cartonyard.functions import rules as R
    from cartonyard.streaming.common import batch_folders, read_batches

    root = data_dir("odd")
    cartons = spark.read.parquet(os.path.join(root, "cartons.parquet"))
    live, arrive = staged(scratch, os.path.join(root, "scan_events.parquet"), 3)
    state = os.path.join(scratch, "state")
    arrive(3)
    got = stream_scans.carton_mirror_run(spark, live, cartons, state, files_per_batch=1)
    stock_dir = os.path.join(state, "stock")
    batches = batch_folders(spark, stock_dir)
    assert batches[0] == -1 and len(batches) >= 3
    stock = read_batches(spark, stock_dir, stream_scans.STOCK_SCHEMA).filter(F.col("micro_batch") == batches[-1])
    recount = (got.filter(F.col("shelve").isNotNull() & ~F.col("shelve").isin(*R.ON_HAND_EXCLUDED))
               .groupBy("partno").count())
    assert rows_of(stock.filter("ctn > 0").select("partno", "ctn").collect()) == rows_of(recount.collect())
    placements = read_batches(spark, os.path.join(state, "placements"), stream_scans.PLACEMENT_SCHEMA)
    assert placements.select("micro_batch").distinct().count() == len(batches) - 1
    assert placements.count() >= got.filter("events > 0").count()


@pytest.mark.parametrize("tables, lateness", [("sf0.01", "4 days"), ("odd", "4 days"), ("odd", "1 hour")])
def test_scan_counts_of_shuffled_events_equal_the_batch_count(spark, scratch, tables, lateness):
    """Most events come later than the stream waits for, and repeats of an event lie in different batches."""
    root = data_dir(tables)
    events = spark.read.parquet(os.path.join(root, "scan_events.parquet"))
    shuffled = events.unionByName(events.where("event_id % 5 = 0")).orderBy(F.xxhash64("event_id", F.rand(3))).toArrow()
    pq.write_table(shuffled, os.path.join(scratch, "events.parquet"))
    live, arrive = staged(scratch, os.path.join(scratch, "events.parquet"), 5)
    state = os.path.join(scratch, "state")
    arrive(2)
    stream_scans.scan_counts_stream(spark, live, state, lateness=lateness, files_per_batch=1)
    arrive(5)
    got = stream_scans.scan_counts_stream(spark, live, state, lateness=lateness, files_per_batch=1)
    assert rows_of(got.collect()) == rows_of(S.scan_counts(events).collect())
    recent = read_batches(spark, os.path.join(state, "recent"), stream_scans.EVENT_SCHEMA).where("micro_batch = 4")
    oldest, latest = recent.agg(F.min("event_ts"), F.max("event_ts")).first()
    assert latest - oldest <= (dt.timedelta(4) if lateness == "4 days" else dt.timedelta(hours=1))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_streams_read_single_files_by_any_form_of_path(spark, scratch, scheme):
    path = os.path.join(data_dir("odd"), "scan_events.parquet")
    got = stream_scans.scan_counts_stream(spark, scheme + path, os.path.join(scratch, "state"))
    assert rows_of(got.collect()) == rows_of(S.scan_counts(spark.read.parquet(path)).collect())


def test_tracking_and_receipt_progress_streams(spark, scratch):
    root = data_dir("odd")
    cartons = spark.read.parquet(os.path.join(root, "cartons.parquet"))
    events = spark.read.parquet(os.path.join(root, "scan_events.parquet"))
    lines = rcv.load_receipts(spark.read.parquet(os.path.join(root, "receipt_rows.parquet")))
    live, arrive = staged(scratch, os.path.join(root, "scan_events.parquet"), 3)
    arrive(3)
    got = stream_scans.stream_carton_tracking(spark, live, cartons, os.path.join(scratch, "t"), files_per_batch=1)
    assert rows_of(got.collect()) == rows_of(S.tracking_messages(events, cartons).collect())
    prog = stream_scans.stream_receipt_progress(spark, live, cartons, lines, os.path.join(scratch, "p"),
                                                files_per_batch=1)
    counts = S.received_scans(events, cartons).groupBy("receivingkey").count().withColumnRenamed("count", "n")
    assert rows_of(prog.collect()) == rows_of(S.receipt_scan_progress(lines, counts).collect())
