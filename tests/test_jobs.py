"""Jobs rerun or resumed after a stop give the same results, apply nothing twice."""

import os

from pyspark.sql import functions as F

from cartonyard.operators import shipping as ship
from cartonyard.plans import jobs
from cartonyard.plans.storage import RunFolder, VersionedTable

from .conftest import data_dir
from .helpers import rows_of


def tables(spark, name="sf0.01"):
    root = data_dir(name)
    return {t: spark.read.parquet(os.path.join(root, f"{t}.parquet"))
            for t in ("receipt_rows", "cartons", "plan_lines", "grouping_rules", "packing_rows",
                      "stocktake_counts", "partner_book", "partner_serials")}


def test_packing_run_rerun_and_resume(spark, scratch):
    t = tables(spark)
    fresh = jobs.packing_invoice_run(spark, t["packing_rows"], t["plan_lines"], "2022-12-31", 41,
                                     os.path.join(scratch, "a"))
    again = jobs.packing_invoice_run(spark, t["packing_rows"], t["plan_lines"], "2022-12-31", 41,
                                     os.path.join(scratch, "a"))
    # a stop after the first two steps, then a resume
    partial = RunFolder(spark, os.path.join(scratch, "b"))
    cleaned = partial.step("cleaned", lambda: ship.clean_packing_list(t["packing_rows"]))
    partial.step("matches", lambda: ship.matched_rows(cleaned, t["plan_lines"]))
    resumed = jobs.packing_invoice_run(spark, t["packing_rows"], t["plan_lines"], "2022-12-31", 41,
                                       os.path.join(scratch, "b"))
    a, b, c = (rows_of(x.collect()) for x in (fresh, again, resumed))
    assert a == b == c
    numbers = sorted(int(r[0][2:]) for r in a)
    assert numbers == list(range(41, 41 + len(numbers)))
    counter = spark.read.parquet(os.path.join(scratch, "a", "counter")).collect()[0].next_ticket
    assert counter == 41 + len(numbers)


def test_inbound_run_is_idempotent(spark, scratch):
    t = tables(spark)
    folder = os.path.join(scratch, "in")
    first = jobs.inbound_receiving_run(spark, t["receipt_rows"], t["cartons"], "2021-11-10", folder)
    second = jobs.inbound_receiving_run(spark, t["receipt_rows"], t["cartons"], "2021-11-10", folder)
    assert rows_of(first.collect()) == rows_of(second.collect())
    alloc = spark.read.parquet(os.path.join(folder, "allocation"))
    assert alloc.count() == alloc.select("runningno").distinct().count()
    merged = spark.read.parquet(os.path.join(folder, "merged_lines"))
    members = spark.read.parquet(os.path.join(folder, "merge_archive"))
    lines = spark.read.parquet(os.path.join(folder, "receipt_lines"))
    member_total = lines.join(members, "receivingkey").agg(F.sum("plnctn")).collect()[0][0]
    assert merged.agg(F.sum("plnctn")).collect()[0][0] == member_total


def test_stocktake_history_one_row_per_date_and_serial(spark, scratch):
    t = tables(spark)
    history = os.path.join(scratch, "history")
    for folder in ("r1", "r2"):  # the second run for the same date starts from scratch
        jobs.stocktake_run(spark, t["stocktake_counts"], t["partner_book"], t["partner_serials"], t["cartons"],
                           "2022-12-31", os.path.join(scratch, folder), history)
    h = VersionedTable(spark, history).read()
    assert h.count() == t["stocktake_counts"].count()
    assert h.select("snap_date", "runningno").distinct().count() == h.count()


def test_order_generation_rerun(spark, scratch):
    t = tables(spark)
    folder = os.path.join(scratch, "og")
    a = jobs.order_generation_run(spark, t["plan_lines"], t["grouping_rules"], "2022-07-06", folder)
    b = jobs.order_generation_run(spark, t["plan_lines"], t["grouping_rules"], "2022-07-06", folder)
    assert rows_of(a.collect()) == rows_of(b.collect())
    lines = spark.read.parquet(os.path.join(folder, "order_lines"))
    key = ["biac", "bishpc", "shiptype", "etdtap", "order_group", "pc", "commercial", "order_type", "bioabt",
           "zone", "pono", "partno"]
    assert lines.count() == lines.select(*key).distinct().count()
