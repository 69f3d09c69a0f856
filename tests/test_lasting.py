"""What a run leaves for the next one: marks, counters, registers and tables."""

import os

import pytest
from pyspark.sql import functions as F

from cartonyard import queries as q
from cartonyard.operators import notices, orders as O
from cartonyard.plans import hand_out
from cartonyard.plans.storage import HashedTable, RunSeries
from cartonyard.sources.tables import read_table

from .conftest import data_dir
from .helpers import rows_of


def files_of(folder):
    return {os.path.join(place, name) for place, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_hashed_table_rewrites_only_what_changes(spark, scratch):
    table = HashedTable(spark, scratch + "/t", "id", folders=16)
    assert table.read() is None
    table.upsert(spark.range(200).select(F.col("id").cast("string"), F.lit(0).alias("n")))
    before = files_of(table.rows)
    table.upsert(spark.createDataFrame([("7", 1), ("new", 2)], "id string, n int"))
    after = files_of(table.rows)
    assert 14 <= len({os.path.dirname(path) for path in before & after}) < 16
    assert {(row.id, row.n) for row in table.read().collect()} == {(str(i), int(i == 7)) for i in range(200)} | {("new", 2)}


def test_hashed_table_finishes_a_change_that_stopped(spark, scratch, monkeypatch):
    table = HashedTable(spark, scratch + "/t", "id", folders=4)
    table.upsert(spark.range(50).select("id", F.lit("a").alias("v")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HashedTable, "_replace", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        table.upsert(spark.range(5).select("id", F.lit("b").alias("v")))
    found = HashedTable(spark, scratch + "/t", "id", folders=4).read().collect()
    assert {(row.id, row.v) for row in found} == {(i, "b" if i < 5 else "a") for i in range(50)}


def test_cartons_are_handed_out_once(spark):
    root = data_dir("sf0.001")
    pending = read_table(spark, root, "cartons").where("NOT coalesce(is_check, false)").orderBy("upddte", "runningno")
    want = [row.runningno for row in pending.collect()]
    first, second = ([row.runningno for row in q.take_pending(spark, root, n=7).orderBy("pos").collect()] for _ in range(2))
    assert first + second == want[:14]
    assert {row.runningno for row in q.carton_events(spark, root).collect()} == set(want)
    assert q.carton_events(spark, root).isEmpty()


def test_state_lasts_where_the_session_says(spark, scratch):
    root = data_dir("sf0.001")
    spark.conf.set("spark.cartonyard.state.dir", scratch)
    try:
        first = q.take_pending(spark, root, n=3)
        assert all(path.startswith(f"file://{scratch}/take_pending/") for path in first.inputFiles())
    finally:
        spark.conf.unset("spark.cartonyard.state.dir")


def test_a_batch_that_was_not_marked_comes_again(spark, scratch):
    cartons = read_table(spark, data_dir("sf0.001"), "cartons")
    choose = lambda table: table.where("NOT coalesce(is_check, false)").orderBy("runningno").limit(3).select("runningno")
    series, flags = RunSeries(spark, scratch + "/runs"), HashedTable(spark, scratch + "/flags", "runningno", folders=4)
    fixed = series.open().step("rows", lambda: choose(cartons))  # and then the run stopped
    again = hand_out.hand_out(series, flags, cartons, choose)
    assert rows_of(again.collect()) == rows_of(fixed.collect())
    assert again.join(hand_out.hand_out(series, flags, cartons, choose), "runningno").isEmpty()


def test_invoices_are_numbered_on(spark, scratch):
    root = data_dir("sf0.01")
    plans, rules, book = (read_table(spark, root, name) for name in ("plan_lines", "grouping_rules", "consignee_book"))
    orders = O.order_headers(plans, rules, "2022-07-06")
    some = orders.orderBy(*O.ORDER_KEY).limit(3)
    series = RunSeries(spark, scratch)
    first = hand_out.open_invoices(series, some, book).collect()
    both = hand_out.open_invoices(series, orders, book).collect()
    assert 0 < len(first) < len(both) == orders.count() and set(first) <= set(both)
    for name in ("zone_code", "references_id"):
        assert len({row[name] for row in both}) == len(both)
    assert len({(row.prefix_code, row.bishpc, row.running_seq) for row in both}) == len(both)
    assert set(hand_out.open_invoices(series, orders, book).collect()) == set(both)
    stored = {(row.factory, row.prefix_code): row.n for row in series.last("consignees").groupBy("factory", "prefix_code").agg(
        F.max("last_running_no").alias("n")).collect()}
    assert all(row.running_seq <= stored["INJ", row.prefix_code] for row in both)


def test_fields_of_notices_keep_wide_numbers_apart(spark):
    boxes = spark.createDataFrame([("C", 100), ("C", 1000), ("P", 7)], "pallet_type string, pallet_no int")
    fields = boxes.select(notices.pallet_field(F.col("pallet_type"), F.col("pallet_no"))).collect()
    assert [row[0] for row in fields] == ["1C100", "1C1000", "1P007"]
    invoices = spark.createDataFrame([("TI1", "SP000001"), ("TI2", ".")], "invoice string, operator string")
    runs = spark.createDataFrame([("TI1", 1, "P", "1-3", 110, 90, 80, 3), ("TI2", 1, "C", "4-4", 12345, 1, 1, 1), ("TI2", 2, "C", "5-5", 9, 1, 1, 1)],
                                 "invoice string, line_no long, pallet_type string, range string, width int, length int, height int, pallets long")
    good, rejects = notices.split_unsendable(notices.notice_sizes(invoices, runs, "2022-12-31 18:00:00"))
    assert [row.line for row in good.collect()] == [
        "BR00TI1       01P/NO.1-3" + " " * 42 + "01100090008000300000CM/P.     SP000001  20221231180000"]
    assert [tuple(row) for row in rejects.collect()] == [("TI2", 5, 1)]
