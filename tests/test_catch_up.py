"""Orders of a period equal those of a plain loop over its days, in one run or several."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cartonyard import queries as q
from cartonyard.functions import rules as R
from cartonyard.operators import orders as O
from cartonyard.plans.catch_up import new_records, order_catch_up_run
from cartonyard.plans.storage import RunSeries

from .conftest import data_dir


def tables(spark, name):
    return [spark.read.parquet(os.path.join(data_dir(name), f"{table}.parquet")) for table in ("plan_lines", "grouping_rules")]


def day_by_day(plans, rules, start, end):
    """The same rule as stated: each day takes what is known and due and not taken before."""
    known = O.distinct_records(O.inj_plans(plans)).withColumn("order_type", R.order_type("reasoncd"))
    rows = O.with_zone(O.with_order_group(known, rules)).collect()
    taken, orders = set(), defaultdict(list)
    day = start
    while day <= end:
        monday = day - dt.timedelta(day.weekday()) + dt.timedelta(7)
        for r in rows:
            record = (r.file_name, r.line_no)
            if (record not in taken and r.upddte.date() <= day and monday <= r.etdtap <= monday + dt.timedelta(6)
                    and r.etdtap.year == day.year):
                taken.add(record)
                key = (r.biac, r.bishpc, r.shiptype, r.etdtap, r.order_group, r.pc, r.commercial, r.order_type, r.bioabt, r.zone)
                orders[key].append((day, r.balqty / r.bistdp if r.bistdp else Decimal(0)))
        day += dt.timedelta(1)
    return {(*key, min(found)[0], max(found)[0], len({day for day, _ in found}), len(found),
             int(sum(n for _, n in found).quantize(Decimal(1), ROUND_HALF_UP))) for key, found in orders.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_period_equals_a_loop_over_its_days(spark, scratch, name):
    plans, rules = tables(spark, name)
    start, end = plans.agg(F.to_date(F.min("upddte")), F.max("etdtap")).first()
    want = day_by_day(plans, rules, start, end)
    whole = RunSeries(spark, scratch + "/whole")
    got = order_catch_up_run(whole, plans, rules).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)
    again = order_catch_up_run(whole, plans, rules).collect()
    assert sorted(again, key=str) == sorted(got, key=str)
    assert whole.last("taken").count() == 0 and len(whole.closed()) == 2

    split = RunSeries(spark, scratch + "/split")
    middle = start + (end - start) / 2
    order_catch_up_run(split, plans, rules, start, middle)
    rest = middle + dt.timedelta(1), end
    stopped = split.open(*map(str, rest))  # a run that wrote only its first step
    stopped.step("taken", lambda: new_records(plans, rules, *rest, split.all("taken"), split.last("orders"), None))
    parts = order_catch_up_run(split, plans, rules, *rest).collect()
    assert {tuple(row) for row in parts} == want


def test_invoiced_orders_take_no_further_records(spark, scratch):
    plans, rules = tables(spark, "sf0.001")
    series = RunSeries(spark, scratch)
    dated = plans.withColumn("upddte", F.when(F.col("line_no") % 2 == 0, F.lit("2021-01-01").cast("timestamp_ntz")).otherwise(F.col("upddte")))
    order_catch_up_run(series, dated.where("line_no % 2 = 0"), rules, "2021-01-01", "2023-01-31")
    first = series.last("orders")
    order_catch_up_run(series, dated, rules, "2021-01-01", "2023-01-31", invoiced=first)
    both = series.last("orders")
    assert {row.order_no for row in both.collect()} == {1, 2}
    assert {tuple(row[:12]) for row in first.collect()} <= {tuple(row[:12]) for row in both.collect()}
    assert series.all("taken").groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_default_runs_share_their_state(spark):
    root = data_dir("sf0.001")
    first = q.order_catch_up_run(spark, root, end="2022-03-01").count()
    assert q.order_catch_up_run(spark, root).count() > first > 0
