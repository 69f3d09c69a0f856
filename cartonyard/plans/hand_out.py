"""Cartons that each run hands out once, and publications that each run continues."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonyard.operators import orders as O
from cartonyard.operators.tables import backfill, null_safe_join_condition
from cartonyard.plans.storage import HashedTable, RunFolder, RunSeries
from cartonyard.sources import edi


def hand_out(series: RunSeries, flags: HashedTable, cartons: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` takes from the carton table, whose cartons are marked checked from then on.

    The marks lie in ``flags`` and count over the table's own.  The rows are
    fixed before they are marked: a run that stopped in between gives the same
    rows again, and no later run gives them.
    """
    run, marked = series.open(), flags.read()
    rows = run.step("rows", lambda: choose(cartons if marked is None else backfill(cartons, marked, ["runningno"], ["is_check"])))
    flags.upsert(rows.select("runningno", F.lit(True).alias("is_check")))
    series.close(run)
    return rows


def without(rows: DataFrame, earlier: DataFrame | None, keys: list[str]) -> DataFrame:
    """The rows whose key, NULLs included, no earlier run has."""
    return rows if earlier is None else rows.join(earlier, null_safe_join_condition(rows, earlier, keys), "left_anti")


def publish_plans(series: RunSeries, plans: DataFrame) -> DataFrame:
    """Append the plan records that no earlier run published to the floor's plans; returns these records."""
    record = ["file_name", "line_no"]
    run, before = series.open(), series.all("floor_plans")
    new = run.step("floor_plans", lambda: without(O.with_factory(O.distinct_records(plans)), before, record))
    series.close(run)
    return new


def open_invoices(series: RunSeries, orders: DataFrame, consignees: DataFrame) -> DataFrame:
    """Invoices of all ``orders``: known ones as they were opened, the others numbered on from the last run's counters."""
    run, before = series.open(), series.all("invoices")
    book = series.last("consignees")
    new = run.step("invoices", lambda: O.number_invoices(
        without(orders, before, O.ORDER_KEY), consignees if book is None else O.continued_counters(consignees, book), opened=before))
    run.step("consignees", lambda: O.consignee_counters(new, consignees if book is None else O.continued_counters(consignees, book)))
    series.close(run)
    found = new if before is None else new.unionByName(before)
    return found.join(orders, null_safe_join_condition(found, orders, O.ORDER_KEY), "left_semi")


def write_new_files(run: RunFolder, files: DataFrame, register: DataFrame | None) -> DataFrame:
    """Write the report, records and rejects of the landed files that ``register`` lacks; returns the report."""
    report, plans, receipts, rejects = edi.load_edi_files(files, register)
    report = run.step("report", lambda: report)
    run.step("register", lambda: report.filter("loaded").select("file_name", "path"))
    for name, rows in (("plans", plans), ("receipts", receipts), ("rejects", rejects)):
        run.step(name, lambda rows=rows: rows)
    return report


def ingest_files(series: RunSeries, files: DataFrame) -> DataFrame:
    """Load the landed files that no earlier run loaded, and register their names.

    The report covers all files; ``loaded`` tells which of them have been loaded, now or before.
    """
    run, register = series.open(), series.all("register")
    report = write_new_files(run, files, register)
    series.close(run)
    if register is None:
        return report
    known = register.select("path", F.lit(True).alias("_known")).distinct()
    return report.join(known, "path", "left").withColumn("loaded", F.col("loaded") | F.col("_known").isNotNull()).drop("_known")
