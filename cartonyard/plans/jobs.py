"""The warehouse's batch jobs: daily inbound, weekly order generation,
packing-list invoicing and the monthly stock take.

Every job writes each step to a run folder keyed by its parameters (see
:class:`cartonyard.plans.storage.RunFolder`).  Running a job twice, or
resuming it after a stop at any point, reads committed steps back, so no
carton is allocated twice, no receipt merged twice, no order or ticket
number issued twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonyard.operators import orders as O
from cartonyard.operators import receiving as rcv
from cartonyard.operators import shipping as ship
from cartonyard.operators import stock
from cartonyard.operators.tables import upsert
from cartonyard.plans.storage import RunFolder, VersionedTable, committed


def inbound_receiving_run(spark: SparkSession, records: DataFrame, cartons: DataFrame, as_of,
                          folder: str) -> DataFrame:
    """Load receipts, publish them, merge split receipts, allocate cartons, report progress.

    Returns the progress of every loaded receipt (merge members under their
    own keys).
    """
    run = RunFolder(spark, folder)
    lines = run.step("receipt_lines", lambda: rcv.load_receipts(records))
    headers = run.step("receipts", lambda: rcv.receipt_headers(lines))
    run.step("floor_lines", lambda: rcv.publish_receipts(lines))
    merged = rcv.merge_receipts(lines, as_of)
    run.step("merged_lines", lambda: merged[0])
    members = run.step("merge_archive", lambda: merged[1])
    run.step("live_receipts", lambda: headers.join(members.select("receivingkey"), "receivingkey", "left_anti"))
    allocation = run.step("allocation", lambda: rcv.allocate_cartons(lines, cartons))
    run.step("line_received", lambda: rcv.allocation_line_totals(allocation))
    run.step("cartons_checked", lambda: allocation.select("runningno").distinct()
             .withColumn("is_check", F.lit(True)))
    return run.step("progress", lambda: rcv.receipt_progress(lines, cartons))


def order_generation_run(spark: SparkSession, plans: DataFrame, rules: DataFrame, as_of,
                         folder: str) -> DataFrame:
    """Group due plans, derive masters, create orders and fold their lines.

    Returns one row per order.  The due plans are marked generated, and a
    rerun reuses the committed orders instead of creating new ones.
    """
    run = RunFolder(spark, folder)
    run.step("order_groups", lambda: O.assign_order_group(plans, rules))
    for name, df in O.derive_masters(plans).items():
        run.step(f"masters/{name}", lambda df=df: df)
    orders = run.step("orders", lambda: O.order_headers(plans, rules, as_of))
    due = O.grouped_due(plans, rules, as_of)
    run.step("generated_plans", lambda: due.select("file_name", "line_no", F.lit(True).alias("generated")))

    def lines() -> DataFrame:
        keys = due.select(*O.LINE_KEY, *[c for c in O.ORDER_KEY if c not in O.LINE_KEY]).distinct()
        return O.order_lines(plans).join(keys, O.LINE_KEY)

    run.step("order_lines", lines)
    return orders


def packing_invoice_run(spark: SparkSession, packing_rows: DataFrame, plans: DataFrame, as_of, seed: int,
                        folder: str) -> DataFrame:
    """Clean and match packing lists, build pallets and issue tickets.

    Unmatched rows are written to their own report and get no ticket.  The
    counter's next value is stored with the run.
    """
    run = RunFolder(spark, folder)
    cleaned = run.step("cleaned", lambda: ship.clean_packing_list(packing_rows))
    matched = run.step("matches", lambda: ship.matched_rows(cleaned, plans))
    run.step("unmatched", lambda: matched.filter(~F.col("is_matched")))
    pallets, pallet_lines = ship.build_pallets(matched)
    run.step("pallets", lambda: pallets)
    lines = run.step("pallet_lines", lambda: pallet_lines)
    run.step("packed_per_plan", lambda: ship.packed_per_plan(lines))
    tickets = run.step("tickets", lambda: ship.issue_tickets(matched, as_of, seed))
    run.step("counter", lambda: ship.next_ticket_counter(tickets, seed))
    return tickets.select("ticket_no", "invoice", "label", "source_file", "row_no", "seq")


def stocktake_run(spark: SparkSession, counts: DataFrame, book: DataFrame, serials: DataFrame,
                  cartons: DataFrame, snap_date, folder: str, history: str) -> DataFrame:
    """Snapshot the count into the dated history, reconcile it, recheck moved cartons.

    ``history`` is a versioned table shared by all runs; a rerun for the
    same date updates shelf and pallet of its rows and adds none.
    """
    run = RunFolder(spark, folder)
    snapshot = run.step("snapshot", lambda: stock.stocktake_snapshot(counts, cartons, snap_date))
    if not committed(spark, run.path("history_applied")):
        hist = VersionedTable(spark, history)
        current = hist.read()
        hist.write(snapshot if current is None else
                   upsert(current, snapshot, keys=["snap_date", "runningno"], update_cols=["shelve", "palletno"]))
        run.step("history_applied", lambda: spark.range(1).select(F.lit(snap_date).cast("date").alias("snap_date")))
    run.step("serial_checks", lambda: stock.reconcile_serials(serials, counts))
    moved, rejects = stock.move_cartons(cartons, stock.moves_from_stocktake(counts), "issue",
                                        F.lit(snap_date).cast("timestamp_ntz"), f"STK-{snap_date}")
    run.step("rechecked", lambda: moved)
    run.step("recheck_rejects", lambda: rejects)
    return run.step("reconcile", lambda: stock.reconcile_stocktake(book, counts, cartons))
