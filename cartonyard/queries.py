"""Named queries: each reads the warehouse tables under ``root`` and returns
a DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the
defaults a daily or monthly run uses.  The work itself lives in the
operator modules; these functions only choose inputs and parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartonyard.operators import invoices as inv
from cartonyard.operators import loading, notices
from cartonyard.operators import orders, planning
from cartonyard.operators import receiving as rcv
from cartonyard.operators import scans
from cartonyard.operators import shipping as ship
from cartonyard.operators import stock
from cartonyard.plans import catch_up, daily, hand_out, jobs
from cartonyard.plans.storage import HashedTable, RunFolder, RunSeries, VersionedTable, fingerprint
from cartonyard.sources import mailbox
from cartonyard.sources.tables import Warehouse, table_path
from cartonyard.streaming import edi_files as stream_edi
from cartonyard.streaming import locations
from cartonyard.streaming import scans as stream_scans

# Default parameters of the named queries.
MERGE_DAY = "2021-11-10"
STALE_AS_OF = "2022-12-15"
MONTH_START = "2022-11-01 12:00:00"
MONTH_END = "2022-12-01 12:00:00"
REPLAY_START = "2022-12-01 00:00:00"
REPLAY_END = "2022-12-31 23:59:59"
SNAP_DATE = "2022-12-31"
MOVE_AS_OF = "2022-12-31 12:00:00"
MOVE_BATCH = "MOVE-20221231"
HOT_PART = "7150-0A001"
HOLD_SHELF = "S-HOLD"
PENDING_BATCH = 100


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# --- stock ---------------------------------------------------------------

def fifo_summary(spark: SparkSession, root: str) -> DataFrame:
    return stock.fifo_summary(_wh(spark, root).cartons)


def decode_lots(spark: SparkSession, root: str, pivot: int = 2) -> DataFrame:
    return stock.decode_lots(_wh(spark, root).cartons, pivot)


def fifo_pick_list(spark: SparkSession, root: str, part: str = HOT_PART, match: str = "exact") -> DataFrame:
    return stock.fifo_pick_list(_wh(spark, root).cartons, part, match)


def shelf_contents(spark: SparkSession, root: str, shelf: str = HOLD_SHELF) -> DataFrame:
    return stock.shelf_contents(_wh(spark, root).cartons, shelf)


def stale_unshelved(spark: SparkSession, root: str, as_of: str = STALE_AS_OF) -> DataFrame:
    return stock.stale_unshelved(_wh(spark, root).cartons, as_of)


def on_hand(spark: SparkSession, root: str, by_pack: bool = False) -> DataFrame:
    return stock.on_hand(_wh(spark, root).cartons, by_pack=by_pack)


def reconcile_stocktake(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return stock.reconcile_stocktake(w.partner_book, w.stocktake_counts, w.cartons)


def reconcile_serials(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return stock.reconcile_serials(w.partner_serials, w.stocktake_counts)


def stocktake_snapshot(spark: SparkSession, root: str, snap_date: str = SNAP_DATE) -> DataFrame:
    w = _wh(spark, root)
    return stock.stocktake_snapshot(w.stocktake_counts, w.cartons, snap_date)


def stock_movement(spark: SparkSession, root: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    w = _wh(spark, root)
    return stock.stock_movement(w.partner_book, w.cartons, start, end)


def repair_carton_status(spark: SparkSession, root: str) -> DataFrame:
    return stock.repair_carton_status(_wh(spark, root).cartons).select(
        "runningno", "stockquantity", "shelve", "reclocate", "sidte", "sino", "siid")


def move_cartons(spark: SparkSession, root: str, kind: str = "issue", as_of: str = MOVE_AS_OF,
                 batch: str = MOVE_BATCH) -> DataFrame:
    w = _wh(spark, root)
    moved, _ = stock.move_cartons(w.cartons, stock.moves_from_stocktake(w.stocktake_counts), kind, as_of, batch)
    return moved.select("runningno", "shelve", "reclocate", "stockquantity", "sidte")


def register_locations(spark: SparkSession, root: str) -> DataFrame:
    return stock.register_locations(_wh(spark, root).cartons)


def delete_serials(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return stock.delete_serials(w.cartons, w.partner_serials)


def reset_mirror_flags(spark: SparkSession, root: str, start: str = REPLAY_START, end: str = REPLAY_END) -> DataFrame:
    return stock.reset_mirror_flags(_wh(spark, root).cartons, start, end)


def _hand_out(spark: SparkSession, root: str, job: str, choose) -> DataFrame:
    folder = _lasting(spark, job, root)
    return hand_out.hand_out(RunSeries(spark, folder + "/runs"), HashedTable(spark, folder + "/flags", "runningno"),
                             _wh(spark, root).cartons, choose)


def take_pending(spark: SparkSession, root: str, n: int = PENDING_BATCH) -> DataFrame:
    """The next ``n`` cartons; each call over the same ``root`` goes on where the last one ended."""
    return _hand_out(spark, root, "take_pending", lambda cartons: stock.take_pending(cartons, n))


def carton_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the cartons that no earlier call over the same ``root`` returned."""
    return _hand_out(spark, root, "carton_events", stock.carton_events)


# --- receiving -------------------------------------------------------------

def load_receipts(spark: SparkSession, root: str) -> DataFrame:
    return rcv.load_receipts(_wh(spark, root).receipt_rows)


def route_receipts(spark: SparkSession, root: str) -> DataFrame:
    return rcv.route_receipts(_wh(spark, root).receipt_rows)


def receipt_progress(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return rcv.receipt_progress(rcv.load_receipts(w.receipt_rows), w.cartons)


def progress_messages(spark: SparkSession, root: str) -> DataFrame:
    return rcv.progress_messages(receipt_progress(spark, root))


def ingest_digest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return rcv.ingest_digest(rcv.load_receipts(_wh(spark, root).receipt_rows), as_of)


def clean_part_names(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return rcv.clean_part_names(w.receipt_rows, w.plan_lines)


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    run = RunFolder(spark, _state(spark, "resolve_keys", root))
    out, rejects = rcv.resolve_keys(w.receipt_rows, w.plan_lines)
    run.step("rejects", lambda: rejects)
    return out


def open_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return rcv.open_receipt_lines(rcv.load_receipts(w.receipt_rows), w.cartons)


def recount_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return rcv.recount_receipt_lines(rcv.load_receipts(w.receipt_rows), w.cartons)


def publish_receipts(spark: SparkSession, root: str) -> DataFrame:
    return rcv.publish_receipts(rcv.load_receipts(_wh(spark, root).receipt_rows))


def merge_receipts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Merged receipts of ``as_of``; by default of every receipt date, each day on its own."""
    merged, _ = rcv.merge_receipts(rcv.load_receipts(_wh(spark, root).receipt_rows), as_of)
    return merged


def allocate_cartons(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return rcv.allocate_cartons(rcv.load_receipts(w.receipt_rows), w.cartons).select(
        "runningno", "receivingkey", "partno", "receivingseq", "rank_in_line")


def _merged(spark: SparkSession, root: str, as_of: str | None):
    w = _wh(spark, root)
    lines = rcv.load_receipts(w.receipt_rows)
    _, members = rcv.merge_receipts(lines, as_of)
    replan = rcv.replan_merged_receipts(members, lines, w.cartons)
    return w, lines, members, replan


def replan_merged_receipts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return _merged(spark, root, as_of)[3]


def close_merged_receipts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    _, lines, members, replan = _merged(spark, root, as_of)
    return rcv.close_merged_receipts(members, replan, lines)


def split_merged_cartons(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    w, lines, members, replan = _merged(spark, root, as_of)
    return rcv.split_merged_cartons(members, replan, lines, w.cartons)


# --- order plans -------------------------------------------------------------

PLAN_AS_OF = "2022-07-06"


def assign_order_group(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return orders.assign_order_group(w.plan_lines, w.grouping_rules)


def assign_zone(spark: SparkSession, root: str) -> DataFrame:
    return orders.assign_zone(_wh(spark, root).plan_lines)


def shipping_terms(spark: SparkSession, root: str) -> DataFrame:
    return orders.shipping_terms(_wh(spark, root).plan_lines)


def plans_due(spark: SparkSession, root: str, as_of: str = PLAN_AS_OF) -> DataFrame:
    return orders.plans_due(_wh(spark, root).plan_lines, as_of)


def order_headers(spark: SparkSession, root: str, as_of: str = PLAN_AS_OF) -> DataFrame:
    w = _wh(spark, root)
    return orders.order_headers(w.plan_lines, w.grouping_rules, as_of)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_lines(_wh(spark, root).plan_lines)


def number_invoices(spark: SparkSession, root: str, as_of: str = PLAN_AS_OF) -> DataFrame:
    """Orders numbered by an earlier call over the same ``root`` keep their invoices."""
    w = _wh(spark, root)
    return hand_out.open_invoices(RunSeries(spark, _lasting(spark, "number_invoices", root)),
                                  orders.order_headers(w.plan_lines, w.grouping_rules, as_of), w.consignee_book)


def derive_consignees(spark: SparkSession, root: str) -> DataFrame:
    return orders.derive_consignees(_wh(spark, root).plan_lines)


def publish_order_plans(spark: SparkSession, root: str) -> DataFrame:
    plans = _wh(spark, root).plan_lines
    hand_out.publish_plans(RunSeries(spark, _lasting(spark, "publish_order_plans", root)), plans)
    return orders.publish_order_plans(plans)


def plan_history(spark: SparkSession, root: str, pono: str | None = None, partno: str | None = None) -> DataFrame:
    """Revisions of one PO line; by default of the line revised most often."""
    return orders.plan_history(_wh(spark, root).plan_lines, pono, partno)


def part_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return orders.part_dimensions(_wh(spark, root).plan_lines)


def classify_parts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return orders.classify_parts(w.cartons, w.plan_lines, w.receipt_rows)


# --- packing lists -------------------------------------------------------------

TICKET_AS_OF = "2022-12-31"


def _matched(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return ship.matched_rows(ship.clean_packing_list(w.packing_rows), w.plan_lines)


def clean_packing_list(spark: SparkSession, root: str) -> DataFrame:
    return ship.clean_packing_list(_wh(spark, root).packing_rows)


def match_packing_list(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return ship.match_packing_list(ship.clean_packing_list(w.packing_rows), w.plan_lines)


def build_pallets(spark: SparkSession, root: str) -> DataFrame:
    pallets, _ = ship.build_pallets(_matched(spark, root))
    return pallets


def issue_tickets(spark: SparkSession, root: str, as_of: str = TICKET_AS_OF, seed: int = 1) -> DataFrame:
    return ship.issue_tickets(_matched(spark, root), as_of, seed).select(
        "ticket_no", "invoice", "label", "source_file", "row_no", "seq")


# --- landed EDI files --------------------------------------------------------------


def ingest_edi_files(spark: SparkSession, root: str) -> DataFrame:
    """Each file's records are written by the first call over the same ``root`` that sees it."""
    return hand_out.ingest_files(RunSeries(spark, _lasting(spark, "ingest_edi_files", root)), _wh(spark, root).landed_files)


# --- scans and streams -------------------------------------------------------------

PURGE_AS_OF = "2022-12-28"


def _state(spark: SparkSession, job: str, root: str, *params, run_id: str | None = None) -> str:
    """The state folder of one run of ``job`` over ``root`` with ``params``.

    Each call is a new run unless ``run_id`` names an earlier one to resume,
    so state left by another run (or another version of the code) is never
    picked up by accident.
    """
    import hashlib
    import uuid
    from cartonyard.session import state_folder
    key = hashlib.sha1("|".join([os.path.abspath(root), *map(str, params)]).encode()).hexdigest()[:16]
    return state_folder(spark, job, f"{key}/{run_id or uuid.uuid4().hex}")


def _lasting(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps what its next run over ``root`` needs.

    It lies below the folder that the setting ``spark.cartonyard.state.dir``
    names.  Without that setting the state ends with the application.
    """
    import hashlib
    from cartonyard.session import state_folder
    name = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    base = spark.conf.get("spark.cartonyard.state.dir", None)
    return os.path.join(base, job, name) if base else state_folder(spark, job, f"{spark.sparkContext.applicationId}-{name}")


def purge_scan_events(spark: SparkSession, root: str, as_of: str = PURGE_AS_OF) -> DataFrame:
    return scans.purge_scan_events(_wh(spark, root).scan_events, as_of)


def carton_changes(spark: SparkSession, root: str, shelf_only: bool = False) -> DataFrame:
    """Changes between the carton table and the same table with the scans applied."""
    w = _wh(spark, root)
    before = w.cartons.select("runningno", "partno", "shelve", "is_check")
    after = scans.apply_scans(w.cartons, w.scan_events).select("runningno", "partno", "shelve", "is_check")
    return scans.carton_changes(before, after, shelf_only=shelf_only)


def carton_mirror_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    state = _state(spark, "carton_mirror", root, run_id=run_id)
    return stream_scans.carton_mirror_run(spark, table_path(root, "scan_events"), w.cartons, state)


def carton_location_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """``state`` names the folder that all runs share; by default there is one for each ``root``."""
    return locations.carton_location_history(spark, table_path(root, "scan_events"), _wh(spark, root).cartons,
                                             state or _lasting(spark, "carton_locations", root))


def scan_counts(spark: SparkSession, root: str, width: str = "1 hour", lateness: str = "4 days",
                run_id: str | None = None) -> DataFrame:
    state = _state(spark, "scan_counts", root, width, lateness, run_id=run_id)
    return stream_scans.scan_counts_stream(spark, table_path(root, "scan_events"), state, width, lateness)


def stream_carton_tracking(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    state = _state(spark, "carton_tracking", root, run_id=run_id)
    return stream_scans.stream_carton_tracking(spark, table_path(root, "scan_events"), w.cartons, state)


def stream_receipt_progress(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    state = _state(spark, "receipt_progress", root, run_id=run_id)
    return stream_scans.stream_receipt_progress(spark, table_path(root, "scan_events"), w.cartons,
                                                rcv.load_receipts(w.receipt_rows), state)


def stream_edi_files(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    state = _state(spark, "edi_files", root, run_id=run_id)
    return stream_edi.stream_edi_files(spark, table_path(root, "landed_files"), state)


# --- jobs --------------------------------------------------------------------------

SEED = 1


def inbound_receiving_run(spark: SparkSession, root: str, as_of: str = MERGE_DAY,
                          run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return jobs.inbound_receiving_run(spark, w.receipt_rows, w.cartons, as_of,
                                      _state(spark, "inbound_receiving", root, as_of, run_id=run_id))


def order_generation_run(spark: SparkSession, root: str, as_of: str = PLAN_AS_OF,
                         run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return jobs.order_generation_run(spark, w.plan_lines, w.grouping_rules, as_of,
                                     _state(spark, "order_generation", root, as_of, run_id=run_id))


def packing_invoice_run(spark: SparkSession, root: str, as_of: str = TICKET_AS_OF, seed: int = SEED,
                        run_id: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return jobs.packing_invoice_run(spark, w.packing_rows, w.plan_lines, as_of, seed,
                                    _state(spark, "packing_invoice", root, as_of, seed, run_id=run_id))


def stocktake_run(spark: SparkSession, root: str, snap_date: str = SNAP_DATE, run_id: str | None = None,
                  history: str | None = None) -> DataFrame:
    """``history`` names the shared dated history table; by default it sits in the run's folder."""
    w = _wh(spark, root)
    folder = _state(spark, "stocktake", root, snap_date, run_id=run_id)
    return jobs.stocktake_run(spark, w.stocktake_counts, w.partner_book, w.partner_serials, w.cartons,
                              snap_date, folder, history or os.path.join(folder, "history"))


# --- invoices and notices ------------------------------------------------------------

def _packing_run(spark: SparkSession, root: str) -> RunFolder:
    """The folder of steps that the packing-list queries of this application share while their tables stay the same."""
    from cartonyard.session import state_folder
    tables = ("packing_rows", "plan_lines", "consignee_book", "grouping_rules", "scan_outs", "cartons", "territories")
    key = fingerprint(spark, [table_path(root, name) for name in tables])
    return RunFolder(spark, state_folder(spark, "packing", f"{spark.sparkContext.applicationId}-{key}"))


def invoice_state(spark: SparkSession, root: str, as_of: str = TICKET_AS_OF, seed: int = SEED) -> dict:
    """The packing-list invoices and everything built from them, as DataFrames.

    The matches, the invoice plans and the tickets are written once and read
    back by all queries that start from them.
    """
    w, run = _wh(spark, root), _packing_run(spark, root)
    matched = run.step("matched", lambda: _matched(spark, root))
    iplans = run.step("iplans", lambda: inv.invoice_plans(matched, w.plan_lines))
    built = inv.orders_from_packing_list(iplans, w.consignee_book)
    pallets, pallet_lines = ship.build_pallets(matched)
    tickets = run.step(f"tickets-{as_of}-{seed}", lambda: ship.issue_tickets(matched, as_of, seed))
    sizes = inv.packing_sizes(w.packing_rows)
    return {"run": run, "tables": w, "matched": matched, "iplans": iplans, **built, "pallets": pallets,
            "pallet_lines": pallet_lines, "tickets": tickets, "specs": inv.pallet_specs(pallet_lines, iplans, sizes),
            "size_runs": inv.size_runs(ship.box_runs(matched), iplans, sizes),
            "pack_details": run.step(f"pack_details-{as_of}-{seed}", lambda: inv.issue_pack_details(tickets, iplans, w.grouping_rules))}


def orders_from_packing_list(spark: SparkSession, root: str) -> DataFrame:
    return invoice_state(spark, root)["invoices"]


def issue_headers(spark: SparkSession, root: str) -> DataFrame:
    s = invoice_state(spark, root)
    return inv.issue_headers(s["invoices"], s["order_lines"])


def issue_lines(spark: SparkSession, root: str) -> DataFrame:
    return inv.issue_lines(invoice_state(spark, root)["order_lines"])


def issue_pallets(spark: SparkSession, root: str) -> DataFrame:
    s = invoice_state(spark, root)
    return inv.issue_pallets(s["pallets"], s["specs"])


def issue_pack_details(spark: SparkSession, root: str) -> DataFrame:
    return invoice_state(spark, root)["pack_details"]


def stamp_plans(spark: SparkSession, root: str) -> DataFrame:
    s = invoice_state(spark, root)
    return inv.stamp_plans(s["tables"].plan_lines, inv.issue_headers(s["invoices"], s["order_lines"]), s["orders"])


def dimension_runs(spark: SparkSession, root: str) -> DataFrame:
    return notices.dimension_runs(invoice_state(spark, root)["size_runs"])


def dimension_groups(spark: SparkSession, root: str) -> DataFrame:
    s = invoice_state(spark, root)
    return notices.dimension_groups(s["specs"], s["tickets"])


def link_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses kept in the consignee book, linked to the consignees seen on plans."""
    from pyspark.sql import functions as F
    w = _wh(spark, root)
    sheet = w.consignee_book.select(F.monotonically_increasing_id().alias("row_no"), "cust_code", "cust_name",
                                    "address")
    return inv.link_addresses(sheet, orders.derive_consignees(w.plan_lines))


# --- loading and notices ---------------------------------------------------------------

NOTICE_AS_OF = "2022-12-31 18:00:00"


def lot_recall_trace(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return loading.lot_recall_trace(w.cartons, w.scan_outs, ship.clean_packing_list(w.packing_rows))


def _loading(spark: SparkSession, root: str) -> tuple[dict, DataFrame, DataFrame]:
    """The invoices' state, the scans with their tickets, and what each ticket holds."""
    built = invoice_state(spark, root)
    w, run = built["tables"], built["run"]
    scans = run.step("scans", lambda: loading.ticket_scans(built["tickets"], w.scan_outs, w.cartons))
    return built, scans, run.step("loaded_tickets", lambda: loading.loaded_tickets(scans))


def order_fulfilment_report(spark: SparkSession, root: str) -> DataFrame:
    built, _, loaded = _loading(spark, root)
    plans = built["tables"].plan_lines
    return loading.order_fulfilment(orders.order_lines(plans), plans, built["tickets"], loaded)


def _picks(scans: DataFrame) -> DataFrame:
    return scans.filter("reason IS NULL").withColumn("pick_order", scans["scan_order"])


def bind_tickets(spark: SparkSession, root: str) -> DataFrame:
    built, scans, _ = _loading(spark, root)
    return inv.bind_tickets(_picks(scans), built["tables"].cartons, built["pack_details"])[0]


def resolve_scan_outs(spark: SparkSession, root: str) -> DataFrame:
    built, scans, _ = _loading(spark, root)
    return inv.resolve_scan_outs(_picks(scans), built["pack_details"], built["tables"].cartons)


def invoice_readiness(spark: SparkSession, root: str) -> DataFrame:
    return inv.invoice_readiness(orders_from_packing_list(spark, root), bind_tickets(spark, root))


def mailbox_listing(spark: SparkSession, root: str, as_of: str | None = None, look_back_days: int = 1) -> DataFrame:
    """Files on the stored mailbox pages; with ``as_of`` only those of the days before it."""
    return mailbox.mailbox_listing(_wh(spark, root).mailbox_pages.withColumnRenamed("page", "page_id"), as_of, look_back_days)


# --- planning over both factories, reservation, republishing -------------------------------

SUPPLY_AS_OF = "2022-09-05"


def part_supply_plan(spark: SparkSession, root: str, as_of: str = SUPPLY_AS_OF) -> DataFrame:
    w = _wh(spark, root)
    return planning.part_supply_plan(orders.order_lines(w.plan_lines), rcv.load_receipts(w.receipt_rows), w.cartons, as_of)


def plan_change_report(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_change_report(_wh(spark, root).plan_lines)


def order_catch_up_run(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                       state: str | None = None) -> DataFrame:
    """``state`` names the folder that all runs share; by default there is one for each ``root``."""
    w = _wh(spark, root)
    series = RunSeries(spark, state or _lasting(spark, "order_catch_up", root))
    return catch_up.order_catch_up_run(series, w.plan_lines, w.grouping_rules, start, end)


def edi_daily_run(spark: SparkSession, root: str, as_of: str | None = None, state: str | None = None) -> DataFrame:
    w = _wh(spark, root)
    return daily.edi_daily_run(RunSeries(spark, state or _lasting(spark, "edi_daily", root)), w.landed_files, w.grouping_rules, as_of)
