"""Loading scans: which carton went out in which box, and what that says about
lots, invoices and order lines.

A box is one carton of a packing row; once tickets are issued, it is one
ticket.  Scans are keyed by box and by serial, so a busy invoice or part
never gathers in one task before its counts are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonyard.operators import orders as O

BOX = ["source_file", "row_no", "box_no"]


def lot_recall_trace(cartons: DataFrame, scans: DataFrame, packing: DataFrame) -> DataFrame:
    """Where each production lot's cartons went, by invoice and customer, and how many are in stock.

    ``packing`` holds cleaned packing rows.  A box holds the carton of its
    latest scan; a carton found in several boxes is in the one scanned last.
    """
    boxes = scans.groupBy(*BOX).agg(F.max(F.struct("scanned_ts", "scan_id", "serial_no")).alias("held"))
    placed = (boxes.groupBy(F.col("held.serial_no").alias("runningno"))
              .agg(F.max(F.struct("held.scanned_ts", "held.scan_id", "source_file", "row_no")).alias("box"))
              .select("runningno", "box.scanned_ts", "box.source_file", "box.row_no"))
    rows = packing.select("source_file", "row_no", "invoice", "customer")
    found = (cartons.select("runningno", "partno", "lotno", "stockquantity", "receivingquantity", "invoiceno")
             .join(placed, "runningno", "left").join(rows, ["source_file", "row_no"], "left"))
    return found.groupBy("partno", "lotno", "invoice", "customer").agg(
        F.count("*").alias("cartons"), F.count_if(F.col("stockquantity") > 0).alias("in_stock"),
        F.sum("receivingquantity").cast("decimal(18,3)").alias("pieces"),
        F.count_distinct("invoiceno").alias("receipts"), F.max("scanned_ts").alias("last_out"))


def ticket_scans(tickets: DataFrame, scans: DataFrame, cartons: DataFrame) -> DataFrame:
    """Every scan once, with its ticket and carton, or the ``reason`` why it counts for none."""
    t = tickets.select("ticket_no", "invoice", "source_file", "row_no", F.col("seq").alias("box_no"))
    c = cartons.select(F.col("runningno").alias("serial_no"), F.col("lotno").alias("lot_no"),
                       F.coalesce("palletkey", F.lit("-")).alias("pallet_out"),
                       F.col("receivingquantity").alias("pieces"), F.lit(True).alias("known"))
    j = scans.dropDuplicates(["scan_id"]).join(t.hint("merge"), BOX, "left").join(c.hint("merge"), "serial_no", "left")
    reason = (F.when(F.col("ticket_no").isNull(), "no ticket for this box")
              .when(F.col("known").isNull(), "no such carton"))
    return j.withColumns({"reason": reason, "scan_order": F.struct("scanned_ts", "scan_id")}).drop("known")


def loaded_tickets(scans: DataFrame) -> DataFrame:
    """The carton that each scanned ticket holds: that of its latest accepted scan."""
    held = F.max(F.struct("scan_order", "invoice", "serial_no", "lot_no", "pallet_out", "pieces"))  # scans differ in their order
    return scans.filter("reason IS NULL").groupBy("ticket_no").agg(held.alias("h")).select(
        "ticket_no", "h.invoice", "h.serial_no", "h.lot_no", "h.pallet_out", "h.pieces", "h.scan_order.scanned_ts", "h.scan_order")


def loading_progress(tickets: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per invoice: its tickets, those that hold a carton, their pieces and the last scan."""
    j = tickets.select("ticket_no", "invoice").join(loaded.drop("invoice").hint("merge"), "ticket_no", "left")
    return j.groupBy("invoice").agg(
        F.count("*").alias("tickets"), F.count("serial_no").alias("scanned"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("decimal(18,3)").alias("pieces"),
        (F.count("serial_no") == F.count("*")).alias("is_complete"), F.max("scanned_ts").alias("last_scan"))


def order_fulfilment(lines: DataFrame, plans: DataFrame, tickets: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per order line: cartons ordered, packed and loaded, its invoices, and what is still owed.

    A ticket belongs to the line of the plan record that its packing row ships.
    """
    records = O.distinct_records(plans).select(
        F.col("file_name").alias("plan_file"), F.col("line_no").alias("plan_line"), *O.LINE_KEY)
    per_record = (tickets.select("ticket_no", "invoice", "plan_file", "plan_line")
                  .join(loaded.select("ticket_no", "serial_no"), "ticket_no", "left")
                  .groupBy("plan_file", "plan_line", "invoice").agg(F.count("*").alias("packed"), F.count("serial_no").alias("loaded")))
    shipped = (per_record.join(records, ["plan_file", "plan_line"])
               .groupBy(*O.LINE_KEY).agg(F.sum("packed").alias("packed"), F.sum("loaded").alias("loaded"),
                                         F.count_distinct("invoice").alias("invoices")))
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("packed", "loaded", "invoices")}
    j = lines.select(*O.LINE_KEY, F.col("ctn").cast("decimal(18,3)").alias("ordered")).join(
        shipped, O.LINE_KEY, "left").withColumns(counts)
    return j.select(*O.LINE_KEY, "ordered", "packed", "loaded", "invoices",
                    (F.col("ordered") - F.col("loaded")).cast("decimal(18,3)").alias("owed"))
