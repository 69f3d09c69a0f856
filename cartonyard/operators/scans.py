"""Floor scans: event clean-up, applying scans to cartons, change events,
tracking messages and per-employee counts.

These are the batch forms; the streaming jobs apply the same functions to
each micro-batch, so a stream and a batch over the same events agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.functions import rules as R

TRACKING_FIELDS = ["event_id", "whs", "factory", "rec_date", "invoice_no", "part_no", "serial_no", "lot_no",
                   "case_no", "shelve", "pallet_no", "on_stock", "event_trigger", "emp_id"]


def purge_scan_events(events: DataFrame, as_of) -> DataFrame:
    """Scan events stamped after 00:00 on Monday of the week before ``as_of``'s week."""
    monday = F.date_trunc("week", F.lit(as_of).cast("date").cast("timestamp_ntz"))
    cut = (monday - F.expr("INTERVAL 7 DAYS")).cast("timestamp_ntz")
    return events.filter(F.col("event_ts") > cut).select("event_id", "serial_no", "emp_id", "event_ts")


def applying_events(events: DataFrame, cartons: DataFrame) -> DataFrame:
    """Distinct events whose serial is a carton's, with the carton's part."""
    serials = cartons.select(F.col("runningno").alias("serial_no"), F.col("partno").alias("carton_part"))
    return events.dropDuplicates(["event_id"]).join(serials, "serial_no")


def scan_state(applied: DataFrame) -> DataFrame:
    """Per carton: applied event count and the latest non-NULL shelf by (event_ts, event_id)."""
    return applied.groupBy("serial_no").agg(
        F.count("*").alias("events"),
        F.max(F.when(F.col("shelve").isNotNull(), F.struct("event_ts", "event_id", "shelve")))["shelve"]
        .alias("last_shelve"))


def apply_scan_state(cartons: DataFrame, state: DataFrame) -> DataFrame:
    """The carton table after the scans: latest shelf, checked flag, event count."""
    s = state.withColumnRenamed("serial_no", "runningno")
    j = cartons.join(s, "runningno", "left")
    return j.select(
        "runningno", "partno", F.coalesce("last_shelve", "shelve").alias("shelve"),
        F.when(F.col("events") > 0, F.lit(True)).otherwise(F.col("is_check")).alias("is_check"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def apply_scans(cartons: DataFrame, events: DataFrame) -> DataFrame:
    """Batch form of the carton mirror: every applying scan applied at once."""
    return apply_scan_state(cartons, scan_state(applying_events(events, cartons)))


def carton_changes(before: DataFrame, after: DataFrame, columns: list[str] | None = None,
                   shelf_only: bool = False) -> DataFrame:
    """Change events between two carton snapshots.

    An ``R`` event for each carton only in ``after`` and a ``-`` event for
    each carton whose compared columns differ (NULL-safe, so an update that
    changes nothing emits nothing).  ``shelf_only`` compares the shelf alone.
    """
    cols = ["shelve"] if shelf_only else (columns or [c for c in after.columns if c != "runningno"])
    b = before.select("runningno", *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_seen"))
    j = after.join(b, "runningno", "left")
    changed = None
    for c in cols:
        diff = ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        changed = diff if changed is None else (changed | diff)
    kind = F.when(F.col("_seen").isNull(), F.lit("R")).when(changed, F.lit("-"))
    return (j.withColumn("receive_type", kind).filter(F.col("receive_type").isNotNull())
            .select("runningno", "partno", "receive_type", F.col("_b_shelve").alias("shelve_before")
                    if "shelve" in cols else F.lit(None).cast("string").alias("shelve_before"),
                    F.col("shelve").alias("shelve_after") if "shelve" in after.columns
                    else F.lit(None).cast("string").alias("shelve_after")))


def tracking_messages(events: DataFrame, cartons: DataFrame) -> DataFrame:
    """Change events enriched with the carton's receipt, lot and stock state.

    Events match cartons on (part, serial); unmatched events are dropped.
    Missing case number, pallet and employee read 0, ``-`` and ``NO``.
    """
    c = cartons.select(F.col("partno").alias("part_no"), F.col("runningno").alias("serial_no"), "invoiceno",
                       "lotno", "caseno", "palletno", "stockquantity")
    j = events.dropDuplicates(["event_id"]).join(c, ["part_no", "serial_no"])
    out = j.select(
        "event_id", "whs", R.factory_of_key("invoiceno").alias("factory"),
        F.try_to_date(F.substring("invoiceno", 3, 6), "yyMMdd").alias("rec_date"),
        F.col("invoiceno").alias("invoice_no"), "part_no", "serial_no", F.col("lotno").alias("lot_no"),
        F.coalesce("caseno", F.lit(0)).cast("bigint").alias("case_no"), "shelve",
        F.coalesce("palletno", F.lit("-")).alias("pallet_no"), (F.col("stockquantity") > 0).alias("on_stock"),
        F.col("receive_type").alias("event_trigger"), F.coalesce("emp_id", F.lit("NO")).alias("emp_id"))
    body = F.struct(*TRACKING_FIELDS)
    return out.withColumn("message", F.to_json(body, {"ignoreNullFields": "false"}))


def received_scans(events: DataFrame, cartons: DataFrame) -> DataFrame:
    """Distinct serials scanned as received (``R``) that are cartons, with their receipt."""
    c = cartons.select(F.col("runningno").alias("serial_no"), F.col("invoiceno").alias("receivingkey"))
    return (events.filter(F.col("receive_type") == "R").select("serial_no").dropDuplicates(["serial_no"])
            .join(c, "serial_no"))


def receipt_scan_progress(lines: DataFrame, scanned_counts: DataFrame) -> DataFrame:
    """Planned, scanned and remaining cartons per receipt."""
    plan = lines.groupBy("receivingkey").agg(F.sum("plnctn").cast("decimal(18,3)").alias("plan_ctn"))
    got = scanned_counts.groupBy("receivingkey").agg(F.sum("n").alias("_n"))
    rec = F.coalesce("_n", F.lit(0)).cast("bigint")
    j = plan.join(got, "receivingkey", "left")
    remaining = (F.col("plan_ctn") - rec).cast("decimal(18,3)")
    return j.select("receivingkey", "plan_ctn", rec.alias("rec_ctn"), remaining.alias("remaining"),
                    (remaining <= 0).alias("complete"))


def scan_counts(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Batch form: scans per employee per tumbling window (NULL employee counts 0)."""
    e = events.dropDuplicates(["event_id"])
    g = e.groupBy(F.window("event_ts", width).alias("w"), "emp_id").agg(F.count("emp_id").alias("scans"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "emp_id", "scans")
