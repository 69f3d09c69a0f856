"""Packing lists to invoices: cleaning, matching to plans, pallets and tickets.

Work is keyed by invoice number.  The only global order is the yearly
ticket counter; it is computed from one count per invoice (a running sum
over invoices), then numbered inside each invoice, so no task holds all
tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators.tables import number_rows, spread

REVISION_ORDER = ("upddte", "file_name", "line_no")


def _text(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when((t == "") | (t == "nan"), F.lit(None)).otherwise(t)


def _ddmmyy(c: Column) -> Column:
    """``ddMMyy`` text (a lost leading zero restored) as a date in 2000-2099."""
    padded = F.when(F.length(c) <= 6, F.lpad(c, 6, "0")).otherwise(c)
    return F.try_to_date(padded, "ddMMyy")


def _pallet_label(c: Column) -> Column:
    n = c.try_cast("double")
    whole = n.isNotNull() & (n == F.floor(n))
    return (F.when(c.isNull(), F.lit("-"))
            .when(whole, F.concat(F.lit("P"), R.numbered(n.cast("bigint"), 3)))
            .otherwise(c))


def _whole(c: Column) -> Column:
    n = c.try_cast("decimal(18,3)")
    return F.when(n == F.floor(n), n.cast("bigint"))


def clean_packing_list(rows: DataFrame) -> DataFrame:
    """Exported packing-list rows as typed rows, one per (source_file, row_no).

    Text is trimmed, ``nan`` and empty become NULL; the date is ``ddMMyy``;
    a pallet number becomes ``Pnnn`` and no pallet ``-``; the ship type is
    the invoice's last character and its running number characters 6-9.
    """
    r = rows.dropDuplicates(["source_file", "row_no"])
    invoice = _text("bhivno")
    return r.select(
        "source_file", "row_no", invoice.alias("invoice"), _text("bhodpo").alias("pono"),
        _ddmmyy(_text("bhivdt")).alias("ship_date"), _text("bhsafn").alias("customer"),
        _text("bhypat").alias("partno"), _pallet_label(_text("bhpaln")).alias("pallet"),
        _whole(_text("bhctn")).alias("ctn"), F.substring(invoice, -1, 1).alias("ship_type"),
        F.substring(invoice, 6, 4).try_cast("bigint").alias("running_no"))


def latest_plan_per_match_key(plans: DataFrame) -> DataFrame:
    """The latest plan record per (customer, ship type, ETD, PO, part), fields trimmed."""
    keyed = plans.select(
        F.trim("bisafn").alias("customer"), F.trim("shiptype").alias("ship_type"),
        F.col("etdtap").alias("ship_date"), F.trim("pono").alias("pono"), F.trim("partno").alias("partno"),
        "file_name", "line_no", "upddte")
    return keyed.groupBy("customer", "ship_type", "ship_date", "pono", "partno").agg(
        F.max_by(F.struct("file_name", "line_no"), F.struct(*REVISION_ORDER)).alias("_p")
    ).select("customer", "ship_type", "ship_date", "pono", "partno",
             F.col("_p.file_name").alias("plan_file"), F.col("_p.line_no").alias("plan_line"))


def matched_rows(cleaned: DataFrame, plans: DataFrame) -> DataFrame:
    """Every cleaned packing row with at most one plan and ``is_matched``.

    Both sides are dealt out by the match key, which the plans already are, so
    neither has to fit into every task however well its file is compressed.
    """
    keys = ["customer", "ship_type", "ship_date", "pono", "partno"]
    j = cleaned.join(latest_plan_per_match_key(plans).hint("merge"), keys, "left")
    return j.withColumn("is_matched", F.col("plan_file").isNotNull())


def match_packing_list(cleaned: DataFrame, plans: DataFrame) -> DataFrame:
    return matched_rows(cleaned, plans).select(
        "source_file", "row_no", "invoice", "plan_file", "plan_line", "is_matched")


def packed_rows(matched: DataFrame) -> DataFrame:
    """Matched rows with cartons, distinct on (invoice, plan, ctn, pallet).

    Identical re-imports collapse; the first (source_file, row_no) names the row.
    """
    m = matched.filter(F.col("is_matched") & (F.col("ctn") > 0))
    return m.groupBy("invoice", "plan_file", "plan_line", "ctn", "pallet").agg(
        F.min(F.struct("source_file", "row_no")).alias("_r"), F.first("running_no").alias("running_no")
    ).select("invoice", "running_no", "plan_file", "plan_line", "ctn", "pallet",
             F.col("_r.source_file").alias("source_file"), F.col("_r.row_no").alias("row_no"))


def pallet_runs(packed: DataFrame) -> DataFrame:
    """One row per packing row: its named pallet with ``n`` cartons, or its ``n``
    boxes of one loose carton each, numbered from ``pallet_no`` on.

    Boxes ``C`` count from 1 per invoice in (plan, row) order.
    """
    loose = F.col("pallet_type") == "C"
    before = Window.partitionBy("invoice", "pallet_type").orderBy("plan_file", "plan_line", "source_file", "row_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    first_box = F.coalesce(F.sum("ctn").over(before), F.lit(0)) + 1
    return packed.withColumn("pallet_type", F.when(F.col("pallet") == "-", "C").otherwise("P")).select(
        "invoice", "running_no", "pallet_type",
        F.when(loose, first_box).otherwise(F.substring("pallet", 2, 10).try_cast("bigint")).alias("pallet_no"),
        "plan_file", "plan_line", "source_file", "row_no", F.col("ctn").alias("n"))


def box_runs(matched: DataFrame) -> DataFrame:
    """The boxes of each packing row, from ``pallet_no`` to ``last_no``."""
    return pallet_runs(packed_rows(matched)).filter("pallet_type = 'C'").select(
        "invoice", "pallet_type", "pallet_no", "plan_file", "plan_line", (F.col("pallet_no") + F.col("n") - 1).alias("last_no"))


def build_pallets(matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An invoice's pallets and its pallet lines.

    Returns (pallets, pallet_lines): one pallet per (invoice, type, number)
    with its carton total and ``Pnnn``/``Cnnn`` label, and one line per
    pallet and plan with the cartons packed from that plan.
    """
    runs = pallet_runs(packed_rows(matched))
    named = runs.filter("pallet_type = 'P'")
    boxes = spread(runs.filter("pallet_type = 'C'"), "invoice", "pallet_no").select(
        "invoice", "pallet_type", F.explode(F.sequence("pallet_no", F.col("pallet_no") + F.col("n") - 1)).alias("pallet_no"),
        "plan_file", "plan_line", F.lit(1).cast("bigint").alias("ctn"))
    label = F.concat(F.col("pallet_type"), R.numbered(F.col("pallet_no"), 3))
    pallets = named.groupBy("invoice", "pallet_type", "pallet_no").agg(
        F.sum("n").cast("bigint").alias("pallet_total")).unionByName(
        boxes.select("invoice", "pallet_type", "pallet_no", F.col("ctn").alias("pallet_total"))).select(
        "invoice", "pallet_type", "pallet_no", label.alias("label"), "pallet_total")
    lines = named.groupBy("invoice", "pallet_type", "pallet_no", "plan_file", "plan_line").agg(
        F.sum("n").cast("bigint").alias("ctn")).unionByName(boxes).withColumn("label", label)
    return pallets, lines


def packed_per_plan(pallet_lines: DataFrame) -> DataFrame:
    """Cartons packed per (invoice, plan): the order line's packed count."""
    return pallet_lines.groupBy("invoice", "plan_file", "plan_line").agg(F.sum("ctn").alias("set_pallet_ctn"))


def issue_tickets(matched: DataFrame, as_of, seed: int | Column = 1) -> DataFrame:
    """One ticket per packed carton from one yearly counter.

    ``ticket_no`` is ``V`` + the year's last digit + 8 digits from ``seed``,
    gapless in (running number, invoice, pallet type, pallet, plan, row)
    order; ``seq`` numbers the tickets of each packing row.
    """
    runs = pallet_runs(packed_rows(matched))
    order = ["running_no", "invoice", "pallet_type", "pallet_no", "plan_file", "plan_line", "source_file", "row_no"]
    numbered = number_rows(runs, "_first", order=order, group=["running_no", "invoice"], start=seed, weight="n")
    tickets = spread(numbered, "invoice", "_first").withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    tickets = tickets.withColumn("pallet_no", F.col("pallet_no") + F.when(F.col("pallet_type") == "C", F.col("_k")).otherwise(0))
    year_digit = (F.year(F.lit(as_of).cast("date")) % 10).cast("string")
    number = (F.col("_first") + F.col("_k")).cast("string")
    return tickets.select(
        F.concat(F.lit("V"), year_digit, R.numbered(number, 8)).alias("ticket_no"), "invoice",
        F.concat(F.col("pallet_type"), R.numbered(F.col("pallet_no"), 3)).alias("label"),
        "source_file", "row_no", (F.col("_k") + 1).cast("bigint").alias("seq"),
        "pallet_type", "pallet_no", "plan_file", "plan_line")


def next_ticket_counter(tickets: DataFrame, seed: int) -> DataFrame:
    """The stored counter after a run: the next number to use."""
    return tickets.agg((F.lit(seed) + F.count("*")).cast("bigint").alias("next_ticket"))
