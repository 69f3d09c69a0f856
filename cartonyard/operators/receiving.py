"""Inbound flow: receipt records to receipts and lines, floor publication,
merging of split receipts, carton allocation and progress.

Receipt data moves between nodes only on the receipt key: the folded lines
are hash-partitioned by ``receivingkey`` once, and the per-line aggregate,
the per-receipt header and the line numbering all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators.tables import number_rows

_REC_ORDER = ("file_name", "line_no")


def load_receipts(records: DataFrame) -> DataFrame:
    """Fold receipt records into one line per (receipt, part).

    Records are read in (file_name, line_no) order; copies of a record do
    not change first or last values, so no separate de-duplication is
    needed.  ``receivingseq`` ranks the part's first appearance within the
    receipt; planned cartons and pieces are the part's last record's, not
    sums; date and file come from the receipt's first record.
    """
    r = records.repartition("receivingkey")
    lines = r.groupBy("receivingkey", "partno").agg(
        F.min(F.struct(*_REC_ORDER)).alias("_first"),
        F.max_by(F.struct("plnctn", "plnqty"), F.struct(*_REC_ORDER)).alias("_last"),
    )
    heads = r.groupBy("receivingkey").agg(
        F.min_by(F.struct("aetodt", "file_name"), F.struct(*_REC_ORDER)).alias("_head"))
    seq = F.row_number().over(Window.partitionBy("receivingkey").orderBy("_first"))
    return lines.join(heads, "receivingkey").select(
        "receivingkey", seq.cast("bigint").alias("receivingseq"), "partno",
        F.col("_last.plnctn").alias("plnctn"), F.col("_last.plnqty").alias("plnqty"),
        F.col("_head.aetodt").alias("receivingdte"), F.col("_head.file_name").alias("file_name"))


def receipt_headers(lines: DataFrame) -> DataFrame:
    """One header per receipt: first file, date, vendor, line count, planned total."""
    return lines.groupBy("receivingkey").agg(
        F.first("file_name").alias("gedi_file"), F.first("receivingdte").alias("receivingdte"),
        F.count("*").alias("receivingmax"), F.sum("plnctn").cast("decimal(18,3)").alias("recplnctn"),
    ).withColumns({"vendor": R.factory_of_key("receivingkey"), "synced": F.lit(False)})


def route_receipts(records: DataFrame) -> DataFrame:
    """Group, type, ledger warehouse, site and factory of each receipt key."""
    keys = records.select("receivingkey").distinct()
    return keys.select("receivingkey", *[c.alias(n) for n, c in R.receipt_route("receivingkey").items()])


def _carton_counts(cartons: DataFrame, by_part: bool) -> DataFrame:
    keys = ["invoiceno", "partno"] if by_part else ["invoiceno"]
    return cartons.groupBy(*keys).agg(
        F.count("*").alias("_ctn"), F.sum("receivingquantity").alias("_qty"),
        F.max("rvmanagingno").alias("_rvn"))


def receipt_progress(lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """Per receipt: lines, planned cartons, cartons received, shortfall.

    Cartons are counted per receipt before the join; cartons of a receipt
    that is not loaded are ignored, cartons whose part is not on the
    receipt still count.
    """
    per_receipt = lines.groupBy("receivingkey").agg(
        F.count("*").alias("lines"), F.sum("plnctn").cast("decimal(18,3)").alias("plan_ctn"))
    got = _carton_counts(cartons, by_part=False).select(F.col("invoiceno").alias("receivingkey"), "_ctn")
    j = per_receipt.join(got, "receivingkey", "left")
    rec = F.coalesce("_ctn", F.lit(0)).cast("bigint")
    return j.select("receivingkey", F.col("lines").cast("bigint").alias("lines"), "plan_ctn",
                    rec.alias("rec_ctn"), (F.col("plan_ctn") - rec).cast("decimal(18,3)").alias("diff_ctn"))


def progress_messages(progress: DataFrame) -> DataFrame:
    """Receipt progress as one JSON message per receipt."""
    body = F.struct(F.col("receivingkey").alias("receive_no"), "plan_ctn", "rec_ctn", "diff_ctn")
    return progress.select(F.col("receivingkey").alias("receive_no"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


PROGRESS_MESSAGE_SCHEMA = "receive_no string, plan_ctn decimal(18,3), rec_ctn bigint, diff_ctn decimal(18,3)"


def ingest_digest(lines: DataFrame, as_of=None) -> DataFrame:
    """Receipts dated ``as_of`` (default the latest date) per site and factory."""
    day = F.lit(as_of).cast("date") if as_of is not None else lines.select(F.max("receivingdte")).scalar()
    todays = lines.filter(F.col("receivingdte") == day)
    per_receipt = todays.groupBy("receivingkey").agg(
        F.count("*").alias("_lines"), F.sum("plnctn").alias("_plan"))
    route = R.receipt_route("receivingkey")
    return (per_receipt.withColumns({"site": route["site"], "factory": route["factory"]})
            .groupBy("site", "factory").agg(
                F.count("*").alias("receipts"), F.sum("_lines").cast("bigint").alias("lines"),
                F.sum("_plan").cast("decimal(18,3)").alias("plan_ctn")))


def clean_part_names(receipt_records: DataFrame, plan_records: DataFrame) -> DataFrame:
    """Part names as the floor tables store them, beside the raw name."""
    names = (receipt_records.select(F.lit("receipt").alias("source"), "partno", "partname")
             .unionByName(plan_records.select(F.lit("plan").alias("source"), "partno", "partname"))
             .filter(F.col("partname").isNotNull()).distinct())
    factory = R.part_factory("partno")
    return names.select("source", "partno", "partname", factory.alias("factory"),
                        R.clean_part_name("partname", factory).alias("clean"))


def resolve_keys(records: DataFrame, part_master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factory, unit, warehouse and part type of each receipt record, and the rejects.

    ``part_master`` lists known part numbers; a record whose part is not
    there is flagged unknown and goes to the rejects.  The master is one row
    per part, so adaptive execution broadcasts it when it is small.
    """
    recs = records.dropDuplicates(["file_name", "line_no"])
    known = part_master.select("partno").distinct().withColumn("_known", F.lit(True))
    route = R.receipt_route("receivingkey")
    factory = R.factory_of_key("receivingkey")
    out = recs.join(known, "partno", "left").select(
        "file_name", "line_no", "receivingkey", "partno", factory.alias("factory"),
        F.when(factory == "INJ", "BOX").otherwise("COIL").alias("unit"),
        route["whs"].alias("whs"), R.part_type("partno").alias("part_type"),
        F.coalesce("_known", F.lit(False)).alias("known"))
    return out, out.filter(~F.col("known"))


def open_receipt_lines(lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """Lines of ``TI`` receipts with fewer cartons linked than planned."""
    got = _carton_counts(cartons, by_part=True).select(
        F.col("invoiceno").alias("receivingkey"), "partno", "_ctn")
    j = lines.filter(F.col("receivingkey").startswith("TI")).join(got, ["receivingkey", "partno"], "left")
    linked = F.coalesce("_ctn", F.lit(0)).cast("bigint")
    return (j.select("receivingkey", "partno", "plnctn", linked.alias("linked"))
            .filter(F.col("plnctn") > F.col("linked"))
            .withColumn("short", (F.col("plnctn") - F.col("linked")).cast("decimal(18,3)")))


def recount_receipt_lines(lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """Received cartons, pieces and managing number per line from the cartons."""
    got = _carton_counts(cartons, by_part=True).select(
        F.col("invoiceno").alias("receivingkey"), "partno", "_ctn", "_qty", "_rvn")
    j = lines.join(got, ["receivingkey", "partno"], "left")
    return j.select(
        "receivingkey", "partno", "receivingseq",
        F.coalesce("_ctn", F.lit(0)).cast("bigint").alias("recctn"),
        F.coalesce("_qty", F.lit(0)).cast("decimal(18,3)").alias("recqty"),
        F.col("_rvn").alias("rvmanagingno"))


def publish_receipts(lines: DataFrame) -> DataFrame:
    """Floor-table lines with managing numbers, routing and header totals.

    ``managing_no`` is ``BD`` + last digit of the receipt year + ``MMdd`` +
    a 6-digit number restarting each receipt date, in (receipt, line)
    order; the numbering is partitioned by date.
    """
    route = R.receipt_route("receivingkey")
    numbered = number_rows(lines, "_n", order=["receivingkey", "receivingseq"], group=["receivingkey"],
                           partition=["receivingdte"])
    total = F.sum("plnctn").over(Window.partitionBy("receivingkey"))
    day = F.col("receivingdte")
    managing = F.concat(F.lit("BD"), (F.year(day) % 10).cast("string"), F.date_format(day, "MMdd"),
                        R.numbered(F.col("_n"), 6))
    return numbered.select(
        "receivingkey", "partno", "receivingseq", managing.alias("managing_no"),
        route["tagrp"].alias("tagrp"), route["whs"].alias("whs"), "plnctn",
        total.cast("decimal(18,3)").alias("header_plnctn"))


def republish_receipts(lines: DataFrame, floor: DataFrame, as_of=None) -> DataFrame:
    """Publish receipts again over the lines that the floor holds.

    Lines with nothing received are replaced; started ones keep their counts
    and number but take the new plan; lines that only the floor has stay.
    New and replaced lines are numbered on from the highest number that the
    floor has for ``as_of``, by default the day of its latest line.
    """
    key = ["receivingkey", "partno"]
    held = floor.dropDuplicates(key).select(*key, F.col("plnctn").alias("_plan"), F.col("recctn").alias("_received"),
                                            F.col("rvmanagingno").alias("_number"), F.lit(True).alias("_held"))
    day = F.lit(as_of).cast("date") if as_of is not None else F.to_date(F.max("sysdte"))
    day = floor.agg(day.alias("day")).first().day
    prefix = f"BD{day.year % 10}{day:%m%d}" if day else "BD"
    last = held.filter(F.col("_number").startswith(prefix)).agg(
        F.max(F.substring("_number", len(prefix) + 1, 20).try_cast("bigint"))).first()[0] or 0
    action = (F.when(F.col("_held").isNull(), "new").when(F.col("_sent").isNull(), "kept")
              .when(F.col("_received") > 0, "updated").otherwise("replaced"))
    j = (lines.select(*key, "plnctn", F.lit(True).alias("_sent")).join(held, key, "full_outer")
         .withColumn("action", action)
         .withColumn("plnctn", F.when(F.col("action") == "kept", F.col("_plan")).otherwise(F.col("plnctn"))))
    fresh = F.col("action").isin("new", "replaced")
    j = number_rows(j.withColumn("_n", fresh.cast("bigint")), "_place", order=key, group=["receivingkey"],
                    start=last + 1, weight="_n")
    total = F.sum("plnctn").over(Window.partitionBy("receivingkey"))
    return j.select(
        *key, "action", F.col("plnctn").cast("decimal(18,3)").alias("plnctn"),
        F.when(fresh, F.lit(0)).otherwise(F.col("_received")).cast("decimal(18,3)").alias("recctn"),
        F.when(fresh, F.concat(F.lit(prefix), R.numbered(F.col("_place"), 6))).otherwise(F.col("_number")).alias("managing_no"),
        total.cast("decimal(18,3)").alias("header_plnctn"))


def merge_receipts(lines: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Replace several INJ receipts of one class in one file on ``as_of``.

    Returns (merged lines, members).  A class is ``TI1`` (merged key ``SD``)
    or ``TI2`` (``SI``); a group is (file of the first record, class) and
    merges with two or more receipts.  The merged key numbers groups from 01
    per class in file order.  Pieces and cartons are summed per part and
    parts renumbered in part order; ``olderkey`` lists the members' last two
    key characters.

    With ``as_of`` None every receipt date is merged as its own day, the
    result of running the daily merge on each day; groups are numbered per
    (day, class) and the day is part of the key.
    """
    cls = F.substring("receivingkey", 1, 3)
    cand = lines.filter(cls.isin("TI1", "TI2")).withColumn("cls", cls)
    if as_of is not None:
        cand = cand.filter(F.col("receivingdte") == F.lit(as_of).cast("date"))
    else:
        cand = cand.filter(F.col("receivingdte").isNotNull())
    receipts = cand.select("receivingkey", "cls", "file_name", "receivingdte").distinct()
    groups = (receipts.groupBy("receivingdte", "file_name", "cls")
              .agg(F.count("*").alias("members"),
                   F.array_join(F.array_sort(F.collect_set(F.substring("receivingkey", -2, 2))), ",").alias("olderkey"))
              .filter(F.col("members") >= 2))
    num = F.row_number().over(Window.partitionBy("receivingdte", "cls").orderBy("file_name"))
    prefix = F.when(F.col("cls") == "TI1", "SD").otherwise("SI")
    groups = groups.withColumn("merged_key", F.concat(prefix, F.date_format("receivingdte", "yyMMdd"),
                                                      R.numbered(num, 2)))
    members = receipts.join(groups, ["receivingdte", "file_name", "cls"]).select(
        "merged_key", "receivingkey", "file_name", "cls", "olderkey", "members")
    mlines = cand.join(members.select("receivingkey", "merged_key", "olderkey", "members"), "receivingkey")
    merged = mlines.groupBy("merged_key", "partno").agg(
        F.sum("plnctn").cast("decimal(18,3)").alias("plnctn"),
        F.sum("plnqty").cast("decimal(18,3)").alias("plnqty"),
        F.first("olderkey").alias("olderkey"), F.first("members").cast("bigint").alias("members"))
    seq = F.row_number().over(Window.partitionBy("merged_key").orderBy("partno"))
    merged = merged.select("merged_key", "partno", seq.cast("bigint").alias("seq"), "plnctn", "plnqty",
                           "olderkey", "members")
    return merged, members


def allocate(lines: DataFrame, candidates: DataFrame, line_keys: list[str], line_order: list[str],
             need: str, carton_order: list[str]) -> DataFrame:
    """Give each line up to ``need`` cartons, lines in order, each carton once.

    Within the equality keys, lines cover consecutive ranges (lo, hi] of the
    running sum of needs, and cartons are ranked; a carton belongs to the
    line whose range holds its rank.  The equality keys stay in the join,
    so the range test never becomes a nested loop over all pairs.
    """
    run = Window.partitionBy(*line_keys).orderBy(*line_order)
    ranged = (lines.withColumn("_hi", F.sum(need).over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_lo", F.col("_hi") - F.col(need))
              .withColumnsRenamed({k: f"_line_{k}" for k in line_keys}))
    ranked = candidates.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*line_keys).orderBy(*carton_order)))
    cond = [F.col(k) == F.col(f"_line_{k}") for k in line_keys]
    j = ranked.join(ranged, cond + [F.col("_rank") > F.col("_lo"), F.col("_rank") <= F.col("_hi")])
    return (j.withColumn("rank_in_line", (F.col("_rank") - F.floor(F.col("_lo"))).cast("bigint"))
            .drop(*[f"_line_{k}" for k in line_keys], "_rank", "_lo", "_hi"))


def allocate_cartons(lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """Assign unchecked cartons to open receipt lines in serial order.

    A line of (receipt, part) needs its planned cartons; candidates are the
    cartons of that receipt and part not yet checked.
    """
    cand = (cartons.filter(~F.coalesce(F.col("is_check"), F.lit(False)))
            .select("runningno", F.col("invoiceno").alias("receivingkey"), "partno", "rvmanagingno"))
    lin = lines.select("receivingkey", "partno", "receivingseq", "plnctn")
    j = allocate(lin, cand, ["receivingkey", "partno"], ["receivingseq"], "plnctn", ["runningno"])
    return j.select("runningno", "receivingkey", "partno", "receivingseq", "rank_in_line", "rvmanagingno")


def allocation_line_totals(allocation: DataFrame) -> DataFrame:
    """Cartons allocated per line and the line's managing number (its last carton's)."""
    return allocation.groupBy("receivingkey", "partno", "receivingseq").agg(
        F.count("*").alias("recctn"),
        F.max_by("rvmanagingno", "rank_in_line").alias("rvmanagingno"))


def merge_cartons(members: DataFrame, cartons: DataFrame) -> DataFrame:
    """The cartons of each merged receipt, with its ``merged_key``.

    Cartons received against the merged key belong to it, and so do those
    still carrying one of its members' keys (received before the merge).
    The key map has one row per member and merge, so the join stays on
    equality of the receipt key.
    """
    keys = (members.select("receivingkey", "merged_key")
            .unionByName(members.select(F.col("merged_key").alias("receivingkey"), "merged_key").distinct()))
    return cartons.join(keys.withColumnRenamed("receivingkey", "invoiceno"), "invoiceno")


def replan_merged_receipts(members: DataFrame, lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """A merged receipt's planned cartons per part from its originals, and its totals.

    Returns one row per (merged key, part) with the planned cartons of the
    original lines, the merged receipt's planned and received totals (its
    cartons as in ``merge_cartons``), and whether it is complete (planned
    equals received).
    """
    per_part = (lines.join(members.select("receivingkey", "merged_key"), "receivingkey")
                .groupBy("merged_key", "partno").agg(F.sum("plnctn").cast("decimal(18,3)").alias("plnctn")))
    got = merge_cartons(members, cartons.select("invoiceno")).groupBy("merged_key").agg(
        F.count("*").alias("rec_total"))
    totals = per_part.groupBy("merged_key").agg(F.sum("plnctn").cast("decimal(18,3)").alias("plan_total"))
    out = per_part.join(totals, "merged_key").join(got, "merged_key", "left")
    rec = F.coalesce("rec_total", F.lit(0)).cast("bigint")
    return out.select("merged_key", "partno", "plnctn", "plan_total", rec.alias("rec_total"),
                      (F.col("plan_total") == rec).alias("complete"))


def close_merged_receipts(members: DataFrame, replan: DataFrame, lines: DataFrame) -> DataFrame:
    """Original receipt lines of complete merges, marked fully received."""
    done = replan.filter("complete").select("merged_key").distinct()
    closing = members.join(done, "merged_key").select("receivingkey", "merged_key")
    return lines.join(closing, "receivingkey").select(
        "merged_key", "receivingkey", "partno", "receivingseq", "plnctn",
        F.col("plnctn").alias("recctn"), F.lit(1).cast("bigint").alias("recstatus"))


def split_merged_cartons(members: DataFrame, replan: DataFrame, lines: DataFrame, cartons: DataFrame) -> DataFrame:
    """Hand a complete merge's unchecked cartons back to its original receipts.

    The merge's cartons are those of ``merge_cartons``.  Per part, members
    are served in receipt order, each up to its planned cartons, from the
    merge's cartons in (lot, serial) order.  All members are served, not
    only the first.
    """
    done = replan.filter("complete").select("merged_key").distinct()
    mem = members.join(done, "merged_key").select("merged_key", "receivingkey")
    need = lines.join(mem, "receivingkey").select("merged_key", "receivingkey", "partno", "plnctn")
    cand = (merge_cartons(mem, cartons.filter(~F.coalesce(F.col("is_check"), F.lit(False))))
            .select("runningno", "merged_key", "partno", "lotno"))
    j = allocate(need, cand, ["merged_key", "partno"], ["receivingkey"], "plnctn",
                 [F.col("lotno").asc_nulls_last(), "runningno"])
    return j.select("runningno", "merged_key", "partno", "receivingkey", "rank_in_line")
