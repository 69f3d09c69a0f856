"""The daily job: from landed EDI files to floor receipts and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.operators import orders as O
from cartonyard.operators import receiving as rcv
from cartonyard.plans.hand_out import write_new_files
from cartonyard.plans.storage import RunSeries
from cartonyard.sources import edi


def _file_counts(records: DataFrame, document: list[str], line: list[str], order: list[str], ctn: DataFrame) -> DataFrame:
    """Per file: its documents and lines, the lines it opened, those it decides now, and their cartons.

    ``order`` tells which record of a line came first; ``ctn`` has the cartons of each line.
    """
    def count(name: str, file: Column) -> DataFrame:
        return spans.groupBy(file.alias("file_name")).agg(F.count("*").alias(name), F.sum("ctn").alias(f"{name}_ctn"))

    ends = records.groupBy(*line).agg(F.min_by("file_name", F.struct(*order)).alias("first"),
                                      F.max_by("file_name", F.struct(*order)).alias("last"))
    spans = ends.join(ctn, [ends[key].eqNullSafe(ctn[key]) for key in line], "left").select("first", "last", "ctn")
    own = records.groupBy("file_name").agg(F.count_distinct(F.struct(*document)).alias("documents"),
                                           F.count_distinct(F.struct(*line)).alias("lines"))
    return own.join(count("opened", F.col("first")).drop("opened_ctn"), "file_name", "left").join(
        count("current", F.col("last")).withColumnRenamed("current_ctn", "ctn"), "file_name", "left")


def edi_daily_run(series: RunSeries, files: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """Load new files, publish receipts and plans, merge receipts and write the orders that are due.

    ``as_of``, by default the date of the latest file, sets which receipts
    merge and which plans become orders.  Records of earlier runs count on:
    the returned report has a row for every file loaded so far, with the lines
    it opened and those for which it still holds the last record.
    """
    run, register = series.open(str(as_of)), series.all("register")
    write_new_files(run, files, register)

    def so_far(name: str) -> DataFrame:
        new, before = run.spark.read.parquet(run.path(name)), series.all(name)
        return new if before is None else new.unionByName(before)

    plans, receipts = (so_far(name).withColumnRenamed("sequence", "line_no") for name in ("plans", "receipts"))
    if as_of is None:
        as_of = edi.file_manifest(files).agg(F.max("file_date")).first()[0]
    lines = run.step("receipt_lines", lambda: rcv.load_receipts(receipts))
    run.step("floor_receipts", lambda: rcv.publish_receipts(lines))
    merged, members = rcv.merge_receipts(lines, as_of)
    run.step("merged_lines", lambda: merged)
    run.step("merge_archive", lambda: lines.join(members.select("receivingkey", "merged_key"), "receivingkey"))
    grouped = run.step("grouped_plans", lambda: O.with_zone(O.with_order_group(O.with_factory(plans), rules)).withColumn(
        "order_group", F.when(F.col("factory") == "INJ", F.col("order_group"))))
    order_lines = run.step("plan_folds", lambda: O.order_lines(plans))
    run.step("floor_parts", lambda: O.publish_order_plans(plans))
    run.step("orders", lambda: O.order_headers(plans, rules, as_of))
    due = O.grouped_due(plans, rules, as_of).select(*O.LINE_KEY, *[c for c in O.ORDER_KEY if c not in O.LINE_KEY]).distinct()
    run.step("order_lines", lambda: order_lines.join(due, O.LINE_KEY))

    document = ["biac", "bishpc", "shiptype", "etdtap", "order_group", "zone"]
    counts = _file_counts(grouped, document, O.LINE_KEY, list(O.REVISION_ORDER), order_lines.select(*O.LINE_KEY, "ctn")).unionByName(
        _file_counts(receipts, ["receivingkey"], ["receivingkey", "partno"], ["file_name", "line_no"],
                     lines.select("receivingkey", "partno", F.col("plnctn").alias("ctn"))))
    loaded = edi.file_types(so_far("register").select("path"))
    number = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("documents", "lines", "opened", "current")]
    report = run.step("file_report", lambda: loaded.join(counts, "file_name", "left").select(
        "path", "file_type", "factory", *number, F.coalesce("ctn", F.lit(0)).cast("decimal(18,3)").alias("ctn")))
    series.close(run)
    return report
