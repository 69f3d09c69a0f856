"""Shipping notices: fixed-width records per completed invoice, pallet size
ranges, and one text document per invoice.

Records are built as columns (``rpad``/``lpad`` cut to width), so every
record of every invoice is rendered in parallel; only the final document
of one invoice is assembled in one place, and an invoice is bounded.

Records are numbered within their invoice, so both sides of a join with the
invoices are dealt out by invoice: that needs no further shuffle, and no task
and not the driver ever holds all invoices.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators.tables import spread

# Constant fields of the notice records.
NOTICE_TITLE = "000"
NOTICE_UNIT = "CM/P."
NOTICE_BLANK = "."
OPERATOR_PREFIX = "SP"


def txt(c: Column | str, width: int) -> Column:
    """Left-aligned text, space-padded and cut to ``width``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rpad(F.coalesce(c.cast("string"), F.lit("")), width, " ")


def num(c: Column | str, width: int) -> Column:
    """A whole number zero-padded to ``width``; NULL, and so the whole record, if it is wider."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.coalesce(c, F.lit(0)).cast("decimal(38,0)").cast("string")
    return F.when(F.length(text) <= width, F.lpad(text, width, "0"))


def _stamp(as_of) -> tuple[Column, Column]:
    ts = F.lit(as_of).cast("timestamp_ntz")
    return F.date_format(ts, "yyyyMMdd"), F.date_format(ts, "HHmmss")


def with_operator(invoices: DataFrame, territories: DataFrame) -> DataFrame:
    """Invoices with the ``operator`` who serves their consignee's territory, ``.`` if nobody does."""
    code = F.concat(F.lit(OPERATOR_PREFIX), F.lpad(F.max("emp_code"), 6, "0"))
    served = territories.groupBy("factory", F.col("aff_code").alias("biac"), F.col("cust_code").alias("bishpc")).agg(
        code.alias("_operator"))
    return (invoices.join(served, ["factory", "biac", "bishpc"], "left")
            .withColumn("operator", F.coalesce("_operator", F.lit(NOTICE_BLANK))).drop("_operator"))


def pallet_field(pallet_type: Column, pallet_no: Column) -> Column:
    """``1``, the pallet's type and its number, of three digits or more."""
    return F.concat(F.lit("1"), pallet_type, R.numbered(pallet_no, 3))


def dimension_runs(specs: DataFrame) -> DataFrame:
    """Consecutive pallets of equal size collapsed into numbered ranges.

    Per invoice and pallet type, pallets in number order start a new run
    when the size changes or a number is skipped.  Sizes are centimetres.
    A one-pallet run reads ``n-n``.  With a column ``last_no`` a row stands for
    all pallets from ``pallet_no`` to it.
    """
    last_no = F.col("last_no" if "last_no" in specs.columns else "pallet_no")
    s = specs.select("invoice", "pallet_type", "pallet_no", last_no.alias("last_no"),
                     *[F.floor(F.col(c)).cast("bigint").alias(c) for c in ("width", "length", "height")])
    w = Window.partitionBy("invoice", "pallet_type").orderBy("pallet_no")
    size = F.struct("width", "length", "height")
    new_run = (F.lag(size).over(w).isNull() | (F.lag(size).over(w) != size)
               | (F.lag("last_no").over(w) != F.col("pallet_no") - 1))
    runs = s.withColumn("_new", F.when(new_run, 1).otherwise(0)).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    g = runs.groupBy("invoice", "pallet_type", "_run").agg(
        F.min("pallet_no").alias("first_no"), F.max("last_no").alias("last_no"),
        F.sum(F.coalesce(F.col("last_no") - F.col("pallet_no") + 1, F.lit(1))).alias("pallets"),
        F.first("width").alias("width"), F.first("length").alias("length"), F.first("height").alias("height"))
    line = F.row_number().over(Window.partitionBy("invoice").orderBy("pallet_type", "first_no"))
    return g.select("invoice", line.cast("bigint").alias("line_no"), "pallet_type", "first_no", "last_no",
                    F.concat_ws("-", F.col("first_no").cast("string"), F.col("last_no").cast("string")).alias("range"),
                    "width", "length", "height", F.col("pallets").cast("bigint").alias("pallets"))


def dimension_groups(specs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Legacy size records per invoice and pallet size.

    Lowest and highest pallet number (an unnumbered pallet counts as 1),
    ticket count, one pallet's volume ``w·l·h / 10^6`` truncated, and a label ``P/NO.a-b`` (``P/NO.a`` for one number).
    """
    per_pallet = tickets.groupBy("invoice", "pallet_type", "pallet_no").agg(F.count("*").alias("_t"))
    s = specs.join(per_pallet, ["invoice", "pallet_type", "pallet_no"], "left").withColumn(
        "_no", F.coalesce("pallet_no", F.lit(1)))
    g = s.groupBy("invoice", "width", "length", "height").agg(
        F.min("_no").alias("low"), F.max("_no").alias("high"), F.count("*").alias("pallets"),
        F.sum(F.coalesce("_t", F.lit(0))).alias("tickets"))
    label = F.when(F.col("low") == F.col("high"), F.concat(F.lit("P/NO."), F.col("low").cast("string"))) \
        .otherwise(F.concat(F.lit("P/NO."), F.col("low").cast("string"), F.lit("-"), F.col("high").cast("string")))
    vol = F.floor(F.col("width") * F.col("length") * F.col("height") / F.lit(1000000))
    line = F.row_number().over(Window.partitionBy("invoice").orderBy("low", "width", "length", "height"))
    return g.select("invoice", line.cast("bigint").alias("line_no"), "low", "high", label.alias("range"),
                    "width", "length", "height", F.col("tickets").cast("bigint").alias("tickets"),
                    vol.cast("bigint").alias("volume"))


def notice_headers(invoices: DataFrame) -> DataFrame:
    """``AV00``: one 131-character header per invoice."""
    line = F.concat(
        F.lit("AV00"), txt("invoice", 10), txt(F.date_format("ship_date", "yyyyMMdd"), 8), txt("biac", 8),
        txt("ship_type", 1), txt("biac", 8), txt("pc", 1), txt("commercial", 1), txt(F.lit(NOTICE_BLANK), 30),
        txt(F.lit(NOTICE_BLANK), 2), txt("zone_code", 10), txt(F.lit(NOTICE_BLANK), 15),
        txt(F.lit(NOTICE_BLANK), 15), txt(F.lit(NOTICE_BLANK), 15), txt(F.lit(NOTICE_TITLE), 3))
    return invoices.select("invoice", F.lit(1).alias("section"), F.lit(1).cast("bigint").alias("ordinal"),
                           line.alias("line"))


def notice_summaries(invoices: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """``AV01``: loading notes, total cartons and operator, 189 characters."""
    total = lines.groupBy("invoice").agg(F.sum("required_ctn").alias("_ctn"))
    j = invoices.join(total.hint("shuffle_hash"), "invoice", "left")
    day, time = _stamp(as_of)
    line = F.concat(
        F.lit("AV01"), txt(F.lit(NOTICE_BLANK), 50), txt(F.concat(F.lit("LOADING AT "), F.col("loading_area")), 50),
        txt("packing", 50), num(F.round("_ctn", 0), 9), F.lit("1"), txt("operator", 10),
        day, time, F.lit(" "))
    return j.select("invoice", F.lit(2).alias("section"), F.lit(1).cast("bigint").alias("ordinal"),
                    line.alias("line"), "operator")


def notice_pallet_lines(invoices: DataFrame, tickets: DataFrame, as_of) -> DataFrame:
    """``AW00``: cartons and pieces per (pallet, part, PO, pack), in that order, 130 characters."""
    g = tickets.groupBy("invoice", "pallet_type", "pallet_no", "partno", "pono", F.col("qty").alias("pack")).agg(
        F.count("*").alias("ctn"))
    j = g.join(invoices.select("invoice", "biac", "zone_code", "ship_type", "operator").hint("shuffle_hash"), "invoice")
    day, time = _stamp(as_of)
    line = F.concat(
        F.lit("AW00"), txt("invoice", 10), txt("biac", 8), txt("zone_code", 10), txt("partno", 25), txt("pono", 15),
        num("pack", 7), txt(pallet_field(F.col("pallet_type"), F.col("pallet_no")), 12), num("ctn", 5),
        num(F.col("ctn") * F.col("pack"), 9), txt("ship_type", 1), txt("operator", 10),
        day, time)
    ordinal = F.row_number().over(Window.partitionBy("invoice").orderBy(
        "pallet_type", "pallet_no", "partno", "pono", "pack"))
    return j.select("invoice", F.lit(3).alias("section"), ordinal.cast("bigint").alias("ordinal"), line.alias("line"))


def notice_cartons(invoices: DataFrame, tickets: DataFrame, as_of) -> DataFrame:
    """``BH00``: one 160-character record per ticket; lot and serial are ``.``
    until the ticket is scanned to a carton."""
    j = tickets.join(invoices.select("invoice", "biac", "ship_date", "operator").hint("shuffle_hash"), "invoice")
    day, time = _stamp(as_of)
    line = F.concat(
        F.lit("BH00"), txt("biac", 8), txt("invoice", 10), txt(F.date_format("ship_date", "yyyyMMdd"), 8),
        txt(pallet_field(F.col("pallet_type"), F.col("pallet_no")), 12), txt("partno", 25),
        txt(F.coalesce("lot_no", F.lit(".")), 8), F.lit("000"), txt(F.coalesce("carton_id", F.lit(".")), 18),
        txt("partname", 25), txt("pono", 15), txt("operator", 10), day, time)
    ordinal = F.row_number().over(Window.partitionBy("invoice").orderBy(
        "pallet_type", "pallet_no", "partno", "pono", "seq", "ticket_no"))
    return j.select("invoice", F.lit(4).alias("section"), ordinal.cast("bigint").alias("ordinal"), line.alias("line"))


def notice_sizes(invoices: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """``BR00``: one 120-character size record per run of equal pallets."""
    j = runs.join(invoices.select("invoice", "operator").hint("shuffle_hash"), "invoice")
    day, time = _stamp(as_of)
    numbers = F.concat("pallet_type", F.lit("/NO."), "range")
    line = F.concat(
        F.lit("BR00"), txt("invoice", 10), num("line_no", 2), txt(numbers, 50), num("width", 4), num("length", 4),
        num("height", 4), num("pallets", 3), num(F.lit(0), 5), txt(F.lit(NOTICE_UNIT), 10),
        txt("operator", 10), day, time)
    return j.select("invoice", F.lit(5).alias("section"), F.col("line_no").alias("ordinal"), line.alias("line"))


def shipping_notices(invoices: DataFrame, lines: DataFrame, tickets: DataFrame, runs: DataFrame,
                     as_of) -> tuple[DataFrame, DataFrame]:
    """All records of the given (completed, unsent) invoices stacked in order,
    and the invoices marked sent with status ``H``."""
    parts = [notice_headers(invoices),
             notice_summaries(invoices, lines, as_of).drop("operator"),
             notice_pallet_lines(invoices, tickets, as_of),
             notice_cartons(invoices, tickets, as_of),
             notice_sizes(invoices, runs, as_of)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    sent = invoices.withColumns({"is_send_gedi": F.lit(True), "invoice_status": F.lit("H")})
    return stacked, sent


def split_unsendable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of invoices that can be sent, and the records that keep the others back.

    A record without ``line`` holds a number that is too wide for its field.
    """
    rejects = lines.filter("line IS NULL").select("invoice", "section", "ordinal")
    return lines.join(rejects, "invoice", "left_anti"), rejects


def documents(notice_lines: DataFrame) -> DataFrame:
    """One text per invoice: its records in (section, ordinal) order, one per line."""
    g = notice_lines.groupBy("invoice").agg(
        F.array_sort(F.collect_list(F.struct("section", "ordinal", "line"))).alias("_l"))
    return g.select("invoice", F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("text"))


def _folder_name(invoice: str | None) -> str:
    """The folder of an invoice's document, named as Spark names and reads back the folders of a column ``invoice``."""
    name = re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda found: f"%{ord(found[0]):02X}", invoice or "")
    return f"invoice={name or '__HIVE_DEFAULT_PARTITION__'}"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of the shared storage at ``path``, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def write_documents(docs: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write one text file per invoice, ``invoice=<number>/notice.txt``, ending in a
    newline, replacing only the invoices being written.

    The tasks write the files straight to the shared storage and give each its
    name once it is whole, so a repeated task changes nothing and the driver
    neither moves nor lists any.  Writing many small files waits on storage
    more than on the processor, so by default there are four tasks per core.
    """
    def write(rows: Iterator[Row]) -> None:
        storage, root = _file_system(path)
        for row in rows:
            folder = f"{root}/{_folder_name(row.invoice)}"
            storage.create_dir(folder)
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with storage.open_output_stream(unfinished) as file:
                file.write(f"{row.text or ''}\n".encode())
            storage.move(unfinished, f"{folder}/notice.txt")

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so executors need not have the package
    n = tasks or docs.sparkSession.sparkContext.defaultParallelism * 4
    docs.select("invoice", "text").repartition(n, "invoice").foreachPartition(write)


def read_documents(invoices: DataFrame, path: str) -> DataFrame:
    """The files that ``write_documents`` left under ``path`` for each of ``invoices``: invoice, file, text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _file_system(path)
        for batch in batches:
            for invoice in batch.column("invoice").to_pylist():
                found = storage.get_file_info(fs.FileSelector(f"{root}/{_folder_name(invoice)}", allow_not_found=True))
                for file in (x for x in found if not x.base_name.startswith((".", "_"))):
                    with storage.open_input_stream(file.path) as stream:
                        text = stream.read().decode()
                    yield pa.RecordBatch.from_pydict({"invoice": [invoice], "file": [file.path], "text": [text]}, schema)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = pa.schema([("invoice", pa.string()), ("file", pa.string()), ("text", pa.string())])
    return spread(invoices.select("invoice").distinct(), "invoice").mapInArrow(read, "invoice string, file string, text string")
