"""Packing-list workbooks (.xlsx) read by header name.

Each workbook is one binary file; the executors open it with ``zipfile``
and read its first sheet's XML, in Arrow batches through ``mapInPandas``.
Files are spread over tasks; a workbook is one packing list, so it is
small.  Cells come back as text, as exported, for the cleaning step.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKING_HEADERS = ["BHIVNO", "BHODPO", "BHIVDT", "BHSAFN", "BHYPAT", "BHPALN", "BHCTN", "BHWIDT", "BHLENG",
                   "BHHIGH", "BHGRWT"]

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(Excel row number, cell texts) of the first sheet of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def read_workbooks(spark: SparkSession, folder: str, headers: list[str] = PACKING_HEADERS) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` in ``folder``, by header name.

    Columns are ``source_file`` (the file name), ``row_no`` (the sheet row)
    and one text column per header, lower-cased; a missing header reads NULL.
    """
    names = [h.lower() for h in headers]
    schema = "source_file string, row_no bigint, " + ", ".join(f"{n} string" for n in names)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def parse(batches):
        for pdf in batches:
            records = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                if not rows:
                    continue
                head = [(h or "").strip().upper() for h in rows[0][1]]
                where = {h: head.index(h) if h in head else None for h in headers}
                for row_no, cells in rows[1:]:
                    values = [cells[i] if i is not None and i < len(cells) else None for i in where.values()]
                    records.append([path.rsplit("/", 1)[-1], row_no, *values])
            yield pd.DataFrame(records, columns=["source_file", "row_no", *names])

    # Ship this module's code with the function, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.mapInPandas(parse, schema)
