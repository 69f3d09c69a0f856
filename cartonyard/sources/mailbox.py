"""Partner mailbox directory pages to a manifest of files.

A stored directory page is HTML with one table row per file.  Rows are
found and split with regular expressions inside Spark, so pages are
parsed in parallel; each row with a link and at least nine cells is one
entry: mailbox, batch id, size, batch file, date and time, flags, format
and original name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
CELL = r"(?is)<td[^>]*>(.*?)</td>"
TAG = r"(?s)<[^>]*>"
LINK = r"(?is)<a[^>]*href=\"([^\"]*)\""
STAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"


def mailbox_listing(pages: DataFrame, as_of=None, look_back_days: int | None = 1) -> DataFrame:
    """One row per file entry of the pages, received within the look-back.

    ``pages`` has (page_id, html).  Type and factory follow the file name:
    ``OES.VCBI`` is an order plan, otherwise a receipt; factory digit 4 is
    AW, otherwise INJ.  Without ``as_of`` every entry is kept.
    """
    rows = pages.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(ROW), 1)).alias("row_no", "tr"))
    cells = rows.select(
        "page_id", "row_no", F.regexp_extract("tr", LINK, 1).alias("link"),
        F.transform(F.regexp_extract_all("tr", F.lit(CELL), 1),
                    lambda c: F.trim(F.regexp_replace(c, TAG, ""))).alias("c"))
    entries = cells.filter((F.col("link") != "") & (F.size("c") >= 9))
    c = lambda i: F.col("c")[i]
    batch_file = c(3)
    received = F.try_to_timestamp(F.concat_ws(" ", c(4), c(5)), F.lit(STAMP_FORMAT)).cast("timestamp_ntz")
    out = entries.select(
        "page_id", "row_no", c(0).alias("mailbox"), c(1).alias("batch_id"),
        F.regexp_replace(c(2), ",", "").try_cast("bigint").alias("size"), batch_file.alias("batch_file"),
        received.alias("received"), c(6).alias("flags"), c(7).alias("format"), c(8).alias("original_name"),
        "link",
        F.when(batch_file.startswith("OES.VCBI"), "ORDERPLAN").otherwise("RECEIVE").alias("file_type"),
        F.when(F.regexp_extract(batch_file, r"00T(.)", 1) == "4", "AW").otherwise("INJ").alias("factory"))
    out = out.withColumn("destination", F.concat_ws("/", "file_type", F.date_format("received", "yyyyMMdd")))
    if as_of is not None and look_back_days is not None:
        cut = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(look_back_days)} DAYS")
        out = out.filter(F.col("received") >= cut)
    return out
