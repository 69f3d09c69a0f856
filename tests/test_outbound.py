"""Loading scans to notices: each complete invoice is sent once, with what was loaded."""

import os

from pyspark.sql import functions as F

from cartonyard import queries
from cartonyard.sources.tables import read_table
from .helpers import rows_of

RECORD_WIDTHS = {"AV00": 131, "AV01": 189, "AW00": 130, "BH00": 160, "BR00": 120}


def test_mailbox_pages_list_files_by_link(spark):
    pages = spark.createDataFrame([("p1", """<table><tr><th>Mailbox</th></tr>
        <TR><TD>MBX</TD><TD><A HREF="/m/7">7</A></TD><TD> 1,234</TD><TD>OES.VCBI.00T4.SPL1.TXT </TD><TD>2022/05/18</TD>
        <TD>10:25:00</TD><TD></TD><TD>TEXT</TD><TD>one</TD><TD>tenth</TD></TR><tr><td colspan="9">End</td></tr></table>""")],
        "page_id string, html string")
    from cartonyard.sources.mailbox import mailbox_listing
    got = mailbox_listing(pages).select("link", "batch_id", "size", "batch_file", F.col("received").cast("string"),
                                        "file_type", "factory")
    assert rows_of(got.collect()) == [("/m/7", "7", 1234.0, "OES.VCBI.00T4.SPL1.TXT", "2022-05-18 10:25:00", "ORDERPLAN", "AW")]
