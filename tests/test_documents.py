"""Notice documents on storage: one file per invoice, found again without listing the others.

Invoice numbers and texts are made up for the tests.
"""

import os

from cartonyard.operators import loading, notices


def test_each_invoice_has_one_file_that_the_next_writing_replaces(spark, scratch):
    def write(*docs):
        notices.write_documents(spark.createDataFrame(docs, "invoice string, text string"), scratch)

    write(("TIAB10001S", "first\nold"), ("TI/B=1%", "kept é"), (None, "without a number"))
    write(("TIAB10001S", "first\nnew\nthird"))
    folders = sorted(os.listdir(scratch))
    assert folders == ["invoice=TI%2FB%3D1%25", "invoice=TIAB10001S", "invoice=__HIVE_DEFAULT_PARTITION__"]
    assert [[f for f in os.listdir(os.path.join(scratch, x)) if not f.startswith(".")] for x in folders] == [["notice.txt"]] * 3

    asked = spark.createDataFrame([("TIAB10001S",), ("TIAB10001S",), ("TI/B=1%",), ("never written",), (None,)], "invoice string")
    found = {r.invoice: r.text for r in notices.read_documents(asked, scratch).collect()}
    assert found == {"TIAB10001S": "first\nnew\nthird\n", "TI/B=1%": "kept é\n", None: "without a number\n"}
    lines = {(r.invoice, r.value) for r in spark.read.text(scratch).collect()}
    assert ("TI/B=1%", "kept é") in lines and len(lines) == 5


def test_no_table_of_invoices_tickets_or_plans_is_gathered_for_a_join(spark):
    """However small a table seems, its joins must work when it fits nowhere as a whole."""
    def frame(schema):
        return spark.createDataFrame([], schema).limit(3)  # the limit tells Spark that it is small

    invoices = frame("invoice string, biac string, ship_date date, operator string, zone_code string, ship_type string, "
                     "packing string, loading_area string")
    tickets = frame("ticket_no string, invoice string, pallet_type string, pallet_no long, partno string, pono string, partname string, "
                    "qty decimal(18,3), seq long, lot_no string, carton_id string, source_file string, row_no long")
    runs = frame("invoice string, line_no long, pallet_type string, range string, width long, length long, height long, pallets long")
    scans = frame("scan_id long, source_file string, row_no long, box_no long, serial_no string, scanned_ts timestamp")
    cartons = frame("runningno string, lotno string, palletkey string, receivingquantity decimal(18,3)")
    day = "2022-12-31 18:00:00"
    joined = [notices.notice_summaries(invoices, frame("invoice string, required_ctn decimal(18,3)"), day),
              notices.notice_pallet_lines(invoices, tickets, day), notices.notice_cartons(invoices, tickets, day),
              notices.notice_sizes(invoices, runs, day), loading.ticket_scans(tickets, scans, cartons)]
    rules = "spark.sql.optimizer.excludedRules"
    spark.conf.set(rules, "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation,"
                          "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in joined]
    finally:
        spark.conf.unset(rules)
    assert all("Join" in plan and "Broadcast" not in plan for plan in plans), plans
