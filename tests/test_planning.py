"""Hand-worked supply plans and plan changes, on small rows made up for the tests."""

import datetime as dt

from cartonyard.operators import planning

from .helpers import rows_of

def test_changes_of_a_line_add_up_to_its_balance(spark):
    plans = spark.sql("SELECT * FROM VALUES ('f1', 1, 100), ('f2', 1, 60), ('f2', 1, 60), ('f3', 1, 60), ('f4', 1, 0) AS t(file_name, line_no, b)")
    plans = plans.selectExpr("file_name", "CAST(line_no AS BIGINT) line_no", "CAST(NULL AS TIMESTAMP_NTZ) upddte", "'B' biac", "'C' bishpc",
                             "'A' shiptype", "DATE'2022-09-06' etdtap", "'P' pono", "'7150' partno", "CAST(b AS DECIMAL(18,3)) balqty")
    assert rows_of(planning.plan_change_report(plans).collect()) == [
        ("f1", "C", 1, 1, 0, 0, 0, 0, 100), ("f2", "C", 1, 0, 0, 0, 1, 0, -40),
        ("f3", "C", 1, 0, 0, 0, 0, 1, 0), ("f4", "C", 1, 0, 1, 0, 0, 0, -60)]


def test_a_part_runs_out_once(spark):
    day = dt.date
    lines = spark.createDataFrame(
        [("7150", day(2022, 9, 7), 2.5, ""), ("7150", day(2022, 9, 14), 1.0, None), ("7150", day(2022, 9, 21), 2.0, ""),
         ("7150", day(2022, 9, 21), 9.0, "D"), ("7150", day(2022, 9, 1), 9.0, ""), ("72", day(2022, 9, 7), 0.0, "")],
        "partno string, etdtap date, ctn double, deleteflg string")
    receipts = spark.createDataFrame(
        [("R1", "7150", 2, None), ("R2", "7150", 2, day(2022, 9, 28)), ("R3", "72", 1, day(2022, 8, 1))],
        "receivingkey string, partno string, plnctn int, receivingdte date")
    at = dt.datetime
    cartons = spark.createDataFrame(
        [("R1", "7150", 5, at(2022, 9, 4, 23), None), ("R0", "7150", 0, at(2022, 8, 1), at(2022, 9, 4)),
         ("R0", "7150", 0, at(2022, 8, 1), at(2022, 9, 5)), ("R2", "7150", 5, at(2022, 9, 5), None)],
        "invoiceno string, partno string, stockquantity int, sysdte timestamp_ntz, sidte timestamp_ntz")
    assert rows_of(planning.part_supply_plan(lines, receipts, cartons, "2022-09-05").collect()) == [
        ("7150", "2022-09-05", 1, 3, 0, False), ("7150", "2022-09-12", 0, 1, -1, True), ("7150", "2022-09-19", 0, 2, -3, False),
        ("7150", "2022-09-26", 2, 0, -1, False), ("72", "2022-09-05", 1, 0, 1, False)]
