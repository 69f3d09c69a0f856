"""Hand-worked examples of the business rules, on small rows built here.

Part numbers, keys and names below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cartonyard.functions import rules as R
from cartonyard.operators import orders as O
from cartonyard.operators import receiving as rcv
from cartonyard.operators import shipping as ship
from cartonyard.operators import stock
from cartonyard.operators.tables import number_rows, upsert

from .helpers import rows_of


def test_clean_part_names(spark):
    df = spark.createDataFrame(
        [("AVSS 05 B-R", "AW"), ("AVSS 05", "AW"), ("CLIP NO.2", "INJ"), ("AVSS   05  B-R", "AW"),
         ("CAVS 3 b", "AW"), ("CAP 'A'", "INJ")], "name string, factory string")
    got = [r[0] for r in df.select(R.clean_part_name("name", "factory")).collect()]
    assert got == ["AVSS 0.5 B-R", "AVSS 05", "CLIP NO2", "AVSS 0.5 B-R", "CAVS 3 b", "CAP A"]


def test_zones(spark):
    df = spark.createDataFrame([("INJ", 1, "#A1"), ("INJ", 1, "A1"), ("AW", 1, "A1"), ("INJ", None, "A1"),
                                ("INJ", 3, "@B")], "factory string, bioabt long, pono string")
    got = [r[0] for r in df.select(R.shipping_zone("factory", "pono", "bioabt")).collect()]
    assert got == ["NESC", "CK-1", "CK-2", "CK-2", "ICAM"]


def test_order_groups(spark):
    rules = spark.createDataFrame(
        [("C1", "suffix", ["AAA"]), ("C2", "prefix", ["ABC", "#AB"]), ("CN*", "family", []), ("C3", "each", [])],
        "customer string, mode string, tokens array<string>")
    pos = spark.createDataFrame(
        [("C1", "#123AAA"), ("C1", "#123ZZZ"), ("C2", "ABC9"), ("C2", "#ABZ9"), ("C2", "#XYZ9"),
         ("CN425623", "@X1"), ("C3", "PO77"), ("ZZ1", "@Q9")], "bishpc string, pono string")
    got = {(r.bishpc, r.pono): r.order_group for r in O.with_order_group(pos, rules).collect()}
    assert got == {("C1", "#123AAA"): "#AAA", ("C1", "#123ZZZ"): "#ALL", ("C2", "ABC9"): "ABC",
                   ("C2", "#ABZ9"): "#ABZ", ("C2", "#XYZ9"): "ALL", ("CN425623", "@X1"): "@425623",
                   ("C3", "PO77"): "PO77", ("ZZ1", "@Q9"): "@ALL"}


def _plan(file_name, line_no, etd, upd, balqty=D("100"), bistdp=D("10"), reasoncd="001", pono="PO1"):
    return dict(file_name=file_name, line_no=line_no, shiptype="A", biac="AF1", pono=pono, etdtap=etd,
                partno="7100-00001", partname="COVER", pc="1", commercial="C", balqty=balqty, deleteflg="",
                reasoncd=reasoncd, upddte=upd, bioabt=1, bistdp=bistdp, bishpc="C9", ordermonth=etd,
                bisafn="NAME", biivpx="AB", bicomd="C")


def test_plans_due_next_week(spark):
    inj = "0000001.OES.VCBI.00T5.SPL20220701080000.TXT"
    rows = [_plan(inj, i, dt.date(2022, 7, d), dt.datetime(2022, 7, 1)) for i, d in enumerate([10, 11, 17, 18])]
    due = O.plans_due(spark.createDataFrame(rows), "2022-07-06")
    assert sorted(r.etdtap.day for r in due.collect()) == [11, 17]


def test_order_lines_take_last_balance_and_first_pack(spark):
    f = "0000001.OES.VCBI.00T5.SPL20220701080000.TXT"
    rows = [_plan(f, 1, dt.date(2022, 7, 11), dt.datetime(2022, 7, 1), D("100"), D("10")),
            _plan(f, 2, dt.date(2022, 7, 11), dt.datetime(2022, 7, 2), D("60"), D("20"), reasoncd="")]
    r = O.order_lines(spark.createDataFrame(rows)).collect()[0]
    assert (r.balqty, r.bistdp, r.ctn, r.revisions, r.reasoncd) == (D("60.000"), D("10.000"), D("6.000"), 2, "-")


def test_number_invoices(spark):
    orders = spark.createDataFrame(
        [("AF1", "C9", "A", dt.date(2022, 7, 11), "ALL", "1", "C", "M", 0, "CK-2")],
        ", ".join(f"{c} {t}" for c, t in zip(O.ORDER_KEY, ["string"] * 3 + ["date"] + ["string"] * 4
                                                 + ["bigint", "string"])))
    book = spark.createDataFrame([("C9", "INJ", "AF1", "AB", 7)],
                                 "cust_code string, factory string, aff_code string, prefix_code string, "
                                 "last_running_no bigint")
    r = O.number_invoices(orders, book).collect()[0]
    assert (r.running_seq, r.zone_code, r.references_id) == (8, "20711C001", "SAB-20220711-0001")


def test_lots_decode(spark):
    df = spark.createDataFrame([("a", "20512"), ("b", "91101"), ("c", "30101"), ("d", "X0512"), ("e", " 20512"),
                                ("f", "21301"), ("g", None)], "runningno string, lotno string")
    got = {r.runningno: r.fifo_month for r in stock.decode_lots(df).collect()}
    assert got == {"a": "202205", "b": "201911", "c": "201301", "d": None, "e": None, "f": None, "g": None}


CARTON_COLS = ("runningno string, partno string, lotno string, shelve string, stockquantity decimal(18,3), "
               "sidte timestamp_ntz, sino string, siid string, tapkanbanid string, reclocate string")


def test_repair_rules_in_order(spark):
    df = spark.createDataFrame(
        [("s1", "P", "20501", "S-CK1", D(5), None, None, None, None, None),
         ("s2", "P", "20501", "S-PLOUT", D(5), dt.datetime(2022, 1, 1), "D1", "E1", None, None)], CARTON_COLS)
    got = {r.runningno: (r.stockquantity, r.shelve, r.reclocate, r.sidte) for r in stock.repair_carton_status(df).collect()}
    assert got == {"s1": (D("0.000"), "S-CK1", "S-CK1", None), "s2": (D("5.000"), "S-STOCK", "S-PLOUT", None)}


def test_fifo_summary_example(spark):
    df = spark.createDataFrame([("c1", "P1", "20501", "A2"), ("c2", "P1", "20501", "A1"), ("c3", "P1", "20601", "B1"),
                                ("c4", "P1", "20401", "S-HOLD")], "runningno string, partno string, lotno string, shelve string")
    got = sorted((r.fifo_month, r.ctn, r.month_ctn, r.shelve) for r in stock.fifo_summary(df).collect())
    assert got == [("202205", 3, 2, "A1"), ("202206", 3, 1, "B1")]


RECEIPT_COLS = ("file_name string, line_no bigint, receivingkey string, aetodt date, partno string, "
                "plnctn decimal(18,3), plnqty decimal(18,3)")


def test_load_receipts_keeps_first_line_and_last_counts(spark):
    day = dt.date(2022, 7, 1)
    rows = [("f1", 1, "TI1220701001", day, "X", D(2), D(20)), ("f1", 2, "TI1220701001", day, "Y", D(1), D(5)),
            ("f1", 3, "TI1220701001", day, "X", D(5), D(50)), ("f1", 3, "TI1220701001", day, "X", D(5), D(50))]
    got = sorted((r.partno, r.receivingseq, r.plnctn) for r in rcv.load_receipts(spark.createDataFrame(rows, RECEIPT_COLS)).collect())
    assert got == [("X", 1, D("5.000")), ("Y", 2, D("1.000"))]


def test_merge_receipts_example(spark):
    day = dt.date(2022, 7, 1)
    rows = [("f1", 1, "TI2022070101", day, "X", D(2), D(20)), ("f1", 2, "TI2022070102", day, "X", D(3), D(30)),
            ("f1", 3, "TI2022070102", day, "Y", D(1), D(10))]
    lines = rcv.load_receipts(spark.createDataFrame(rows, RECEIPT_COLS))
    merged, members = rcv.merge_receipts(lines, "2022-07-01")
    got = sorted((r.merged_key, r.partno, r.seq, r.plnctn, r.olderkey, r.members) for r in merged.collect())
    assert got == [("SI22070101", "X", 1, D("5.000"), "01,02", 2), ("SI22070101", "Y", 2, D("1.000"), "01,02", 2)]
    # totals are conserved
    assert sum(r.plnctn for r in merged.collect()) == sum(r.plnctn for r in lines.collect())


def test_allocation_first_line_first(spark):
    lines = spark.createDataFrame([("R", "P", 1, D(2)), ("R", "P", 2, D(3))],
                                  "receivingkey string, partno string, receivingseq bigint, plnctn decimal(18,3)")
    cartons = spark.createDataFrame([(f"s{i}", "R", "P") for i in range(1, 5)],
                                    "runningno string, receivingkey string, partno string")
    j = rcv.allocate(lines, cartons, ["receivingkey", "partno"], ["receivingseq"], "plnctn", ["runningno"])
    got = sorted((r.runningno, r.receivingseq, r.rank_in_line) for r in j.collect())
    assert got == [("s1", 1, 1), ("s2", 1, 2), ("s3", 2, 1), ("s4", 2, 2)]


def test_pallets_and_tickets_example(spark):
    f = "PL_20220701.xlsx"
    matched = spark.createDataFrame(
        [(f, 1, "TIAB20008A", 8, "P001", 2, "pf", 1), (f, 2, "TIAB20008A", 8, "P001", 3, "pf", 2),
         (f, 3, "TIAB20008A", 8, "-", 2, "pf", 3), (f, 4, "TIAB20008A", 8, "P002", 0, "pf", 4)],
        "source_file string, row_no bigint, invoice string, running_no bigint, pallet string, ctn bigint, "
        "plan_file string, plan_line bigint").withColumn("is_matched", F.lit(True))
    pallets, _ = ship.build_pallets(matched)
    assert sorted((r.label, r.pallet_total) for r in pallets.collect()) == [("C001", 1), ("C002", 1), ("P001", 5)]
    tickets = ship.issue_tickets(matched, "2022-07-01", 41).collect()
    got = sorted((t.ticket_no, t.label, t.row_no, t.seq) for t in tickets)
    assert got == [("V200000041", "C001", 3, 1), ("V200000042", "C002", 3, 2), ("V200000043", "P001", 1, 1),
                   ("V200000044", "P001", 1, 2), ("V200000045", "P001", 2, 1), ("V200000046", "P001", 2, 2),
                   ("V200000047", "P001", 2, 3)]


def test_number_rows_gapless_against_sorting(spark):
    import random
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(data, "g string, k int, id int").repartition(7)
    got = {r.id: r.n for r in number_rows(df, "n", order=["g", "k", "id"], group=["g", "k"], start=10).collect()}
    expected = sorted(data, key=lambda r: ((r[0] is None, r[0] or ""), r[1], r[2]))
    assert [got[r[2]] for r in expected] == list(range(10, 310))


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    s = spark.createDataFrame([(2, None, "z"), (3, "c", "q")], "k int, v string, w string")
    once = upsert(t, s, ["k"], ["v"])
    twice = upsert(once, s, ["k"], ["v"])
    assert rows_of(once.collect()) == rows_of(twice.collect()) == rows_of([(1, "a", "x"), (2, None, "y"), (3, "c", "q")])
