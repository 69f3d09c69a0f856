"""Issue documents, plan stamping and scan-out resolution, checked against
plain-Python versions of the same rules on small rows built here (with
NULLs, repeated records and rows that match nothing).

Invoice numbers, keys, part numbers and names below are made up for the tests.
"""

import datetime as dt
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from cartonyard.operators import invoices as inv
from cartonyard.operators import shipping as ship

from .helpers import rows_of

INVOICE_COLS = ("invoice string, factory string, biac string, bishpc string, cust_name string, prefix_code string, "
                "zone_digit bigint, zone string, ship_date date, ship_type string, running_seq bigint, "
                "references_id string, zone_code string, loading_area string")

DAY1, DAY2 = dt.date(2023, 3, 6), dt.date(2024, 3, 7)
INVOICES = [
    ("I1", "INJ", "A1", "C1", "NAME1", "K", 3, "Z3", DAY1, "T", 7, "SK-20230306-0007", "30306T0007", "L1"),
    ("I2", "AW", "A1", "C1", "NAME1", "K", 3, "Z3", DAY1, "T", 12, "SK-20230306-0012", "30306T0012", "L1"),
    ("I3", "INJ", "A2", "C2", "NAME2", "Q", 1, "Z1", DAY2, "A", 3, "SQ-20240307-0003", "40307A0003", "L2"),
    ("I4", "INJ", "A3", "C3", None, None, None, None, DAY2, "A", 4, None, None, None),  # no book entry
]


def test_issue_headers_against_python(spark):
    lines = [("I1", "-"), ("I1", "-"), ("I2", "B"), ("I2", "-"), ("I3", "A")]
    got = inv.issue_headers(spark.createDataFrame(INVOICES, INVOICE_COLS),
                            spark.createDataFrame(lines, "invoice string, order_type string"))
    expected = []
    for (invoice, factory, biac, bishpc, name, prefix, digit, zone, day, ship, run, ref, zcode, area) in INVOICES:
        mine = [t for i, t in lines if i == invoice]
        order_type = max(mine) if mine else None
        parts = ["TI" if factory == "INJ" else "TW", prefix, str(day.year % 10), f"{run:04d}", ship]
        issue_no = None if None in parts else "".join(parts)
        expected.append((issue_no, invoice, factory, biac, bishpc, name, prefix, digit, zone, day, ship,
                         "E" if order_type == "-" else order_type, run, ref, zcode, area, len(mine)))
    assert rows_of(got.collect()) == rows_of(expected)


def test_issue_lines_against_python(spark):
    cols = ("invoice string, plan_file string, plan_line bigint, pono string, partno string, partname string, "
            "balqty decimal(18,3), bistdp decimal(18,3), required_ctn decimal(18,3), biwidt decimal(18,3), "
            "bileng decimal(18,3), bihigh decimal(18,3), binewt decimal(18,3), bigrwt decimal(18,3)")
    size = (D(1), D(2), D(3), D("0.5"), D("0.6"))
    rows = [("I1", "f2", 1, "PO1", "P1", "N1", D(10), D(5), D(2), *size),
            ("I1", "f1", 9, "PO2", "P2", "N2", D(7), D(7), D(1), *size),
            ("I1", "f1", 3, "PO3", "P3", None, None, None, None, None, None, None, None, None),
            ("I2", "f1", 3, "PO3", "P3", "N3", D(4), D(2), D(2), *size)]
    got = inv.issue_lines(spark.createDataFrame(rows, cols))
    expected = []
    for invoice in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == invoice), key=lambda r: (r[1], r[2], r[3], r[4]))
        for n, r in enumerate(mine, 1):
            expected.append((invoice, n, r[3], r[4], r[5], r[6], r[7], r[8], *r[9:]))
    assert rows_of(got.collect()) == rows_of(expected)


def test_issue_pallets_against_python(spark):
    iplans = [  # invoice, plan_file, plan_line, source_file, row_no, pallet, carton width/length/height/weight
        ("I1", "f1", 1, "s1", 1, "P001", D(1), D(2), D(3), D(4)),
        ("I1", "f1", 1, "s1", 2, "P001", D(1), D(2), D(3), D(4)),
        ("I1", "f1", 2, "s1", 3, "-", D(5), D(6), D(7), D(8)),
        ("I1", "f1", 3, "s1", 4, "P002", D(9), D(9), D(9), D(9)),
        ("I2", "f2", 1, "s2", 1, "-", None, None, None, None)]
    sizes = [("s1", 1, D(100), D(110), D(90), D(300)), ("s1", 2, D(120), D(100), D(95), D(250)),
             ("s1", 4, None, None, None, None)]
    pallet_lines = [("I1", 1, "P", "f1", 1), ("I1", 1, "C", "f1", 2), ("I1", 2, "C", "f1", 2),
                    ("I2", 1, "C", "f2", 1), ("I2", 2, "C", "f9", 9)]  # the last has no plan rows
    pallets = [("I1", "P", 1, "P001", 2), ("I1", "P", 2, "P002", 1), ("I1", "C", 1, "C001", 1),
               ("I1", "C", 2, "C002", 1), ("I2", "C", 1, "C001", 1), ("I2", "C", 2, "C002", 1),
               ("I3", "P", 1, "P001", 1)]  # no spec at all
    specs = inv.pallet_specs(
        spark.createDataFrame(pallet_lines, "invoice string, pallet_no bigint, pallet_type string, "
                                            "plan_file string, plan_line bigint"),
        spark.createDataFrame(iplans, "invoice string, plan_file string, plan_line bigint, source_file string, "
                                      "row_no bigint, pallet string, biwidt decimal(18,3), bileng decimal(18,3), "
                                      "bihigh decimal(18,3), bigrwt decimal(18,3)"),
        spark.createDataFrame(sizes, "source_file string, row_no bigint, pallet_width decimal(18,3), "
                                     "pallet_length decimal(18,3), pallet_height decimal(18,3), "
                                     "pallet_weight decimal(18,3)"))
    got = inv.issue_pallets(spark.createDataFrame(pallets, "invoice string, pallet_type string, pallet_no bigint, "
                                                           "label string, pallet_total bigint"), specs)

    def biggest(values):
        values = [v for v in values if v is not None]
        return max(values) if values else None

    size_of = {(s, n): v for s, n, *v in sizes}
    named = {}
    for invoice, _, _, src, row, pallet, *_ in iplans:
        if pallet != "-":
            named.setdefault((invoice, int(pallet[1:])), []).append(size_of.get((src, row), [None] * 4))
    spec = {(i, "P", n): [biggest(col) for col in zip(*vs)] for (i, n), vs in named.items()}
    carton = {(i, f, n): v for i, f, n, _, _, _, *v in iplans}
    for i, n, kind, f, line in pallet_lines:
        if kind == "C":
            spec[(i, "C", n)] = carton.get((i, f, line), [None] * 4)
    expected = [(i, kind, n, label, total, *spec.get((i, kind, n), [None] * 4))
                for i, kind, n, label, total in pallets]
    assert rows_of(got.collect()) == rows_of(expected)


def test_issue_pack_details_against_python(spark):
    tickets = [("V1", "I1", "f1", 1, "P001", 1), ("V2", "I1", "f1", 2, "C001", 1),
               ("V3", "I2", "f1", 1, "P001", 1), ("V4", "I2", "f7", 7, "P002", 2)]  # V4's plan is unknown
    iplans = [("I1", "f1", 1, "PO1", "P1", D(10), "C1"), ("I1", "f1", 1, "PO1", "P1", D(10), "C1"),  # repeated record
              ("I1", "f1", 2, "@PO2", "P2", D(6), "C2"), ("I2", "f1", 1, "PO1", "P1", D(10), "C1")]
    got = inv.issue_pack_details(
        spark.createDataFrame(tickets, "ticket_no string, invoice string, plan_file string, plan_line bigint, "
                                       "label string, seq bigint"),
        spark.createDataFrame(iplans, "invoice string, plan_file string, plan_line bigint, pono string, "
                                      "partno string, bistdp decimal(18,3), bishpc string"),
        spark.createDataFrame([("C1", "each", [])], "customer string, mode string, tokens array<string>"))
    plan = {(i, f, n): (po, part, pack) for i, f, n, po, part, pack, _ in iplans}
    groups = {"PO1": "PO1", "@PO2": "@ALL", None: None}  # C1 ships each PO alone, C2 has no rule
    planned = {t: plan.get((i, f, n), (None, None, None)) for t, i, f, n, _, _ in tickets}
    expected = [(t, i, *planned[t], label, seq, groups[planned[t][0]]) for t, i, _, _, label, seq in tickets]
    assert rows_of(got.collect()) == rows_of(expected)


def test_stamp_plans_against_python(spark):
    headers = [  # invoice, factory, cust_name, prefix_code, running_seq, references_id
        ("I1", "INJ", "NAME1", "K", 7, "SK-7"), ("I2", "INJ", "NAME1", "K", 12, "SK-12"),
        ("I3", "INJ", "NAME1", "A", 30, "SA-30"), ("I4", "AW", "NAME1", "K", 2, "SK-2"),
        ("I5", "INJ", None, "K", 40, "SK-40")]
    orders = [  # invoice, biac, bishpc, shiptype, etdtap, bioabt
        ("I1", "A1", "C1", "T", DAY1, 3), ("I2", "A1", "C1", "T", DAY1, 3), ("I3", "A1", "C1", "T", DAY1, 3),
        ("I1", "A1", "C1", "T", DAY1, 4), ("I4", "A1", "C1", "T", DAY1, 3), ("I5", "A1", "C1", "T", DAY1, 3)]
    plans = [  # file_name, line_no, pono, partno, biac, bishpc, bisafn, shiptype, bioabt, etdtap
        ("OP00T5A", 1, "PO1", "P1", "A1", "C1", "NAME1", "T", 3, DAY1),
        ("OP00T5A", 1, "PO1", "P1", "A1", "C1", "NAME1", "T", 3, DAY1),  # the same record twice
        ("OP00T5A", 2, "PO2", "P2", "A1", "C1", "NAME1", "T", 4, DAY1),
        ("OP00T4B", 1, "PO3", "P3", "A1", "C1", "NAME1", "T", 3, DAY1),
        ("OP00T5A", 3, "PO4", "P4", "A1", "C1", "OTHER", "T", 3, DAY1),
        ("OP00T5A", 4, "PO5", "P5", "A1", "C1", "NAME1", "T", None, DAY1),
        ("OP00T5A", 5, "PO6", "P6", "A1", "C1", "NAME1", "T", 3, DAY2)]
    got = inv.stamp_plans(
        spark.createDataFrame(plans, "file_name string, line_no bigint, pono string, partno string, biac string, "
                                     "bishpc string, bisafn string, shiptype string, bioabt bigint, etdtap date"),
        spark.createDataFrame(headers, "invoice string, factory string, cust_name string, prefix_code string, "
                                       "running_seq bigint, references_id string"),
        spark.createDataFrame(orders, "invoice string, biac string, bishpc string, shiptype string, etdtap date, "
                                      "bioabt bigint"))
    head = {h[0]: h for h in headers}
    expected = []
    for f, n, po, part, biac, shpc, name, ship, zone, day in sorted(set(plans)):
        factory = "INJ" if "00T5" in f else "AW"
        hits = []
        for i, o_biac, o_shpc, o_ship, o_day, o_zone in orders:
            _, h_factory, h_name, prefix, run, ref = head[i]
            if (h_factory, o_biac, o_shpc, h_name, o_ship, o_zone, o_day) == (factory, biac, shpc, name, ship, zone,
                                                                                day) and None not in (name, zone):
                hits.append(((o_day, prefix, run, ref), ref))
        expected.append((f, n, po, part, factory, biac, shpc, name, ship, zone, day,
                         max(hits)[1] if hits else None))
    assert rows_of(got.collect()) == rows_of(expected)


def test_resolve_scan_outs_against_python(spark):
    scans = [("V1", "s1", "PL1", 1), ("V1", "s2", "PL2", 5), ("V2", "s3", None, 2), ("V3", "s9", "PL3", 3),
             ("V9", "s4", "PL4", 4)]  # V9 has no pack detail, s9 no carton
    details = [("V1", "I1", "PO1", "P1"), ("V2", "I1", "PO1", "P1"), ("V3", "I2", "PO2", "P2"),
               ("V4", "I2", "PO2", "P2")]
    cartons = [("s1", "L1", "P1"), ("s2", "L2", "P1"), ("s3", "L3", "P7"), ("s4", None, "P4")]
    got = inv.resolve_scan_outs(
        spark.createDataFrame(scans, "ticket_no string, serial_no string, pallet_out string, scan_order bigint"),
        spark.createDataFrame(details, "ticket_no string, invoice string, pono string, partno string"),
        spark.createDataFrame(cartons, "runningno string, lotno string, partno string"))
    last = {}
    for t, s, pl, order in sorted(scans, key=lambda r: r[3]):
        last[t] = (s, pl)
    detail = {t: (i, po, part) for t, i, po, part in details}
    carton = {s: (lot, part) for s, lot, part in cartons}
    expected = []
    for t, (s, pl) in last.items():
        i, po, ticket_part = detail.get(t, (None, None, None))
        lot, part = carton.get(s, (None, None))
        same = None if part is None or ticket_part is None else part == ticket_part
        expected.append((t, i, po, s, lot, pl, same))
    assert rows_of(got.collect()) == rows_of(expected)


IPLAN_COLS = ("invoice string, running_no bigint, ship_date date, ship_type string, factory string, plan_file string, "
              "plan_line bigint, biac string, bishpc string, shiptype string, etdtap date, pc string, "
              "commercial string, order_type string, bioabt bigint, zone string, pono string, partno string, "
              "partname string, upddte timestamp, balqty decimal(18,3), bistdp decimal(18,3), deleteflg string, "
              "ctn bigint, ordermonth date, reasoncd string, biwidt decimal(18,3), bileng decimal(18,3), "
              "bihigh decimal(18,3), binewt decimal(18,3), bigrwt decimal(18,3)")


def _iplan(invoice, run, factory, f, n, pc, po, part, hour, bal, pack, ctn, shpc="C1", zone="CK-1"):
    t = dt.datetime(2023, 3, 1, hour)
    return (invoice, run, DAY1, "T", factory, f, n, "A1", shpc, "T", DAY1, pc, "Y", "-", 1, zone, po, part,
            f"N{part}", t, bal, pack, "0", ctn, DAY1, "01", D(1), D(2), D(3), D(4), D(5))


def test_orders_from_packing_list_against_python(spark):
    iplans = [
        _iplan("INV1", 7, "INJ", "f1", 2, "P", "PO1", "X", 8, D(20), D(5), 3),
        _iplan("INV1", 7, "INJ", "f1", 2, "P", "PO1", "X", 8, D(20), D(5), 1),  # same record, second packing row
        _iplan("INV1", 7, "INJ", "f2", 1, "P", "PO1", "X", 9, D(30), D(5), 2),  # later revision of the line
        _iplan("INV1", 7, "INJ", "f1", 3, None, "PO2", "Y", 8, D(4), D(0), 1),  # no pc, zero pack
        _iplan("INV2", 12, "INJ", "f1", 4, "P", "PO3", "Z", 8, D(9), D(3), 3, zone="NESC"),
        _iplan("INV3", 2, "AW", "f3", 1, "P", "PO4", "X", 8, D(6), D(2), 3, shpc="C9"),  # consignee not in the book
    ]
    book = [("INJ", "A1", "C1", "K", 3, "NAME1", 10), ("AW", "A1", "C1", "W", 1, "NAME1", 1)]
    built = inv.orders_from_packing_list(
        spark.createDataFrame(iplans, IPLAN_COLS),
        spark.createDataFrame(book, "factory string, aff_code string, cust_code string, prefix_code string, "
                                    "zone_digit bigint, cust_name string, last_running_no bigint"))
    names = re.findall(r"(\w+) (?:string|bigint|date|timestamp|decimal)", IPLAN_COLS)
    recs = [dict(zip(names, r)) for r in iplans]
    order_key = ["biac", "bishpc", "shiptype", "etdtap", "pc", "commercial", "order_type", "bioabt", "zone"]
    lines = {}
    for r in recs:
        lines.setdefault((r["invoice"], *[r[k] for k in order_key], r["pono"], r["partno"]), []).append(r)
    expected_lines, per_invoice = [], {}
    for k, rs in lines.items():
        last = max(rs, key=lambda r: (r["upddte"], r["plan_file"], r["plan_line"]))
        required = None if not last["bistdp"] else last["balqty"] / last["bistdp"]
        packed = sum(r["ctn"] for r in rs)
        revisions = len({(r["plan_file"], r["plan_line"]) for r in rs})
        expected_lines.append((k[0], k[-2], k[-1], revisions, packed, required))
        per_invoice.setdefault(k[0], []).append((k[1:-2], required, packed))
    got_lines = built["order_lines"].select("invoice", "pono", "partno", "revisions", "packed_ctn", "required_ctn")
    assert rows_of(got_lines.collect()) == rows_of(expected_lines)

    by_book = {(f, a, c): (p, z, n) for f, a, c, p, z, n, _ in book}
    expected = []
    for invoice in sorted(per_invoice):
        head = min((r for r in recs if r["invoice"] == invoice), key=lambda r: (r["plan_file"], r["plan_line"]))
        prefix, digit, name = by_book.get((head["factory"], head["biac"], head["bishpc"]), (None, None, None))
        ls = per_invoice[invoice]
        req = [q for _, q, _ in ls if q is not None]
        day, run4 = head["ship_date"], f"{head['running_no']:04d}"
        expected.append((invoice, head["factory"], name, prefix, digit, head["zone"], head["running_no"],
                         f"{day.year % 10}{day:%m%d}{head['ship_type']}{run4}",
                         None if prefix is None else f"S{prefix}-{day:%Y%m%d}-{run4}",
                         len({o for o, _, _ in ls}), len(ls), sum(req) if req else None, sum(p for _, _, p in ls)))
    got = built["invoices"].select("invoice", "factory", "cust_name", "prefix_code", "zone_digit", "zone",
                                   "running_seq", "zone_code", "references_id", "orders", "lines", "required_ctn",
                                   "packed_ctn")
    assert rows_of(got.collect()) == rows_of(expected)
    counters = {(r["factory"], r["prefix_code"]): r["last_running_no"] for r in built["consignees"].collect()}
    assert counters == {("INJ", "K"): 12, ("AW", "W"): 1}


def test_few_packing_rows_with_many_cartons_are_spread(spark):
    rows = [("INV1", 1, "f", n, 100, "-" if n % 3 else f"P{n:03d}", "pl", n, True) for n in range(1, 31)]
    matched = spark.createDataFrame(rows, "invoice string, running_no long, plan_file string, plan_line long, ctn long, "
                                          "pallet string, source_file string, row_no long, is_matched boolean")
    tickets = ship.issue_tickets(matched, "2022-07-01")
    places = tickets.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(p["count"] for p in places) == 3000 and max(p["count"] for p in places) < 3000
    boxes = sorted(tuple(r) for r in ship.box_runs(matched).select("plan_line", "pallet_no", "last_no").collect())
    lines = [n for n in range(1, 31) if n % 3]
    assert boxes == [(n, 100 * at + 1, 100 * at + 100) for at, n in enumerate(lines)]
    pallets, _ = ship.build_pallets(matched)
    assert pallets.count() == 2010
    wanted = [f"V2{n:08d}" for n in range(1, 3001)]
    assert [r.ticket_no for r in tickets.orderBy("pallet_type", "pallet_no", "seq").collect()] == wanted


def test_latest_scan_out_of_a_ticket_keeps_its_order(spark):
    scans = spark.createDataFrame([("V1", "S1", "-", (1, 7)), ("V1", "S2", "P9", (2, 3)), ("V2", "S1", "-", (1, 8))],
                                  "ticket_no string, serial_no string, pallet_out string, scan_order struct<at: long, id: long>")
    details = spark.createDataFrame([("V1", "I1", "PO1", "A"), ("V2", "I1", "PO1", "A")], "ticket_no string, invoice string, pono string, partno string")
    cartons = spark.createDataFrame([("S1", "L1", "A"), ("S2", "L2", "B")], "runningno string, lotno string, partno string")
    found = inv.latest_scan_outs(scans, details, cartons).select("ticket_no", "carton_id", "lotno", "pl_out_no", "part_matches", "scan_order.id")
    assert sorted(map(tuple, found.collect())) == [("V1", "S2", "L2", "P9", False, 3), ("V2", "S1", "L1", "-", True, 8)]
