"""Operators without reference SQL, checked against plain-Python versions of
the same rules on small rows built here (with NULLs, repeats and leftovers).

Keys, part numbers, names and addresses below are made up for the tests.
"""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from cartonyard.operators import invoices as inv
from cartonyard.operators import notices
from cartonyard.operators import receiving as rcv
from cartonyard.operators import scans

from .helpers import rows_of

RECEIPT_COLS = ("file_name string, line_no bigint, receivingkey string, aetodt date, partno string, "
                "plnctn decimal(18,3), plnqty decimal(18,3)")

D1, D2 = dt.date(2022, 7, 1), dt.date(2022, 7, 2)
RECEIPTS = [
    # day 1, file fa: two TI2 receipts merge, one TI1 alone does not
    ("fa", 1, "TI2220701001", D1, "X", D(2), D(20)), ("fa", 2, "TI2220701002", D1, "X", D(3), D(30)),
    ("fa", 3, "TI2220701002", D1, "Y", D(1), D(10)), ("fa", 4, "TI1220701003", D1, "Y", D(4), D(40)),
    ("fa", 4, "TI1220701003", D1, "Y", D(4), D(40)),  # the same record twice
    # day 1, file fb: two TI2 receipts merge as the second group of the day
    ("fb", 1, "TI2220701004", D1, "X", D(1), D(10)), ("fb", 2, "TI2220701005", D1, "Z", D(2), D(20)),
    # day 2, file fc: two TI1 receipts merge; the part listed twice keeps its last counts
    ("fc", 1, "TI1220702006", D2, "X", D(5), D(50)), ("fc", 2, "TI1220702006", D2, "X", D(6), D(60)),
    ("fc", 3, "TI1220702007", D2, "X", D(1), D(10)),
    # no date, and a receipt of the other factory
    ("fd", 1, "TI2000000008", None, "X", D(1), D(10)), ("fd", 2, "TI2000000009", None, "X", D(1), D(10)),
    ("fc", 4, "TW1220702010", D2, "X", D(1), D(10)), ("fc", 5, "TW1220702011", D2, "X", D(1), D(10)),
]


def brute_lines(records):
    """(receipt, part) -> (seq, plnctn, plnqty, day, file), as the load folds them."""
    recs = sorted(set(records), key=lambda r: (r[0], r[1]))
    head, first, last = {}, {}, {}
    for f, n, key, day, part, ctn, qty in recs:
        head.setdefault(key, (day, f))
        first.setdefault((key, part), (f, n))
        last[(key, part)] = (ctn, qty)
    out = {}
    for key in head:
        parts = sorted((p for (k, p) in first if k == key), key=lambda p: first[(key, p)])
        for seq, p in enumerate(parts, 1):
            out[(key, p)] = (seq, *last[(key, p)], *head[key])
    return out


def brute_merge(lines):
    receipts = {}
    for (key, _), (_, _, _, day, f) in lines.items():
        if key[:3] in ("TI1", "TI2") and day is not None:
            receipts[key] = (day, f, key[:3])
    groups = defaultdict(list)
    for key, g in receipts.items():
        groups[g].append(key)
    groups = {g: ks for g, ks in groups.items() if len(ks) >= 2}
    keys = {}
    for day, cls in {(d, c) for d, _, c in groups}:
        files = sorted(f for d, f, c in groups if (d, c) == (day, cls))
        for i, f in enumerate(files, 1):
            keys[(day, f, cls)] = ("SD" if cls == "TI1" else "SI") + day.strftime("%y%m%d") + f"{i:02d}"
    members = {k: keys[g] for g, ks in groups.items() for k in ks}
    sums = defaultdict(lambda: [D(0), D(0)])
    for (key, part), (_, ctn, qty, _, _) in lines.items():
        if key in members:
            sums[(members[key], part)][0] += ctn
            sums[(members[key], part)][1] += qty
    older = {keys[g]: ",".join(sorted(k[-2:] for k in ks)) for g, ks in groups.items()}
    count = {keys[g]: len(ks) for g, ks in groups.items()}
    out = []
    for mk in sorted(set(m for m, _ in sums)):
        for seq, part in enumerate(sorted(p for m, p in sums if m == mk), 1):
            c, q = sums[(mk, part)]
            out.append((mk, part, seq, c, q, older[mk], count[mk]))
    return out, members


def test_merge_every_day_against_python(spark):
    lines_df = rcv.load_receipts(spark.createDataFrame(RECEIPTS, RECEIPT_COLS))
    merged, members = rcv.merge_receipts(lines_df)
    expected, expected_members = brute_merge(brute_lines(RECEIPTS))
    assert rows_of(merged.collect()) == rows_of(expected)
    assert {r.receivingkey: r.merged_key for r in members.collect()} == expected_members
    assert {r[0] for r in expected} == {"SI22070101", "SI22070102", "SD22070201"}


def test_merge_of_one_day_is_that_day_of_every_day(spark):
    lines_df = rcv.load_receipts(spark.createDataFrame(RECEIPTS, RECEIPT_COLS))
    every = rows_of(rcv.merge_receipts(lines_df)[0].filter(F.col("merged_key").contains("220701")).collect())
    assert rows_of(rcv.merge_receipts(lines_df, "2022-07-01")[0].collect()) == every


CARTON_COLS = "runningno string, invoiceno string, partno string, lotno string, is_check boolean"


def merge_fixture(spark):
    lines_df = rcv.load_receipts(spark.createDataFrame(RECEIPTS, RECEIPT_COLS))
    _, members = rcv.merge_receipts(lines_df)
    # SI22070101 plans X 5, Y 1: five cartons under its key (one checked) and one still under a
    # member's key -> complete, five to hand back
    # SI22070102 plans X 1, Z 2: two cartons -> short, nothing to hand back
    # SD22070201 plans X 7: seven cartons, lots out of order and a NULL lot -> complete
    cartons = [("s01", "SI22070101", "X", "20701", False), ("s02", "SI22070101", "X", "20630", None),
               ("s03", "SI22070101", "X", "20630", False), ("s04", "SI22070101", "X", "20701", True),
               ("s06", "SI22070101", "Y", "20701", False), ("u1", "TI2220701001", "X", "20701", False),
               ("s07", "SI22070102", "X", "20701", False), ("s08", "SI22070102", "Z", "20701", False)]
    cartons += [(f"t{i}", "SD22070201", "X", "20702" if i % 2 else "20628", False) for i in range(1, 7)]
    cartons += [("t7", "SD22070201", "X", None, False), ("u2", "TW1220702010", "X", "20702", False)]
    return lines_df, members, spark.createDataFrame(cartons, CARTON_COLS), cartons


def test_replan_close_and_split_against_python(spark):
    lines_df, members, cartons_df, cartons = merge_fixture(spark)
    lines = brute_lines(RECEIPTS)
    _, member_of = brute_merge(lines)

    replan = rcv.replan_merged_receipts(members, lines_df, cartons_df)
    plan = defaultdict(D)
    for (key, part), (_, ctn, _, _, _) in lines.items():
        if key in member_of:
            plan[(member_of[key], part)] += ctn
    total = defaultdict(D)
    for (mk, _), c in plan.items():
        total[mk] += c

    def merge_of(c):
        return c[1] if c[1] in total else member_of.get(c[1])

    received = defaultdict(int)
    for c in cartons:
        if merge_of(c):
            received[merge_of(c)] += 1
    expected = [(mk, p, c, total[mk], received[mk], total[mk] == received[mk]) for (mk, p), c in plan.items()]
    assert rows_of(replan.collect()) == rows_of(expected)
    complete = {mk for mk in total if total[mk] == received[mk]}
    assert complete == {"SI22070101", "SD22070201"}

    closed = rcv.close_merged_receipts(members, replan, lines_df)
    expected = [(member_of[k], k, p, seq, c, c, 1) for (k, p), (seq, c, _, _, _) in lines.items()
                if member_of.get(k) in complete]
    assert rows_of(closed.collect()) == rows_of(expected)

    split = rcv.split_merged_cartons(members, replan, lines_df, cartons_df)
    expected = []
    for mk in complete:
        for part in sorted({p for (m, p) in plan if m == mk}):
            pool = sorted((c for c in cartons if merge_of(c) == mk and c[2] == part and not c[4]),
                          key=lambda c: (c[3] is None, c[3] or "", c[0]))
            for key in sorted(k for (k, p) in lines if p == part and member_of.get(k) == mk):
                take = int(lines[(key, part)][1])
                for i, c in enumerate(pool[:take], 1):
                    expected.append((c[0], mk, part, key, i))
                pool = pool[take:]
    assert rows_of(split.collect()) == rows_of(expected)
    assert len({r.runningno for r in split.collect()}) == len(expected)


def test_carton_changes_against_python(spark):
    cols = "runningno string, partno string, shelve string, is_check boolean"
    before = [("a", "P1", "A01-01", False), ("b", "P1", None, False), ("c", "P2", "SNON", None),
              ("d", "P2", "A02-01", True), ("e", "P3", "A03-01", False)]
    after = [("a", "P1", "A01-01", False), ("b", "P1", "A01-02", False), ("c", "P2", "SNON", True),
             ("d", "P2", None, True), ("f", "P3", "SNON", False), ("g", "P3", None, None)]
    b_df, a_df = spark.createDataFrame(before, cols), spark.createDataFrame(after, cols)
    old = {r[0]: r for r in before}
    for shelf_only, compared in ((False, (1, 2, 3)), (True, (2,))):
        expected = []
        for r in after:
            if r[0] not in old:
                expected.append((r[0], r[1], "R", None, r[2]))
            elif any(r[i] != old[r[0]][i] for i in compared):
                expected.append((r[0], r[1], "-", old[r[0]][2], r[2]))
        got = scans.carton_changes(b_df, a_df, shelf_only=shelf_only)
        assert rows_of(got.collect()) == rows_of(expected), shelf_only


SPEC_COLS = "invoice string, pallet_type string, pallet_no bigint, width decimal(18,3), length decimal(18,3), " \
            "height decimal(18,3)"
SPECS = [
    ("I1", "P", 1, D(1100), D(1100), D(900)), ("I1", "P", 2, D(1100), D(1100), D(900)),
    ("I1", "P", 3, D(1200), D(1000), D(900)), ("I1", "P", 5, D(1200), D(1000), D(900)),
    ("I1", "P", 6, D(1200), D(1000), D(900)), ("I1", "C", 1, D(40), D(30), D(20)),
    ("I1", "C", 2, D(40), D(30), D(20)), ("I2", "P", 1, None, D(1000), D(900)),
    ("I2", "P", 2, None, D(1000), D(900)), ("I2", "P", 3, D(1005), D(1009), D(999)),
]


def test_dimension_runs_against_python(spark):
    got = notices.dimension_runs(spark.createDataFrame(SPECS, SPEC_COLS))
    runs = []
    for inv_no, ptype in sorted({(s[0], s[1]) for s in SPECS}):
        pallets = sorted((s for s in SPECS if s[:2] == (inv_no, ptype)), key=lambda s: s[2])
        for s in pallets:
            size = tuple(None if v is None else int(v) for v in s[3:])
            if runs and runs[-1][:2] == [inv_no, ptype] and runs[-1][4] == size and runs[-1][3] == s[2] - 1:
                runs[-1][3] = s[2]
                runs[-1][5] += 1
            else:
                runs.append([inv_no, ptype, s[2], s[2], size, 1])
    expected = []
    for inv_no in sorted({r[0] for r in runs}):
        mine = sorted((r for r in runs if r[0] == inv_no), key=lambda r: (r[1], r[2]))
        for n, (_, ptype, lo, hi, size, count) in enumerate(mine, 1):
            expected.append((inv_no, n, ptype, lo, hi, f"{lo}-{hi}", *size, count))
    assert rows_of(got.collect()) == rows_of(expected)


def test_dimension_groups_against_python(spark):
    specs = SPECS + [("I2", "C", None, D(40), D(30), D(20))]
    tickets = [("I1", "P", 1), ("I1", "P", 1), ("I1", "P", 3), ("I1", "C", 2), ("I2", "P", 3), ("I2", "C", None)]
    got = notices.dimension_groups(spark.createDataFrame(specs, SPEC_COLS),
                                   spark.createDataFrame(tickets, "invoice string, pallet_type string, pallet_no bigint"))
    groups = defaultdict(list)
    for s in specs:
        groups[(s[0], *s[3:])].append(s)
    rows = []
    for (inv_no, w, ln, h), members in groups.items():
        nos = [1 if s[2] is None else s[2] for s in members]
        n_tickets = sum(1 for t in tickets for s in members if t == (s[0], s[1], s[2]) and s[2] is not None)
        lo, hi = min(nos), max(nos)
        label = f"P/NO.{lo}" if lo == hi else f"P/NO.{lo}-{hi}"
        vol = None if w is None else int((w * ln * h) // 1000000)
        rows.append((inv_no, lo, hi, label, w, ln, h, n_tickets, vol))
    expected = []
    for inv_no in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == inv_no),
                      key=lambda r: (r[1], *[(v is not None, v or 0) for v in r[4:7]]))
        expected += [(r[0], n, *r[1:]) for n, r in enumerate(mine, 1)]
    assert rows_of(got.collect()) == rows_of(expected)


def test_invoice_readiness_against_python(spark):
    invoices = [("TIAB20001A", "THAI", False, 3), ("TIAB20002A", "THAI", False, 2), ("TIAB20003A", "NESC", False, 2),
                ("TIAB20004A", "ICAM", False, None), ("TIAB20005A", "THAI", True, 1), ("TIAB20006A", "THAI", False, 0)]
    tickets = [("TIAB20001A", "c1"), ("TIAB20001A", "c2"), ("TIAB20001A", "c3"), ("TIAB20002A", "c4"),
               ("TIAB20002A", None), ("TIAB20003A", None), ("TIAB20003A", None), ("TIAB20005A", "c5")]
    got = inv.invoice_readiness(
        spark.createDataFrame(invoices, "invoice string, zone string, is_send_gedi boolean, required_ctn bigint"),
        spark.createDataFrame(tickets, "invoice string, carton_id string"))
    expected = []
    for no, zone, sent, required in invoices:
        if sent:
            continue
        mine = [t for t in tickets if t[0] == no]
        scanned = sum(1 for t in mine if t[1] is not None)
        all_scanned = len(mine) > 0 and scanned == len(mine)
        all_packed = (required or 0) - len(mine) < 1
        done = all_packed if zone in ("NESC", "ICAM") else all_scanned
        expected.append((no, zone, len(mine), scanned, all_scanned, scanned > 0, all_packed, done))
    assert rows_of(got.collect()) == rows_of(expected)


def test_link_addresses_against_python(spark):
    sheet = [(1, "C1", "ALPHA CO", "1 FIRST ROAD"), (2, "C1", "ALPHA CO", "2 SECOND ROAD"),
             (3, "C2", "BETA CO", "3 THIRD ROAD"), (4, "C2", "BETA CO", None), (5, "C3", "GAMMA", "5 FIFTH ROAD"),
             (6, "C4", None, "6 SIXTH ROAD")]
    consignees = [("INJ", "A1", "C1", "ALPHA CO", "AB"), ("INJ", "A1", "C2", "BETA CO", "BC"),
                  ("INJ", "A1", "C3", "GAMMA LTD", "CD"), ("AW", "A2", "C1", "ALPHA CO", "DE"),
                  ("INJ", "A1", "C4", None, "EF")]
    got = inv.link_addresses(
        spark.createDataFrame(sheet, "row_no bigint, cust_code string, cust_name string, address string"),
        spark.createDataFrame(consignees, "factory string, biac string, bishpc string, cust_name string, "
                                          "prefix_code string"))
    expected = []
    for factory, biac, code, name, prefix in consignees:
        if factory != "INJ":
            continue
        rows = [r for r in sheet if r[1] == code and name is not None and r[2] == name]
        expected.append((factory, biac, code, name, prefix, max(rows)[3] if rows else None))
    assert rows_of(got.collect()) == rows_of(expected)


def test_progress_messages_parse_back(spark):
    lines_df = rcv.load_receipts(spark.createDataFrame(RECEIPTS, RECEIPT_COLS))
    cartons = spark.createDataFrame([("s1", "TI2220701001", "X", D(5), "M1"), ("s2", "TI2220701001", "Q", D(5), None),
                                     ("s3", "ZZ0000000000", "X", D(5), "M2")],
                                    "runningno string, invoiceno string, partno string, receivingquantity decimal(18,3), "
                                    "rvmanagingno string")
    progress = rcv.receipt_progress(lines_df, cartons)
    messages = rcv.progress_messages(progress)
    back = messages.select("receive_no", F.from_json("message", rcv.PROGRESS_MESSAGE_SCHEMA).alias("m"))
    parsed = back.select("receive_no", "m.receive_no", "m.plan_ctn", "m.rec_ctn", "m.diff_ctn").collect()
    assert all(r[0] == r[1] for r in parsed)
    assert rows_of([r[1:] for r in parsed]) == rows_of(
        progress.select("receivingkey", "plan_ctn", "rec_ctn", "diff_ctn").collect())
    assert all(set(json.loads(r.message)) == {"receive_no", "plan_ctn", "rec_ctn", "diff_ctn"}
               for r in messages.collect())


def test_bind_tickets_against_python(spark):
    picks = [("V1", "s1", "L1", 1), ("V2", "s2", "L2", 2), ("V2", "s3", "L3", 5), ("V3", "s9", None, 3),
             ("V4", "s1", "L1", 4)]
    cartons = [("s1", "PK1"), ("s2", None), ("s3", "PK3")]
    details = [("V1", "I1", "PO1", "P", "P001", 1), ("V2", "I1", "PO1", "P", "P001", 2),
               ("V3", "I2", "PO2", "Q", "C001", 1), ("V4", "I2", "PO2", "Q", "C002", 1),
               ("V5", "I2", "PO2", "Q", "C003", 1)]
    tickets, bound = inv.bind_tickets(
        spark.createDataFrame(picks, "ticket_no string, serial_no string, lot_no string, pick_order bigint"),
        spark.createDataFrame(cartons, "runningno string, palletkey string"),
        spark.createDataFrame(details, "ticket_no string, invoice string, pono string, partno string, "
                                       "label string, seq bigint"))
    last = {}
    for t, s, lot, order in sorted(picks, key=lambda p: p[3]):
        last[t] = (s, lot)
    pallet = dict(cartons)
    expected = []
    for t, invoice, po, part, label, seq in details:
        if t in last:
            s, lot = last[t]
            expected.append((t, invoice, po, part, label, seq, s, lot, pallet.get(s) or "-"))
        else:
            expected.append((t, invoice, po, part, label, seq, None, None, None))
    assert rows_of(tickets.collect()) == rows_of(expected)
    first = {}
    for row in sorted(expected, key=lambda r: r[0]):
        if row[6] is not None:
            first.setdefault(row[6], (row[1], row[0]))
    assert rows_of(bound.collect()) == rows_of([(s, i, t) for s, (i, t) in first.items()])
