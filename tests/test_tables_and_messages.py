"""Update-from-join, JSON messages both ways and database options, on small
rows built here.  Serials, parts, dies, keys and the connection string are made up for the tests."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartonyard.operators.tables import backfill, number_rows
from cartonyard.sources import jdbc
from cartonyard.sources.messages import from_messages, to_messages

from .helpers import rows_of

TARGET = [("s1", "P1", None, D(5)), ("s2", "P1", "D2", D(5)), ("s3", "P2", None, None), ("s4", "P3", None, D(1)),
          ("s4", "P3", None, D(1))]
SOURCE = [("s1", "D9", D(6)), ("s2", "D8", D(7)), ("s3", None, D(8)), ("s5", "D5", D(9)), ("s3", "D7", D(2))]


def target_source(spark):
    return (spark.createDataFrame(TARGET, "serial_no string, part_no string, die_no string, qty decimal(18,3)"),
            spark.createDataFrame(SOURCE, "serial_no string, die_no string, qty decimal(18,3)"))


def brute_backfill(columns, where=None, only_missing=False):
    src = {}
    for row in SOURCE:
        key = row[0]
        vals = dict(zip(("die_no", "qty"), row[1:]))
        cand = tuple(vals[c] for c in columns)
        # the greatest row of a repeated key wins; NULL sorts first
        if key not in src or [(v is not None, v) for v in cand] > [(v is not None, v) for v in src[key]]:
            src[key] = cand
    out = []
    for serial, part, die, qty in TARGET:
        row = {"serial_no": serial, "part_no": part, "die_no": die, "qty": qty}
        if serial in src and (where is None or where(row)):
            for c, v in zip(columns, src[serial]):
                row[c] = (row[c] if row[c] is not None else v) if only_missing else v
        out.append(tuple(row.values()))
    return out


def test_backfill_against_python(spark):
    t, s = target_source(spark)
    got = backfill(t, s, ["serial_no"], ["die_no", "qty"])
    assert rows_of(got.collect()) == rows_of(brute_backfill(["die_no", "qty"]))
    assert got.count() == t.count()


def test_backfill_missing_only_and_where(spark):
    t, s = target_source(spark)
    got = backfill(t, s, ["serial_no"], ["die_no"], only_missing=True)
    assert rows_of(got.collect()) == rows_of(brute_backfill(["die_no"], only_missing=True))
    got = backfill(t, s, ["serial_no"], ["qty"], where=F.col("part_no") == "P1")
    assert rows_of(got.collect()) == rows_of(brute_backfill(["qty"], where=lambda r: r["part_no"] == "P1"))


def test_messages_round_trip(spark):
    rows = [("R1", D("3.000"), 2, None), ("R2", None, 0, D("1.500")), ("R3", D("0.000"), 5, D("-2.000"))]
    schema = "receive_no string, plan_ctn decimal(18,3), rec_ctn bigint, diff_ctn decimal(18,3)"
    df = spark.createDataFrame(rows, schema)
    msgs = to_messages(df, "receive_no")
    back = from_messages(msgs, schema)
    assert back.columns == df.columns
    assert rows_of(back.collect()) == rows_of(rows)
    assert all("null" in m.message for m in msgs.collect() if m.receive_no in ("R1", "R2"))


def test_nested_messages_flatten(spark):
    # made-up receipt messages, one of them broken
    msgs = spark.createDataFrame([
        ("f1", '{"receive_no": "R1", "lines": [{"part": "X", "ctn": 2}, {"part": "Y", "ctn": 1}]}'),
        ("f2", '{"receive_no": "R2", "lines": []}'),
        ("f3", 'not json')], "source string, message string")
    schema = "receive_no string, lines array<struct<part: string, ctn: bigint>>"
    flat = from_messages(msgs, schema, explode="lines")
    assert flat.columns == ["source", "receive_no", "part", "ctn"]
    assert rows_of(flat.collect()) == rows_of([("f1", "R1", "X", 2), ("f1", "R1", "Y", 1), ("f2", "R2", None, None),
                                               ("f3", None, None, None)])


def test_array_messages_per_group(spark):
    df = spark.createDataFrame([("R1", "s2", 1), ("R1", "s1", 1), ("R2", "s3", 0)],
                               "receive_no string, serial_no string, n bigint")
    msgs = {r.receive_no: r.message for r in to_messages(df, "receive_no", ["serial_no", "n"],
                                                         as_array_by="receive_no").collect()}
    assert msgs == {"R1": '[{"serial_no":"s1","n":1},{"serial_no":"s2","n":1}]', "R2": '[{"serial_no":"s3","n":0}]'}


def test_jdbc_options():
    # made-up connection string; nothing connects here
    url = "jdbc:postgresql://db.example:5432/wh"
    opts = jdbc.jdbc_read_options(url, "receipts", "id", 1, 1000, 16)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "16"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000")
    assert "partitionColumn" not in jdbc.jdbc_read_options(url, "receipts")
    with pytest.raises(ValueError):
        jdbc.jdbc_read_options(url, "receipts", "id")
    w = jdbc.jdbc_write_options(url, "cartons", batch_size=2000)
    assert (w["batchsize"], w["truncate"]) == ("2000", "true")


def test_numbers_over_all_groups_need_no_single_task(spark):
    rows = [(None if i % 17 == 0 else f"g{i % 23:02d}", i, i % 4) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(6)
    order = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    numbered = number_rows(df, "at", order=["g", "i"], group=["g"], start=5)
    assert {row.i: row["at"] for row in numbered.collect()} == {row[1]: at for at, row in enumerate(order, 5)}
    weighted = {row.i: row["at"] for row in number_rows(df, "at", order=["g", "i"], group=["g"], weight="n").collect()}
    assert all(weighted[row[1]] == 1 + sum(other[2] for other in order[:at]) for at, row in enumerate(order))
    assert "SinglePartition" not in numbered._jdf.queryExecution().toString()
    assert number_rows(df.limit(0), "at", order=["g", "i"], group=["g"]).collect() == []
