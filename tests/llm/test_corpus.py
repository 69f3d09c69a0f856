"""Operators that compare texts with each other or place them, against plain versions."""

import itertools
import random
from collections import Counter

import pytest

from cartonyard.llm.near_duplicates import beside_pivots, joining_pairs, links_to_pivots, near_duplicates
from cartonyard.llm.repeats import as_text, sorted_suffixes, without_repeats
from cartonyard.llm.virtual_slots import SlotMap, edit_map

SCHEMA = "doc_id long, text string, a string, node string"  # two columns with names that the operators use themselves


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def copied_texts():
    random_ = random.Random(3)
    words = ["".join(random_.choice("etaoinshrdlu") for _ in range(random_.randrange(2, 9))) for _ in range(2000)]
    bases = [[random_.choice(words) for _ in range(n)] for n in (4, 8, 30, 60, 120, 300) * 3]
    texts = []
    for at in range(260):
        text = list(bases[4] if at % 3 == 0 else random_.choice(bases))
        for _ in range(random_.randrange(len(text) // 12 + 2)):
            text[random_.randrange(len(text))] = random_.choice(words)
        texts.append(" ".join(text))
    return [*texts, *texts[:9], "", None, " \t", "x", "X", "é" * 300, "é" * 300, "a" * 700]


def test_suffixes_are_sorted():
    random_ = random.Random(1)
    for _ in range(200):
        text = bytes(random_.choice(b"abz") for _ in range(random_.randrange(1, 60)))
        assert sorted_suffixes(text, 100).tolist() == sorted(range(len(text)), key=lambda at: text[at:])


@pytest.mark.parametrize("most_sorted", [4096, 2])
def test_repeated_strings_go(spark, copied_texts, most_sorted):
    texts = [(text or "").encode() for text in copied_texts]
    times = Counter(text[at : at + 200] for text in texts for at in range(len(text) - 199))
    got = {row.doc_id: row.repeats for row in without_repeats(
        table(spark, copied_texts), "doc_id", "text", most_sorted=most_sorted).collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        gone = bytearray(len(text))
        for start in range(len(text) - 199):
            if times[text[start : start + 200]] > 1:
                gone[start : start + 200] = b"\1" * 200
        assert bytes(got[at].kept) == bytes(byte for byte, out in zip(text, gone) if not out)
        assert (got[at].n_removed, got[at].n_spans) == (sum(gone), len([run for run in gone.split(b"\0") if run]))


@pytest.mark.parametrize("most_sorted", [4096, 2])
def test_strings_of_two_different_texts_go(spark, copied_texts, most_sorted):
    holders = Counter(part for text in {(text or "").encode() for text in copied_texts}
                      for part in {text[at : at + 200] for at in range(len(text) - 199)})
    for row in without_repeats(table(spark, copied_texts), "doc_id", "text", most_sorted=most_sorted, across=True).collect():
        text = (row.text or "").encode()
        gone = {start + at for start in range(len(text) - 199) if holders[text[start : start + 200]] > 1 for at in range(200)}
        assert bytes(row.repeats.kept) == bytes(byte for at, byte in enumerate(text) if at not in gone)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, copied_texts, size):
    sets = []
    for text in copied_texts:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(*(words[at:] for at in range(min(size, len(words)))))))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates(table(spark, copied_texts), "doc_id", "text", size=size).collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got} == {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_what_is_left_of_a_text_is_computed_once(spark, copied_texts):
    found = without_repeats(table(spark, copied_texts), "doc_id", "text")
    left = found.withColumn("left", as_text("repeats.kept")).where("repeats.n_removed = 0 OR left <> ''").select("doc_id", "left")
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("[run(cast(text"), plan.count("[text(")) == (1, 1)


def test_a_link_to_a_pivot_with_shingles_of_its_own_is_found(spark):
    sets = spark.createDataFrame([(1, list(range(100))), (2, [*range(90), *range(200, 210)])], "node long, found array<long>")
    parted = spark.createDataFrame([(7, 1, 2, 1, 1, 1), (7, 2, 2, 2, 1, 1)],
                                   "value long, node long, members long, component long, largest long, pivot long")
    compared = beside_pivots(parted, sets)
    assert [tuple(row) for row in links_to_pivots(compared, 0.8).collect()] == [(2, 1)]
    assert [tuple(row) for row in joining_pairs(parted, compared, 0.8).collect()] == [(2, 1)]


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    assert near_duplicates(empty, "doc_id", "text").collect() == []
    assert without_repeats(empty, "doc_id", "text").collect() == []


def test_shards_are_even_and_a_new_one_takes_only_what_it_needs(spark, scratch):
    records = spark.range(3000).selectExpr("id", "id % 50 + 1 AS size")
    slots = SlotMap(spark, scratch + "/map", slots=512)
    slots.rebalance(records, "id", "size", 4)
    rows = slots.assign(records, "id").collect()
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    assert len(rows) == 3000 and max(loads.values()) - min(loads.values()) <= 50
    for shard in range(4):
        places = sorted(row.place_in_shard for row in rows if row.shard == shard)
        assert places == list(range(len(places)))
    slots.rebalance(records, "id", "size", 5)
    moved = {(row.shard, new.shard) for row, new in zip(sorted(rows), sorted(slots.assign(records, "id").collect())) if row.shard != new.shard}
    assert moved and {new for _, new in moved} == {4} and len(slots.table.versions()) == 2
    assert set(edit_map({}, [0] * 16, 4).values()) == {0, 1, 2, 3}
