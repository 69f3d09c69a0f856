"""Removal of long byte strings that occur more than once.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else, in another text or in the same.  The steps are:

1. Cut each text into stretches.  A string of ``length`` bytes is keyed by the
   least hash of the shorter grams in it, so equal strings have equal keys
   wherever they are; a stretch is a run of start positions with one key.
2. Count equal stretches.  Most keys occur once, and their stretches are done,
   but for those of periodic text, which can repeat strings of their own.
   Where all stretches of a key are equal, all their strings repeat.
3. Where different stretches share a key, one copy of each goes to the task of
   that key.  It builds a suffix array by two-stage sorting: only suffixes
   smaller than their successors are sorted directly, scans over the buckets
   of first bytes induce the rest.  Neighbours in the array with a common
   prefix of ``length`` bytes or more are repeated strings.
4. The repeated positions go back to the texts.

A key shared by very many different stretches doesn't meet in one task: beyond
``most_sorted`` of them their single strings are counted by hash instead, with
the same result.

Null texts count as empty, and texts shorter than ``length`` keep every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import MIX, remember, stored


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` bytes, a power of 2 from 8."""
    hashes = np.lib.stride_tricks.sliding_window_view(data, 8)
    hashes = np.ascontiguousarray(hashes).view(np.uint64).ravel() * MIX
    hashes ^= hashes >> np.uint64(29)
    span = 8
    while span < size:
        hashes = hashes[:-span] * MIX + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        span *= 2
    hashes *= MIX
    return hashes ^ (hashes >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and key of each stretch of a text, and whether its gram of least hash comes twice.

    Only then can a string repeat within the stretch, as in periodic texts.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes, width = gram_hashes(np.frombuffer(data, np.uint8), gram), length - gram + 1
    keys = window_minimum(hashes, width)
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    starts = np.diff(first, append=len(keys))
    twice = [np.count_nonzero(hashes[a : a + n + width - 1] == key) > 1 for a, n, key in zip(first.tolist(), starts.tolist(), keys[first])]
    return first, starts, keys[first].view(np.int64), np.array(twice)


def sorted_suffixes(data: bytes, depth: int) -> np.ndarray:
    """The suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    text = np.frombuffer(data, np.uint8).astype(np.int64)
    size = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # last of each run of equal bytes
    ends = change[np.searchsorted(change, np.arange(size))]
    smaller = np.append(text, -1)[ends + 1] > text  # than its successor
    counts = np.bincount(text, minlength=256)
    begins = np.cumsum(counts) - counts
    array = np.full(size, -1, np.int64)
    direct = np.flatnonzero(smaller)
    direct = np.array(sorted(direct.tolist(), key=lambda at: data[at : at + depth]), np.int64)
    own = np.bincount(text[direct], minlength=256) if len(direct) else np.zeros(256, np.int64)
    tails = begins + counts - own  # in each bucket the induced suffixes come first, then the sorted ones
    offset = np.cumsum(own) - own
    array[np.repeat(tails - offset, own) + np.arange(len(direct))] = direct
    heads = begins.copy()

    def induce(found: np.ndarray) -> None:
        """Place the larger predecessors of suffixes whose order is known."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        values, start, number = np.unique(first, return_index=True, return_counts=True)
        array[np.repeat(heads[values] - start, number) + np.arange(len(before))] = before
        heads[values] += number

    if size and not smaller[-1]:
        array[heads[text[-1]]] = size - 1
        heads[text[-1]] += 1
    for byte in np.flatnonzero(counts):
        at = begins[byte]
        while at < heads[byte]:  # what the scan of a bucket adds to the bucket itself is scanned next
            done, at = at, heads[byte]
            induce(array[done:at])
        induce(array[tails[byte] : begins[byte] + counts[byte]])
    return array


def common_prefixes(data: bytes, array: np.ndarray, most: int) -> np.ndarray:
    """Of each suffix in the array and the one before it: whether they agree in ``most`` bytes."""
    padded = np.frombuffer(data + bytes(most + 8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    agree = np.zeros(len(array), np.bool_)
    left, right = array[:-1], array[1:]
    open_ = np.flatnonzero(np.maximum(left, right) + most <= len(data))
    for step in [*range(0, most - 7, 8), most - 8]:
        a, b = left[open_] + step, right[open_] + step
        open_ = open_[(words[a] == words[b]).all(axis=1)]
    agree[open_ + 1] = True
    return agree


def repeated_starts(texts: list[bytes], copies: list, keys: list[int], length: int) -> list[np.ndarray]:
    """For each text the start positions of strings of ``length`` bytes that occur twice or more under its key, with copies.

    Where ``copies`` has the least and greatest row of each text instead of a number, they must occur in two rows.
    """
    data = b"".join(texts)
    array = sorted_suffixes(data, length)
    begins = np.cumsum([0, *map(len, texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    whole = begins[owner + 1] - np.arange(len(data)) >= length  # strings end within their own text
    array = array[whole[array]]
    if not len(array):
        return [np.empty(0, np.int64) for _ in texts]
    group = np.cumsum(~common_prefixes(data, array, length))
    of_key = np.unique(keys, return_inverse=True)[1]
    _, group = np.unique(group * len(texts) + of_key[owner[array]], return_inverse=True)
    held = np.array(copies)[owner[array]]
    if held.ndim == 1:
        repeated = np.bincount(group, held) > 1
    else:
        low, high = held.T.copy()
        np.minimum.at(least := np.full(group.max() + 1, np.iinfo(np.int64).max), group, low)
        np.maximum.at(greatest := np.full(group.max() + 1, np.iinfo(np.int64).min), group, high)
        repeated = least < greatest
    found = np.sort(array[repeated[group]])
    return [part - begin for part, begin in zip(np.split(found, np.searchsorted(found, begins[1:-1])), begins)]


def spans(starts: np.ndarray) -> list[dict]:
    """Runs of consecutive start positions."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    first, last = starts[np.concatenate([[0], cuts + 1])], starts[np.concatenate([cuts, [len(starts) - 1]])]
    return [{"first": int(a), "last": int(b)} for a, b in zip(first, last)]


SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def cut(length: int, gram: int):
    """The stretches of a text: their first start, number of starts, key and a hash of all their bytes."""
    fields = [("first", pa.int32()), ("starts", pa.int32()), ("key", pa.int64()), ("twice", pa.bool_()),
              ("content", pa.int64())]

    @F.arrow_udf("array<struct<first: int, starts: int, key: bigint, twice: boolean, content: bigint>>")
    def stretched(texts: pa.Array) -> pa.Array:
        remember("repeats")
        ends, columns = [0], [[] for _ in fields]
        for text in texts:
            data = text.as_py() or b""
            first, starts, keys, twice = stretches(data, length, gram)
            view = memoryview(data)
            content = [xxhash.xxh3_64_intdigest(view[a : a + n + length - 1]) for a, n in zip(first.tolist(), starts.tolist())]
            for column, part in zip(columns, (first, starts, keys, twice.astype(np.bool_), np.array(content, np.uint64).view(np.int64))):
                column.append(part)
            ends.append(ends[-1] + len(first))
        arrays = [pa.array(np.concatenate(c) if c else [], t).cast(t) for c, (_, t) in zip(columns, fields)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, [n for n, _ in fields]))

    return stretched


SORTED_BYTES = 1 << 18  # of stretches that one suffix array holds, unless a single key has more


def sort_stretches(length: int):
    """Repeated start positions of stretches; those of one key must follow each other in one partition."""

    def solved(keys: list, contents: list, copies: list, texts: list) -> pa.RecordBatch:
        found = [spans(starts) for starts in repeated_starts(texts, copies, keys, length)]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(contents, pa.int64()), pa.array(found, SPANS)],
                                          ["key", "content", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember("repeats")
        held, size = ([], [], [], []), 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and row[0] != held[0][-1]:
                    yield solved(*held)
                    held, size = ([], [], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[3])
        if size:
            yield solved(*held)

    return run


def slices(length: int):
    """The bytes of a text's stretches."""

    @F.arrow_udf("array<binary>")
    def sliced(texts: pa.Array, firsts: pa.Array, starts: pa.Array) -> pa.Array:
        remember("repeats")
        return pa.array([[text[a : a + n + length - 1] for a, n in zip(first, number)] for text, first, number in
                         zip(texts.to_pylist(), firsts.to_pylist(), starts.to_pylist())], pa.list_(pa.binary()))

    return sliced


def single_strings(length: int):
    """A hash for each string of ``length`` bytes in a stretch, in order."""

    @F.arrow_udf("array<bigint>")
    def hashed(stretches: pa.Array) -> pa.Array:
        return pa.array([[xxhash.xxh3_64_intdigest(text[at : at + length]) - (1 << 63) for at in range(len(text) - length + 1)]
                         for text in stretches.to_pylist()], pa.list_(pa.int64()))

    return hashed


def repeated_stretches(texts: DataFrame, pieces: DataFrame, length: int, most_sorted: int, across: bool) -> DataFrame:
    """Of each distinct stretch with repeated strings: key, content and spans of their start positions in it.

    With ``across`` the least and greatest row that hold a string stand in for its copies: if they differ, two rows do.
    """
    if across:
        copies = F.array(F.min("row"), F.max("row"))
        total = F.array(F.min(F.col("copies")[0]), F.max(F.col("copies")[1]))
        several = lambda name: F.col(name)[0] < F.col(name)[1]
    else:
        copies, total, several = F.count("*"), F.sum("copies"), lambda name: F.col(name) > 1
    distinct = pieces.groupBy("key", "content").agg(
        copies.alias("copies"), F.min(F.struct("row", "first", "starts")).alias("at"), F.max("twice").alias("twice"))
    by_key = distinct.groupBy("key").agg(F.count("*").alias("kinds"), total.alias("total"),
                                          F.max("twice").alias("any_twice"))
    by_key = by_key.where(several("total") if across else several("total") | F.col("any_twice"))
    repeated = stored(distinct.join(by_key, "key").select("key", "content", "copies", "kinds", "at.*"), "repeated_stretches")
    everywhere = repeated.where((F.col("kinds") == 1) & several("copies")).select("key", "content", F.array(
        F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).cast("int").alias("last"))).alias("spans"))
    asked = repeated.where((F.col("kinds") > 1) | ~several("copies")).groupBy("row").agg(F.collect_list(F.struct(
        "key", "content", "copies", "kinds", "first", "starts")).alias("own"))
    bytes_of = (asked.join(texts.dropDuplicates(["row"]), "row")
                .select("own", slices(length)("data", "own.first", "own.starts").alias("bytes"))
                .select(F.explode(F.arrays_zip("own", "bytes")).alias("x")).select("x.own.*", "x.bytes"))
    bytes_of = stored(bytes_of.select("key", "content", "copies", "kinds", "bytes"), "stretch_bytes")
    compared = (bytes_of.where(F.col("kinds") <= most_sorted).select("key", "content", "copies", "bytes")
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(sort_stretches(length), "key long, content long, spans array<struct<first: int, last: int>>"))
    strings = bytes_of.where(F.col("kinds") > most_sorted).select("key", "content", "copies", F.posexplode(
        single_strings(length)("bytes")).alias("at", "string"))
    twice = strings.groupBy("key", "string").agg(total.alias("times")).where(several("times")).drop("times")
    counted = strings.join(twice, ["key", "string"]).groupBy("key", "content").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("spans"))
    return everywhere.unionByName(compared.where(F.size("spans") > 0)).unionByName(counted)


def strip(length: int):
    """A text without its repeated strings, with the number of bytes and runs that went."""
    fields = [("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]

    def stripped(text: bytes | None, found: list | None) -> tuple:
        if not found or not text:
            return text or b"", 0, 0
        edges = np.zeros(len(text) + 1, np.int32)
        for stretch in found:
            for span in stretch["spans"]:
                edges[stretch["first"] + span["first"]] += 1
                edges[stretch["first"] + span["last"] + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        remember("repeats")
        columns = list(zip(*(stripped(t.as_py(), f.as_py()) for t, f in zip(texts, found)))) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    return run.asNondeterministic()  # else Spark runs it anew, in a further Python worker, for each use of its result


def as_text(data: Column | str) -> Column:
    """UTF-8 bytes as text, without the characters of which only some bytes are left."""

    @F.arrow_udf("string")
    def text(data: pa.Array) -> pa.Array:
        remember("repeats")
        return pa.array([None if d is None else d.decode("utf-8", "ignore") for d in data.to_pylist()], pa.string())

    return text.asNondeterministic()(data)


def without_repeats(df: DataFrame, key: str, text: str, length: int = 200, within: str | None = None,
                    most_sorted: int = 4096, across: bool = False) -> DataFrame:
    """``df`` with a column ``repeats``: struct<kept: binary, n_removed: bigint, n_spans: bigint>; one of that name is replaced.

    With ``within`` only strings in rows that are equal in that column count
    as repeated.  Rows are found again by a 64-bit hash of these columns, so
    rows equal in all of them are treated alike.  With ``across`` only strings
    in two different texts count as repeated, not those that come twice in one
    text or in copies of it.
    """
    gram = 1 << (length // 3).bit_length() - 1
    if gram < 8:
        raise ValueError("length must be 24 bytes at least")
    group = F.lit(0) if within is None else F.col(within)
    row = F.xxhash64(text, group) if across else F.xxhash64(key, text, group)
    texts = df.select(row.alias("row"), group.alias("group"), F.col(text).cast("binary").alias("data"))
    if across:
        texts = texts.dropDuplicates(["row"])
    pieces = (texts.where(F.octet_length("data") >= length).select("row", "group", F.inline(cut(length, gram)("data")))
              .withColumn("key", F.xxhash64("key", "group")).drop("group"))
    pieces = stored(pieces, "stretches")
    found = repeated_stretches(texts, pieces, length, most_sorted, across)
    by_row = (pieces.join(found, ["key", "content"]).groupBy("row")
              .agg(F.collect_set(F.struct("first", "spans")).alias("__found")).withColumnRenamed("row", "__at"))
    return (df.withColumn("__row", row).join(by_row, F.col("__row") == F.col("__at"), "left")
            .withColumn("repeats", strip(length)(F.col(text).cast("binary"), "__found")).drop("__row", "__at", "__found"))
