"""Alignment of two tokenizers over the same texts.

A text is encoded by a byte-level BPE vocabulary (A) and by a sentencepiece
vocabulary (B).  Byte offsets at which tokens of both end cut the text into
groups, and the two tokens that end a group together are linked.  How often
each pair of ids is linked in a whole corpus tells which ids stand for each
other.

Most groups are one A token and one B token of the same bytes.  A map from each
A id to the B id of the same bytes finds them, and they are counted by A id in
vectors as long as the vocabulary.  Only the other groups are counted as pairs.

Texts that are null or empty, and those that one of the vocabularies doesn't
give back byte for byte, have no tokens.  Repeated rows count each time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartonyard.llm.byte_bpe import SPLIT_PATTERN
from cartonyard.llm.shared import broadcast, chunks, read_bytes, remember

SPACE = "▁"  # stands for a space in a sentencepiece vocabulary
ALIGNED = "struct<n_a long, n_b long, groups string, exact array<int>, irregular array<long>>"


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, the others as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {chr(256 + at): value for at, value in enumerate(others)}


def strings(tokens: list[bytes]) -> pa.Array:
    return pa.array(tokens, pa.large_binary())


def joined(tokens: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The strings of ``ids`` in a row, and the places where they start and end."""
    taken = tokens.take(pa.array(ids))
    return memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


class TokenPair:
    """Both vocabularies and the map between their ids of the same bytes."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        model, value = json.loads(byte_vocabulary)["model"], byte_level_values()
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in model["vocab"].items()}
        if any(model["vocab"][a] > model["vocab"][b] for a, b in zip(merged, merged[1:])):
            raise ValueError("the ids of the byte-level vocabulary are not in the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = sorted(ranks, key=ranks.get)
        b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        whole = {token: i for i, token in enumerate(b_bytes) if not self.b.is_byte(i)}
        self.same = np.array([whole.get(token, -1) for token in a_bytes])
        self.a_bytes, self.b_bytes = strings(a_bytes), strings(b_bytes)
        # ids as text: those of A, followed by the sign before the next id or before B's ids, then those of B
        self.b_text = 2 * len(a_bytes)
        self.text = strings([b"%d%c" % (i, sign) for size, signs in ((len(a_bytes), b",|"), (len(b_bytes), b",;"))
                             for i in range(size) for sign in signs])

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts by A and by B, and their numbers in each text."""
        a = [self.a.encode_to_numpy(" " + text, disallowed_special=()) if text else [] for text in texts]
        b = [np.array(self.b.encode(text), np.int64) for text in texts]
        sizes = [np.array([len(ids) for ids in side]) for side in (a, b)]
        a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        found = []
        for tokens, ids, size in ((self.a_bytes, a, sizes[0]), (self.b_bytes, b, sizes[1])):
            data, places = joined(tokens, ids)
            ends = places[np.cumsum(size)].tolist()
            found.append([bytes(data[start:end]) for start, end in zip([0, *ends], ends)])
        same = np.array([not text or left == right == (" " + text).encode() for text, left, right in zip(texts, *found)])
        a, b = a[np.repeat(same, sizes[0])], b[np.repeat(same, sizes[1])]
        return a, b, sizes[0] * same, sizes[1] * same

    def align(self, texts: pa.Array) -> pa.Array:
        a, b, n_a, n_b = self.tokens([text or "" for text in texts.to_pylist()])
        a_ends, b_ends = joined(self.a_bytes, a)[1][1:], joined(self.b_bytes, b)[1][1:]
        last_a, last_b = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        left, right = a[at_a], b[at_b]
        exact = (np.diff(at_a, prepend=-1) == 1) & (np.diff(at_b, prepend=-1) == 1) & (self.same[left] == right)

        # groups in text order: A's tokens come after B's of the groups before, B's after A's of their own group
        b_before, a_before = np.append(0, at_b + 1), np.append(at_a + 1, len(a))
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + b_before[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        signs[np.arange(len(b)) + a_before[np.cumsum(last_b) - last_b]] = self.b_text + 2 * b + last_b
        data, places = joined(self.text, signs)
        ends = places[np.cumsum(n_a + n_b)].tolist()
        groups = [str(data[start : max(start, end - 1)], "ascii") for start, end in zip([0, *ends], ends)]

        until = np.searchsorted(at_a, np.cumsum(n_a))  # groups up to the end of each text
        exact_until = np.append(0, np.cumsum(exact))[until]
        return pa.StructArray.from_arrays(
            [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
             lists(left[exact].astype(np.int32), exact_until), lists((left << 32 | right)[~exact], until - exact_until)],
            ["n_a", "n_b", "groups", "exact", "irregular"])

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often the aligned texts of a task link each pair of ids."""
        exact, irregular = np.zeros(len(self.same), np.int64), Counter()
        for batch in batches:
            exact += np.bincount(batch["exact"].flatten(), minlength=len(exact))
            pairs, times = np.unique(batch["irregular"].flatten(), return_counts=True)
            irregular.update(dict(zip(pairs.tolist(), times.tolist())))
        used = np.flatnonzero(exact)
        yield pa.RecordBatch.from_arrays([pa.array(used << 32 | self.same[used]), pa.array(exact[used])], ["pair", "links"])
        yield pa.RecordBatch.from_arrays([pa.array(irregular.keys(), pa.int64()), pa.array(irregular.values(), pa.int64())],
                                         ["pair", "links"])


@lru_cache(maxsize=1)
def token_pair(byte_vocabulary: bytes, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_vocabulary, piece_model)


class Alignment:
    """Aligner for the byte-level vocabulary and the sentencepiece model at two paths.

    The driver reads the files, of a few megabytes at most, and sends them to the tasks.
    """

    def __init__(self, spark: SparkSession, byte_vocabulary: str, piece_model: str):
        self.files = broadcast(spark, (read_bytes(byte_vocabulary), read_bytes(piece_model)))

    def align(self, text: Column | str) -> Column:
        """Each text's numbers of tokens, its groups and its links.

        ``groups`` is text like ``12,7|300;5|9,41``: A's ids, then B's.  The links are A's ids alone where a group is
        one token each of the same bytes (``exact``), else both ids in one number, A's in the upper half (``irregular``).
        """
        files = self.files

        @F.arrow_udf(ALIGNED)
        def aligned(texts: pa.Array) -> pa.Array:
            remember("alignment", token_pair.cache_clear)
            pair = token_pair(*files.value)
            done = [pair.align(part) for part in chunks(texts, 1 << 20)]
            return pa.concat_arrays(done) if done else pair.align(texts)

        return aligned(text)

    def links(self, aligned: DataFrame) -> DataFrame:
        """How often each pair of ids is linked in all rows of ``exact`` and ``irregular`` links, and the most of its B id.

        Of two linked tokens one ends with the bytes of the other, so there are no more pairs than bytes in both vocabularies.
        """
        files = self.files
        counts = aligned.select("exact", "irregular").mapInArrow(
            lambda batches: token_pair(*files.value).count(batches), "pair long, links long")
        same_b = Window.partitionBy("b_id")
        return counts.groupBy("pair").agg(F.sum("links").alias("links")).select(
            F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"),
            "links").withColumn("most", F.max("links").over(same_b))

    def support(self, links: DataFrame, exact: Column | str, irregular: Column | str) -> Column:
        """How many links of a text are the most frequent of their B id, and the sum of the counts of all its links."""
        rows = links.toArrow()
        a, b, n, most = (rows[name].to_numpy().astype(np.int64) for name in ("a_id", "b_id", "links", "most"))
        order = np.lexsort((b, a))
        table = broadcast(links.sparkSession, ((a << 32 | b)[order], n[order], (n == most)[order]))
        files = self.files

        @F.arrow_udf("struct<n_best long, count_sum long>")
        def supported(exact: pa.Array, irregular: pa.Array) -> pa.Array:
            pairs, links, best = table.value
            same = token_pair(*files.value).same
            sums = np.zeros((2, len(exact)), np.int64)
            for side in (exact, irregular):
                found = side.flatten().to_numpy().astype(np.int64)
                at = np.searchsorted(pairs, found << 32 | same[found] if side is exact else found)
                ends = side.offsets.to_numpy() - side.offsets[0].as_py()
                for row, values in zip(sums, (best, links)):
                    row += np.diff(np.append(0, np.cumsum(values[at]))[ends])
            return pa.StructArray.from_arrays([pa.array(row) for row in sums], ["n_best", "count_sum"])

        return supported(exact, irregular)
