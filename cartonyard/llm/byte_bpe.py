"""Byte-level BPE encoding and decoding.

A text is cut by the vocabulary's split pattern and each piece is merged on
its own, always the pair of lowest rank first and of equal ranks the leftmost.
Pending pairs wait in a rank queue: one bucket of positions per merge rank,
and a two-level bitmap of the buckets in use, in which find-first-set gives
the next rank.  Pieces are linked lists, so a merge touches only its two
neighbours and entries that a merge made stale are skipped when they come up.
A piece of n bytes takes about n steps, however long it is.  The short pieces
of a batch share one queue, in which a step merges the same pair in all of them.

Null texts encode to no ids.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast, chunks, free_memory, read_bytes, remember

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue(dict):
    """Positions of pending pairs by merge rank.

    The ranks in use are bits in blocks of 256, and the blocks in use are bits as well.
    """

    def __init__(self):
        self.blocks: dict[int, int] = {}
        self.used = 0

    def __missing__(self, rank: int) -> list[int]:
        self[rank] = bucket = []
        block = rank >> 8
        self.blocks[block] = self.blocks.get(block, 0) | 1 << (rank & 255)
        self.used |= 1 << block
        return bucket

    def first(self) -> int:
        """The lowest rank in use."""
        block = (self.used & -self.used).bit_length() - 1
        bits = self.blocks[block]
        return block << 8 | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """The positions of a rank, which is out of use then."""
        block = rank >> 8
        self.blocks[block] ^= 1 << (rank & 255)
        if not self.blocks[block]:
            self.used ^= 1 << block
        return self.pop(rank)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece, of any length."""
    size, rank_of = len(piece), ranks.get
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    pair = [rank_of(piece[at : at + 2], -1) for at in range(size - 1)]  # rank of the pair that starts here, or -1
    pair.append(-1)
    queue = RankQueue()  # of heaps, as the leftmost of equal pairs goes first
    for at, rank in enumerate(pair):
        if rank >= 0:
            queue[rank].append(at)
    while queue:
        rank = queue.first()
        bucket = queue[rank]
        at = heappop(bucket)
        if not bucket:
            queue.take(rank)
        if pair[at] != rank:
            continue  # stale
        gone = after[at]
        end = after[at] = after[gone]
        pair[gone] = pair[at] = -1
        if end < size:
            before[end] = at
            pair[at] = rank = rank_of(piece[at : after[end]], -1)
            if rank >= 0:
                heappush(queue[rank], at)
        left = before[at]
        if left >= 0:
            pair[left] = rank = rank_of(piece[left:end], -1)
            if rank >= 0:
                heappush(queue[rank], left)
    ids, at = [], 0
    while at < size:
        end = after[at]
        ids.append(ranks[piece[at:end]])
        at = end
    return ids


class PairRanks:
    """Ranks of pairs of tokens, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        self.gap = max(ranks.values()) + 1  # an id that no pair has
        found = [(left << 32 | right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        found.append((self.gap << 32, -1))
        self.pairs, self.ranks = np.array(sorted(found)).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)


def merge_pieces(pieces: list[bytes], rank_of: PairRanks) -> list[bytes]:
    """The packed ids of many short pieces, merged side by side in one queue.

    Each step merges the leftmost pair of the lowest rank in every piece that has one.
    """
    sizes = np.array([len(piece) for piece in pieces])
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)  # a gap follows each piece
    gaps = np.cumsum(sizes + 1) - 1
    ids = rank_of.bytes[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
    ids[gaps] = rank_of.gap
    after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
    pair = np.append(rank_of(ids[:-1], ids[1:]), -1)
    queue = RankQueue()
    order = np.argsort(pair, kind="stable")[np.count_nonzero(pair < 0) :]
    starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
    for rank, bucket in zip(pair[order[starts]].tolist(), np.split(order, starts[1:])):
        queue[rank].extend(bucket.tolist())
    while queue:
        rank = queue.first()
        at = np.array(queue.take(rank))
        at = at[pair[at] == rank]  # the others are stale
        if len(at) > 1:
            at.sort()
            later = np.diff(owner[at], prepend=-1) == 0
            if later.any():
                queue[rank].extend(at[later].tolist())
                at = at[~later]
        gone = after[at]
        end, left = after[gone], before[at]
        ids[at], ids[gone], pair[gone] = rank, -1, -1
        after[at], before[end] = end, at
        changed = np.concatenate((at, left))
        pair[changed] = ranks = rank_of(ids[changed], np.concatenate((ids[end], ids[at])))
        for place, rank in zip(changed.tolist(), ranks.tolist()):
            if rank >= 0:
                queue[rank].append(place)
    ids[gaps] = -1
    kept = ids >= 0
    ends = (4 * np.cumsum(np.bincount(owner[kept], minlength=len(pieces)))).tolist()
    packed = ids[kept].astype(np.int32).tobytes()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Vocabulary(dict):
    """Packed ids by piece of text; the short pieces of a batch that are new are merged together."""

    MOST_PIECES = 500_000  # kept for reuse; beyond it the memory starts anew
    SHORT = 64  # characters; longer pieces are merged alone and not kept

    def __init__(self, rank_file: bytes, pattern: str):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(pattern).findall
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())

    @cached_property
    def pair_ranks(self) -> PairRanks:
        """Made by the first text, as decoding needs none."""
        return PairRanks(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        return np.array([whole] if whole is not None else merge_piece(raw, self.ranks), np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Merge those short pieces that aren't known."""
        new = pieces - self.keys()
        if len(self) + len(new) > self.MOST_PIECES:
            self.clear()
            new = pieces
        merged = {}
        for piece in new:
            if len(piece) <= self.SHORT:
                raw = piece.encode()
                whole = self.ranks.get(raw)
                if whole is None:
                    merged[piece] = raw
                else:
                    self[piece] = whole.to_bytes(4, sys.byteorder)
        if merged:
            self.update(zip(merged, merge_pieces(list(merged.values()), self.pair_ranks)))

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = [self.split(text) if text else [] for text in texts.to_pylist()]
        self.learn(set(chain.from_iterable(pieces)))
        parts = [b"".join(map(self.__getitem__, part)) for part in pieces]
        ends = np.cumsum([0, *(len(part) // 4 for part in parts)])
        values = np.frombuffer(b"".join(parts), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    def decode(self, ids: pa.Array) -> pa.Array:
        taken = self.tokens.take(ids.flatten())
        ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset : taken.offset + len(taken) + 1]
        sizes = np.array([0, *(len(x) if x is not None else 0 for x in ids)]) if ids.null_count else np.diff(
            ids.offsets.to_numpy(), prepend=ids.offsets[0].as_py())
        bounds = ends[np.cumsum(sizes)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), taken.buffers()[2]])


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


class ByteBpe:
    """Encoder and decoder for the rank file at ``path``, as expressions on columns.

    The driver reads the file, of a few megabytes at most, and sends it to the tasks.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        self.rank_file = broadcast(spark, read_bytes(path))
        self.pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """The ids of a text as an array of integers, computed once however often they are used.

        A task forgets the pieces that it learnt when it ends; only the vocabulary stays in the worker.
        """
        rank_file, pattern = self.rank_file, self.pattern

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            remember("byte_bpe", vocabulary.cache_clear)
            words = vocabulary(rank_file.value, pattern)
            try:
                for texts in batches:
                    done = [words.encode(part) for part in chunks(texts)]
                    yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
            finally:  # the worker may stay idle from now on
                words.clear()
                free_memory()

        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that an array of ids stands for; null gives no bytes."""
        rank_file, pattern = self.rank_file, self.pattern

        @F.arrow_udf("binary")
        def decoded(ids: pa.Array) -> pa.Array:
            remember("byte_bpe", vocabulary.cache_clear)
            return vocabulary(rank_file.value, pattern).decode(ids)

        return decoded(ids)
