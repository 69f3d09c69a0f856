"""Benchmark decontamination: short test items inside long documents.

An item and a document that holds it share few of the document's shingles, so
their similarity is near 0 and plain MinHash misses them.  Items are therefore
partitioned by size: for items of up to 2^c shingles a document is read as
overlapping windows of 2^(c+1) shingles, and any stretch as long as the item
lies in one of them whole.  Item and window then have much in common, and one
equal minimum of their MinHash signatures is enough to make a candidate.  Each
candidate is verified: at least a given share of the item's word shingles must
occur in the whole document.

Words are runs of letters and digits, whatever their case.  Items with fewer
words than a shingle match nothing, nor do null and empty texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast, shingle_hashes

WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+")
BINS = 64  # minima of a signature
NONE = np.uint64(2**64 - 1)


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[at:] for at in range(size))))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The signatures of the windows of two blocks of ``width`` shingles, one after the other."""
    blocks = -(-len(hashes) // width)
    minima = np.full((blocks + 1) * BINS, NONE)
    at = (np.arange(len(hashes)) // width) * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(minima, at, hashes)
    return np.minimum(minima[:-BINS], minima[BINS:])


@dataclass
class ItemIndex:
    """The items of a block by size class and signature."""

    ids: list
    texts: list[set]
    classes: dict[int, dict[int, list[int]]]  # size class to minimum to items
    size: int

    @classmethod
    def build(cls, items: list[tuple], size: int) -> ItemIndex:
        ids, texts, classes = [], [], defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = WORDS.findall((text or "").lower())
            if len(words) < size:
                continue
            found = shingles(words, size)
            hashes = np.unique(shingle_hashes(words, size))
            minima = np.full(BINS, NONE)
            np.minimum.at(minima, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
            # the item's own length counts, as its repeated shingles take room in a window as well
            for value in minima[minima < NONE].tolist():
                classes[(len(words) - size).bit_length()][value].append(len(ids))
            ids.append(item)
            texts.append(found)
        return cls(ids, texts, {c: dict(found) for c, found in classes.items()}, size)

    def flags(self) -> dict[int, np.ndarray]:
        """By size class, which leading 20 bits the items' minima have; others need no closer look."""
        out = {}
        for c, found in self.classes.items():
            out[c] = np.zeros(1 << 20, np.bool_)
            out[c][np.array(list(found), np.uint64) >> np.uint64(44)] = True
        return out

    def matches(self, text: str | None, flags: dict[int, np.ndarray], least: float) -> list[dict]:
        words = WORDS.findall((text or "").lower())
        if len(words) < self.size:
            return []
        hashes, candidates = shingle_hashes(words, self.size), set()
        for c, found in self.classes.items():
            minima = window_minima(hashes, 1 << c)
            for value in minima[flags[c][minima >> np.uint64(44)]].tolist():
                candidates.update(found.get(value, ()))
        if not candidates:
            return []
        own = shingles(words, self.size)
        shares = [(i, len(self.texts[i] & own) / len(self.texts[i])) for i in sorted(candidates)]
        return [{"item": self.ids[i], "containment": share} for i, share in shares if share >= least]


def item_searches(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, least: float, size: int,
                  block_bytes: int) -> Iterator[Column]:
    """For each block of about ``block_bytes`` of items, an expression for the items that a document holds.

    A block is small enough to be sent to every task, however many there are.
    """
    count = (items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // block_bytes + 1
    for at in range(count):
        rows = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(count)) == at)
        rows = rows.select(F.col(item_id).cast("string"), item_text).collect()
        yield search(broadcast(docs.sparkSession, ItemIndex.build([tuple(row) for row in rows], size)), least)(text)


def search(shared: Broadcast, least: float):
    @F.arrow_udf("array<struct<item: string, containment: double>>")
    def searched(texts: pa.Array) -> pa.Array:
        index = shared.value
        flags = index.flags()
        return pa.array([index.matches(t.as_py(), flags, least) for t in texts],
                        pa.list_(pa.struct([("item", pa.string()), ("containment", pa.float64())])))

    return searched


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", least: float = 0.8, size: int = 5, block_bytes: int = 16 << 20) -> DataFrame:
    """Each pair of a document and an item of which it holds at least ``least``: doc_id, item_id, containment."""
    found = [docs.select(F.col(doc_id).alias("doc_id"), F.inline(searched))
             for searched in item_searches(docs, items, text, item_id, item_text, least, size, block_bytes)]
    return reduce(DataFrame.unionAll, found).select(
        "doc_id", F.col("item").cast(items.schema[item_id].dataType).alias("item_id"), "containment")


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  least: float = 0.8, size: int = 5, block_bytes: int = 16 << 20) -> DataFrame:
    """The documents that hold no benchmark item."""
    for searched in item_searches(docs, items, text, item_id, item_text, least, size, block_bytes):
        docs = docs.where(F.size(searched) == 0)
    return docs
