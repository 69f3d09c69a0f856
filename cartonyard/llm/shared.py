"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cartonyard.session import state_folder

CHUNK_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of ``rows``, as they can be long, unless the session has a size of its own."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on the shared storage and read back.

    This cuts the lineage: tasks that are repeated after an executor is lost
    read the written rows instead of computing the steps before them again.
    """
    small_batches(df.sparkSession)
    path = state_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array with about ``most`` bytes each, one longer text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts[start:stop]
        start = stop


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def broadcast(spark: SparkSession, value):
    """A read-only value of proven size for every task."""
    small_batches(spark)
    return spark.sparkContext.broadcast(value)


def free_memory() -> None:
    """Give the memory that this Python worker no longer uses back to the machine."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    give_back = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory and have this
    if give_back:
        give_back(0)


_remembered: dict[str, Callable[[], None]] = {}


def remember(operator: str, forget: Callable[[], None] = lambda: None) -> None:
    """Say that ``operator`` works in this Python worker now; what it keeps there ``forget`` drops.

    Spark hands a worker from one stage to the next.  What other operators
    kept is dropped here, so that a job of many stages needs no more memory
    than its largest one.
    """
    if operator not in _remembered:
        for drop in _remembered.values():
            drop()
        _remembered.clear()
        _remembered[operator] = forget
        free_memory()


class WordHashes(dict):
    """64-bit hashes by word, remembered."""

    MOST_WORDS = 100_000  # kept for reuse; beyond it the memory starts anew

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= self.MOST_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def shingle_hashes(words: list, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words."""
    remember("shingles", WORD_HASHES.clear)
    single = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = single[:count].copy()
    for at in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + single[at : at + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return mixed ^ (mixed >> np.uint64(29))
