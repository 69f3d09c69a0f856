"""Clusters of vectors around centroids, by zone maps along a space-filling curve.

The vectors are sorted along a Hilbert curve and stored in blocks of
neighbours, each with the least and greatest value of every component: a box.
A centroid is out for a whole block if another one is nearer to every point of
its box.  The vectors of the block are compared with the others only, all at
once and in whole numbers, so the result is that of comparing every vector with
every centroid.

Vectors are arrays of whole numbers, all of one length, without nulls.  Values
beyond ``LARGEST`` either way count as ``LARGEST``, so that squared distances
fit into a long.  Of equally near centroids the first one counts.  Repeated rows
count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast, stored

LARGEST = 1 << 24
EXACT = 1 << 53  # whole numbers below it are exact in a double
BLOCK_VALUES = 4096  # components in a block
CURVE_BITS = 4  # per component


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def hilbert_order(cells: np.ndarray, bits: int) -> list[bytes]:
    """Sort keys of points along a Hilbert curve; ``cells`` has a row of whole numbers below 2**bits for each."""
    axes = cells.T.copy()
    for bit in reversed(range(1, bits)):  # undo the turns of the curve from the largest cube down
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)  # Gray code
    turned = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    signs = np.stack([axis >> bit & 1 for bit in reversed(range(bits)) for axis in axes], axis=1).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(signs, axis=1)]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least and greatest value of each component in a task."""
    low = high = None
    for batch in batches:
        if len(batch):
            values = matrix(batch.column(0))
            low = values.min(0) if low is None else np.minimum(low, values.min(0))
            high = values.max(0) if high is None else np.maximum(high, values.max(0))
    if low is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["at", "low", "high"])


def curve_place(df: DataFrame, vector: str) -> Column:
    """Each vector's place on a Hilbert curve through the box of all vectors."""
    found = df.select(vector).mapInArrow(_ranges, "at long, low long, high long")
    sides = found.groupBy("at").agg(F.min("low"), F.max("high")).orderBy("at").collect()
    low, high = (np.array([row[side] for row in sides]) for side in (1, 2))

    @F.arrow_udf("binary")
    def placed(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.binary())
        return pa.array(hilbert_order((matrix(vectors) - low << CURVE_BITS) // (high - low + 1), CURVE_BITS), pa.binary())

    return placed(vector)


def zone_blocks(df: DataFrame, key: str, vector: str) -> DataFrame:
    """The vectors in stored blocks of neighbours, with their keys and the box around them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = matrix(batch[vector])
            rows = max(1, BLOCK_VALUES // values.shape[1])
            starts = np.arange(0, len(batch), rows)
            ends = pa.array(np.append(starts, len(batch)), pa.int32())
            flat = pa.array(np.append(starts, len(batch)) * values.shape[1], pa.int32())
            sides = [pa.array(list(side.reduceat(values, starts)), pa.list_(pa.int64())) for side in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, batch[key]), pa.ListArray.from_arrays(
                flat, pa.array(values.ravel())), *sides], ["keys", "vectors", "low", "high"])

    rows = df.select(key, F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("long")).alias(vector))
    # equal vectors are dealt by their keys, so that many copies of one don't meet in one task
    placed = rows.withColumn("_place", curve_place(rows, vector)).repartitionByRange("_place", F.xxhash64(key))
    kind = df.schema[key].dataType.simpleString()
    return stored(placed.sortWithinPartitions("_place").select(key, vector).mapInArrow(
        cut, f"keys array<{kind}>, vectors array<long>, low array<long>, high array<long>"), "vector_blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a point between ``low`` and ``high``."""
    squares = (centroids**2).sum(1)
    middle = ((low + high - 2 * centroids) ** 2).sum(1).argmin()
    apart = centroids - centroids[middle]
    lead = 2 * np.where(apart > 0, high * apart, low * apart).sum(1) + squares[middle] - squares
    return np.flatnonzero(lead >= 0)  # the greatest lead over the middle's own centroid in the box


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and the squared distance."""
    reach = int(np.abs(vectors).max()) + int(np.abs(centroids).max())
    if reach * reach * vectors.shape[1] < EXACT:
        x, c = vectors.astype(float), centroids.astype(float)
        distances = ((x**2).sum(1)[:, None] - 2 * (x @ c.T) + (c**2).sum(1)).astype(np.int64)
    else:
        distances = np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], axis=1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(found)), found]


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The keys, vectors, centroids and squared distances of each block."""
    for keys, vectors, low, high in zip(*batch.columns):
        values = vectors.values.to_numpy().reshape(len(keys), -1)
        near = candidates(low.values.to_numpy(), high.values.to_numpy(), centroids)
        found, distances = nearest(values, centroids[near])
        yield keys.values, values, near[found], distances


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors, or the centroid itself if it has none."""
    shared = broadcast(blocks.sparkSession, centroids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        sums, sizes = np.zeros_like(now), np.zeros(len(now), np.int64)
        for batch in batches:
            for _, values, found, _ in assigned(batch, now):
                np.add.at(sums, found, values)
                sizes += np.bincount(found, minlength=len(now))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "size", "sums"])

    parts = blocks.mapInArrow(totals, "cluster long, size long, sums array<long>")
    means = parts.select("cluster", "size", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum("part").alias("total"), F.sum("size").alias("size"))
    moved = centroids.copy()
    for row in means.collect():  # one row for each component of a centroid
        moved[row.cluster, row.at] = row.total // row.size
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, start: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """The cluster and squared distance of each vector after some rounds of moving the centroids, and the centroids.

    Returns ``key``, ``cluster`` and ``distance``; no rows if there are no vectors or no centroids to start from.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, cluster int, distance long"
    if not start:
        return df.sparkSession.createDataFrame([], schema), []
    blocks = zone_blocks(df, key, vector)
    centroids = np.clip(np.array(start, np.int64), -LARGEST, LARGEST)
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)
    shared = broadcast(df.sparkSession, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, found, distances in assigned(batch, shared.value):
                yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.int32()), pa.array(distances)], [key, "cluster", "distance"])

    return blocks.mapInArrow(assign, schema), centroids.tolist()
