"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Its sketch has 128 registers of 16
bits: the least hash of the set under one hash function each, kept as a count
of leading zeros and the 10 bits after them.  Four registers side by side are
a band, and documents that agree in a band may be alike.

1. Documents with equal sets become one node, whatever their number.
2. In each band value that nodes share they are lined up, and neighbours make
   pairs.  Their sketches give an estimate of the similarity, corrected for
   registers that agree by chance, and each node's best pairs are verified on
   the full sets.
3. Verified links give first components.  Where a band value still holds
   several, all its nodes are compared with one in their middle, the pivot,
   which joins most of them.
4. A pair that could still join two components is a node outside its band
   value's largest one with any other node there.  What both lack of the
   pivot's set, and shingles that no other node has, bound what the pair can
   share.  That rules out nearly all of these pairs exactly; the others are
   all estimated and verified.

So no value's members are paired with each other except where that can join
components, and no link between components is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text with fewer words than a shingle has one shingle of all of them.
Null texts and texts without words are linked with nothing, nor are rows with
a null key.  Rows with equal keys count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartonyard.llm.components import components
from cartonyard.llm.shared import shingle_hashes, stored

REGISTERS = 128
MANTISSA_BITS = 10
CHANCE = 2.0**-MANTISSA_BITS / 3  # that registers of different minima agree: the zeros by 1/3, then the mantissa
LACK_WORDS = 8
LINED_UP = 512  # nodes of a band value that one window sorts
FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.unique(shingle_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty, four registers to an integer."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 512):
        np.minimum(least, np.multiply.outer(hashes[start : start + 512], FACTORS).min(axis=0), out=least)
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 62).astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16).view(np.int64)


def sketch(size: int):
    """Number of shingles, digest of the whole set and registers of a text."""

    @F.arrow_udf("struct<n: bigint, digest: binary, bands: array<bigint>>")
    def sketched(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), size) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([registers(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], ["n", "digest", "bands"])

    return sketched


def full_set(size: int):
    @F.arrow_udf("array<bigint>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), size).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return found


def estimated_similarity():
    """The share of equal registers of two sketches, without those that agree by chance."""

    @F.arrow_udf("double")
    def estimated(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (side.flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for side in (left, right))
        return pa.array(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), pa.float64())

    return estimated.asNondeterministic()  # else it is computed twice, for the filter and for the result


def neighbours(mates: DataFrame) -> DataFrame:
    """Pairs of nodes that stand next to each other in a band value, in one line through all its nodes.

    A large value is lined up in parts, and the parts' first nodes once more.
    """
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / LINED_UP))
    order = F.xxhash64("node", "value")
    lined = mates.withColumn("part", part).withColumn(
        "next", F.lag("node").over(Window.partitionBy("value", "part").orderBy(order)))
    first = lined.where("next IS NULL AND members > %d" % LINED_UP).withColumn(
        "next", F.lag("node").over(Window.partitionBy("value").orderBy(order)))
    return (lined.unionByName(first).where("next IS NOT NULL")
            .select(F.greatest("node", "next").alias("a"), F.least("node", "next").alias("b")).distinct())


def likely_pairs(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs whose sketches don't rule out a similarity of ``least``: a, b, estimate."""
    of = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("bands").alias(f"bands_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-6)
    # five standard deviations of the estimate; a small set has no more independent registers than shingles
    slack = 5 * F.sqrt(F.lit(least * (1 - least)) / F.least(F.lit(REGISTERS), "n_a", "n_b"))
    return (both.select("a", "b", slack.alias("slack"), estimated_similarity()("bands_a", "bands_b").alias("estimate"))
            .where(F.col("estimate") >= least - F.col("slack")).select("a", "b", "estimate"))


def verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose full sets are alike."""
    of = lambda name: sets.select(F.col("node").alias(name), F.col("found").alias(f"set_{name}"))
    both = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(F.col("shared") >= least * (F.col("total") - F.col("shared")) - 1e-6).select("a", "b"))


def parted_values(mates: DataFrame, found: DataFrame) -> DataFrame:
    """The nodes of band values that more than one component shares, with their component and the value's largest one."""
    placed = (mates.join(found, "node", "left")
              .select(*[mates[name] for name in mates.columns], F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("value", "component").count()
    parted = (sizes.groupBy("value").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                         F.count("*").alias("parts")).where("parts > 1"))
    return placed.join(parted.drop("parts"), "value")


def with_pivots(parted: DataFrame) -> DataFrame:
    """Each band value's pivot: its node that has the most company in all its values, so one in the middle of a group."""
    company = parted.groupBy("node").agg(F.sum("members").alias("company"))
    pivots = parted.select("value", "node").join(company, "node").groupBy("value").agg(
        F.max_by("node", F.struct("company", -F.col("node"))).alias("pivot"))
    return parted.join(pivots, "value")


def against_pivot():
    """What a set shares with a pivot's set, and marks of what it lacks of it, in LACK_WORDS integers of 64 bits."""

    @F.arrow_udf("struct<shared: int, lacks: array<bigint>>")
    def compared(sets: pa.Array, pivots: pa.Array) -> pa.Array:
        shared, lacks = [], []
        for own, pivot in zip(sets, pivots):
            own, pivot = own.values.to_numpy(), pivot.values.to_numpy()
            missing = np.setdiff1d(pivot, own, assume_unique=True).view(np.uint64)
            marks = np.zeros(64 * LACK_WORDS, np.uint8)
            marks[missing % np.uint64(len(marks))] = 1
            shared.append(len(pivot) - len(missing))
            lacks.append(np.packbits(marks).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(shared, pa.int32()), pa.array(lacks, pa.list_(pa.int64()))], ["shared", "lacks"])

    return compared


def beside_pivots(parted: DataFrame, sets: DataFrame) -> DataFrame:
    """Each node of ``parted`` compared with the pivots of its values: node, pivot, n, n_pivot, shared, lacks, beyond.

    ``beyond`` is how many shingles outside the pivot's set the node can have
    in common with others.  A pivot with many nodes is compared in parts.
    """
    parts = F.ceil(F.max("members") / LINED_UP)
    asked = (parted.groupBy("node", "pivot").agg(parts.alias("parts"))
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts")).drop("parts"))
    pivots = (parted.groupBy("pivot").agg(parts.alias("parts")).join(sets.withColumnRenamed("node", "pivot"), "pivot")
              .select("pivot", F.col("found").alias("pivot_set"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    alone = holders_of_shingles(sets).where("holders = 1").groupBy("node").agg(F.count("*").alias("alone"))
    return (asked.join(sets, "node").join(pivots, ["pivot", "part"])
            .select("node", "pivot", F.size("found").alias("n"), F.size("pivot_set").alias("n_pivot"),
                    against_pivot()("found", "pivot_set").alias("p"))
            .join(alone, "node", "left")
            .select("node", "pivot", "n", "n_pivot", "p.*", F.when(F.col("node") == F.col("pivot"), 0).otherwise(
                F.col("n") - F.coalesce("alone", F.lit(0)) - F.col("p.shared")).alias("beyond")))


def links_to_pivots(compared: DataFrame, least: float) -> DataFrame:
    """The nodes that are alike to a pivot, with it."""
    alike = F.col("shared") * (1 + least) >= least * (F.col("n") + F.col("n_pivot")) - 1e-6
    return compared.where((F.col("node") != F.col("pivot")) & alike).select(F.col("node").alias("a"), F.col("pivot").alias("b"))


def joining_pairs(parted: DataFrame, compared: DataFrame, least: float) -> DataFrame:
    """Pairs in a band value that could still join two components.

    Two sets share no more of the pivot's than what neither lacks, and beyond
    it no more than either has in common with any other node.  A node that
    can't share enough even with the value's smallest set has no pair.
    """
    placed = stored(parted.join(compared, ["node", "pivot"]), "placed_nodes")
    smallest = placed.groupBy("value").agg(F.min("n").alias("smallest"))
    enough = (F.col("shared") + F.col("beyond")) * (1 + least) >= least * (F.col("n") + F.col("smallest")) - 1e-6
    hopeful = placed.join(smallest, "value").where(enough)
    outside = hopeful.where("component <> largest").select(
        "value", *[F.col(name).alias(f"{name}_x") for name in ("node", "component", "n", "lacks", "beyond")])
    lacked = sum((F.bit_count(F.col("lacks")[i].bitwiseOR(F.col("lacks_x")[i])) for i in range(LACK_WORDS)), F.lit(0))
    most = F.col("n_pivot") - lacked + F.least("beyond", "beyond_x")
    possible = most * (1 + least) >= least * (F.col("n") + F.col("n_x")) - 1e-6
    return (outside.join(hopeful, (outside["value"] == hopeful["value"]) & (F.col("component") != F.col("component_x")) & possible)
            .select(F.greatest("node_x", "node").alias("a"), F.least("node_x", "node").alias("b")).distinct())


def holders_of_shingles(sets: DataFrame) -> DataFrame:
    """How many nodes hold each shingle, and one of them."""
    return (sets.select("node", F.explode("found").alias("shingle")).groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("node").alias("node")))


def near_duplicates(df: DataFrame, key: str, text: str, size: int = 5, least: float = 0.8, best: int = 2) -> DataFrame:
    """For each row of ``df``: its key, n_shingles, and component_id, the least key that links of ``least`` reach."""
    sketches = stored(df.select(F.col(key).alias("key"), F.col(text).alias("text"))
                      .select("key", sketch(size)("text").alias("s")).select("key", "s.*"), "sketches")
    nodes = stored(sketches.where("n > 0 AND key IS NOT NULL").groupBy("digest", "n", "bands")
                   .agg(F.min("key").alias("node")), "distinct_sets")
    bands = nodes.select("node", F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("value"))
    shared_values = bands.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    mates = stored(bands.join(shared_values, "value"), "band_mates")
    texts = df.select(F.col(key).alias("node"), F.col(text).alias("text"))
    likely = likely_pairs(neighbours(mates), nodes, least)
    order = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    first = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)

    first = stored(first, "best_pairs")
    held = texts.join(mates.select("node").distinct(), "node").select("node", full_set(size)("text").alias("found"))
    held = stored(held.dropDuplicates(["node"]), "shingle_sets")
    found = components(stored(verified(first, held, least), "verified_links"))

    def joined(more: DataFrame) -> DataFrame:
        return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    parted = stored(parted_values(mates, found), "parted_values")
    if not parted.isEmpty():
        parted = stored(with_pivots(parted), "pivots")
        compared = stored(beside_pivots(parted, held.join(parted.select("node").distinct(), "node")), "compared_with_pivots")
        found = joined(links_to_pivots(compared, least))
        parted = parted_values(parted.drop("component", "largest"), found)
        more = stored(verified(likely_pairs(joining_pairs(parted, compared, least), nodes, least), held, least), "verified_links")
        if not more.isEmpty():
            found = joined(more)
    component = nodes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return sketches.join(component, "digest", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))
