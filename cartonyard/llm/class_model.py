"""A class-based bigram language model of a corpus, and its probability of texts.

Words are what white space leaves, with A to Z in lower case, and each text ends
with an end token, which also stands before the next text.  Every word belongs
to one of some classes.  The probability of a word is that of its class after
the class of the word before, times that of the word in its class; both are
smoothed, so that unseen words have one, too.

The classes are found by exchange: each word moves to the class that makes the
corpus likeliest, half of the words at a time, until hardly any move.  Words
that make up ``ITEM_SHARE`` of the corpus or more are exchanged on their own,
rarer and unseen ones together with those that end alike.  The tasks hold the
counts of words with ``LEAST_SHARE`` or more, of which there are at most
``1 / LEAST_SHARE``; those of all others are looked up in a join.

Null and empty texts consist of the end token.  Repeated texts count each time.
Without any text to learn from, no token is known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast, chunks, stored

END = b""  # no word is empty
LEAST_SHARE = 2.0**-20  # of all tokens, for a word whose count every task holds
ITEM_SHARE = 2.0**-18  # of all tokens, for a word that is exchanged on its own
ENDINGS = 512  # groups of rarer words, by their last three bytes
UNSEEN = 0.1  # added to each count
MOST_KEPT = 300_000  # different words a task counts before it passes them on
MOST_PAIRED = 4_000_000  # tokens whose pairs are counted at once
PAIR = np.dtype([("item", "i4"), ("other", "i4"), ("n", "i8")])  # ~other if it stands before the item
PACKED = 4096  # pairs in a row
GAINED = 10_000  # neighbouring classes of items that are compared with all classes at once


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    """The tokens of each text."""
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.lower().split() if text else []  # of bytes: A to Z and ASCII white space only
        words.append(END)
        yield words


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """How often each token occurs: ``word`` and ``n``."""

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for part in chunks(batch.column(0)):
                found.update(chain.from_iterable(words_of(part)))
                if len(found) >= MOST_KEPT:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    return df.select(text).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Numbers(dict):
    """Places of the frequent words; those of the endings of all others follow."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word[-3:]) % ENDINGS

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words) for words in texts), np.int64)


def neighbours(df: DataFrame, text: str, numbers: Numbers, items: np.ndarray) -> DataFrame:
    """How often each two items stand side by side, once for either of them, in packed rows of the type ``PAIR``.

    ``items`` has the item of each number.  The rows of an item lie together in one file.
    """
    shared, size = broadcast(df.sparkSession, (numbers, items)), int(items.max()) + 1
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pairs(tokens: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(tokens), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, items = shared.value
        waiting, tokens = 0, []
        for batch in batches:
            for part in chunks(batch.column(0)):
                found = items[numbers.of(list(words_of(part)))]
                tokens.append(np.append(items[numbers[END]], found[:-1]) * size + found)
                waiting += len(found)
                if waiting >= MOST_PAIRED:
                    yield pairs(tokens)
                    waiting, tokens = 0, []
        if tokens:
            yield pairs(tokens)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
            if waiting and (batch is None or len(waiting) * len(waiting[0]) >= 500_000):
                pair, n = (column.to_numpy() for column in pa.Table.from_batches(waiting).columns)
                waiting = []
                rows = np.empty(2 * len(pair), PAIR)
                rows["item"], rows["other"] = np.append(pair // size, pair % size), np.append(pair % size, ~(pair // size))
                rows["n"] = np.append(n, n)
                part = rows["item"] % parts
                order = np.argsort(part, kind="stable")
                used, starts = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(
                    [some.tobytes() for some in np.split(rows[order], starts[1:])], pa.binary())], ["part", "pairs"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.frombuffer(b"".join(some for batch in batches for some in batch["pairs"].to_pylist()), PAIR)
        rows = rows[np.argsort(rows["item"], kind="stable")]
        for start in range(0, len(rows), 100 * PACKED):
            yield pa.RecordBatch.from_arrays([pa.array([rows[at : at + PACKED].tobytes() for at in range(
                start, min(start + 100 * PACKED, len(rows)), PACKED)], pa.binary())], ["pairs"])

    found = df.select(text).mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = found.mapInArrow(dealt, "part int, pairs binary").repartition(parts, "part")
    return stored(found.mapInArrow(packed, "pairs binary"), "word_neighbours")


def whole_items(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[np.ndarray]:
    """About ``most`` pairs at a time, with all pairs of each item."""
    kept = np.empty(0, PAIR)
    for batch in chain(batches, [None]):
        if batch is not None:
            kept = np.append(kept, np.frombuffer(b"".join(batch["pairs"].to_pylist()), PAIR))
            last = np.searchsorted(kept["item"], kept["item"][-1]) if len(kept) else 0  # it may go on in the next batch
        else:
            last = len(kept)
        if last and (batch is None or len(kept) >= most):
            yield kept[:last]
            kept = kept[last:]


def entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def class_pairs(pairs: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often a word of one class is followed by one of another."""
    shared = broadcast(pairs.sparkSession, classes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size)
        for rows in whole_items(batches):
            after = rows[rows["other"] >= 0]
            cells += np.bincount(shared.value[after["item"]] * size + shared.value[after["other"]], after["n"], size * size)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used].astype(np.int64))], ["cell", "n"])

    found = np.zeros(size * size)
    for cell, n in pairs.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():  # one row for each pair of classes
        found[cell] = n
    return found.reshape(size, size)


def gains(pairs: np.ndarray, classes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the corpus gains in log-likelihood with each of some items in each class; ``pairs`` has all of theirs in order."""
    size = len(table)
    first = np.diff(pairs["item"], prepend=-1) > 0
    names, row = pairs["item"][first].astype(np.int64), np.cumsum(first) - 1
    after = pairs["other"] >= 0
    other = np.where(after, pairs["other"], ~pairs["other"])
    found = np.zeros((len(names), size))
    own = classes[names]
    for side, counts in ((after, table), (~after, table.T)):
        near = np.bincount(row[side] * size + classes[other[side]], pairs["n"][side], len(names) * size).reshape(-1, size)
        at, neighbour = np.nonzero(near)
        for start in range(0, len(at), GAINED):
            who, cell = at[start : start + GAINED], neighbour[start : start + GAINED]
            times = near[who, cell]
            others = counts[:, cell].T.copy()  # the counts without the item itself
            others[np.arange(len(who)), own[who]] -= times
            first = np.flatnonzero(np.diff(who, prepend=-1))
            np.add.at(found, who[first], np.add.reduceat(entropy(others + times[:, None]) - entropy(others), first))
        whole = np.tile(counts.sum(1), (len(names), 1))
        times = near.sum(1)
        whole[np.arange(len(names)), own] -= times
        found -= entropy(whole + times[:, None]) - entropy(whole)
    return names, found


def exchanged(pairs: DataFrame, classes: np.ndarray, table: np.ndarray, turn: int) -> DataFrame:
    """The items that move and their new classes; in each turn every other item may move, by a hash that differs by turn."""
    shared = broadcast(pairs.sparkSession, (classes, table))

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, table = shared.value
        for rows in whole_items(batches):
            names, found = gains(rows, classes, table)
            best, line = found.argmax(1), np.arange(len(names))
            moving = (found[line, best] > found[line, classes[names]] + 1e-6) & ((names * 2654435761 >> 9) + turn & 1 == 0)
            yield pa.RecordBatch.from_arrays([pa.array(names[moving], pa.int32()), pa.array(best[moving], pa.int32())], ["item", "class"])

    return pairs.mapInArrow(moved, "item int, class int")


@dataclass
class ClassModel:
    """What the tasks need to score texts; at most ``1 / LEAST_SHARE`` words and the rows of all classes."""

    numbers: Numbers
    counts: np.ndarray  # of each frequent word
    classes: np.ndarray  # of each number
    steps: np.ndarray  # log10 probability of a class after another
    inside: np.ndarray  # log10 of what the counts of a class are divided by
    tokens: int
    words: int  # different ones

    def score(self, texts: pa.Array) -> pa.Array:
        """Numbers and log10 probabilities without the counts of rare words, which are listed."""
        words = list(words_of(texts))
        found = self.numbers.of(words)
        classes = self.classes[found]
        frequent = found < len(self.counts)
        count = np.where(frequent, self.counts[np.where(frequent, found, 0)], 1 - UNSEEN)
        shares = np.log10(count + UNSEEN)
        before = np.append(self.classes[self.numbers[END]], classes[:-1])
        sizes = np.array([len(part) for part in words])
        starts = np.cumsum(sizes) - sizes
        base = np.add.reduceat(shares, starts) - sizes * np.log10(self.tokens + UNSEEN * (self.words + 1))
        score = np.add.reduceat(self.steps[before, classes] + shares - self.inside[classes], starts)
        known = np.add.reduceat((frequent & (count > 0)).astype(np.int64), starts)
        rare, ends = [], [0]
        for part, start, size in zip(words, starts.tolist(), sizes.tolist()):
            times = Counter(part[at] for at in np.flatnonzero(~frequent[start : start + size]).tolist())
            rare.extend(times.items())
            ends.append(len(rare))
        listed = pa.StructArray.from_arrays([pa.array([word for word, _ in rare], pa.binary()), pa.array([n for _, n in rare], pa.int64())],
                                            ["word", "times"])
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(known), pa.array(base), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed)],
            ["n_tokens", "n_known", "base_score", "score", "rare"])


def fit_class_model(df: DataFrame, text: str, classes: int = 64, turns: int = 8) -> tuple[ClassModel, DataFrame]:
    """A model of all texts, and the counts of all words."""
    words = stored(word_counts(df, text), "word_counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("words")).first()
    frequent = words.where((F.col("n") >= total.tokens * LEAST_SHARE) | (F.col("word") == F.lit(END)))
    rows = frequent.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").toArrow().to_pydict()
    numbers = Numbers({word: at for at, word in enumerate(rows["word"] or [END])})
    counts = np.array(rows["n"] or [0], float)

    rare = words.where((F.col("n") < total.tokens * LEAST_SHARE) & (F.col("word") != F.lit(END)))
    endings = np.zeros((2, ENDINGS))
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS
    for group, n, different in rare.groupBy(ending).agg(F.sum("n"), F.count("n")).collect():  # one row for each ending
        endings[:, group] = n, different
    size, different = np.append(counts, endings[0]), np.append(counts > 0, endings[1])

    own = max(1, int((counts >= total.tokens * ITEM_SHARE).sum()))
    group = [own + crc32(word[-3:]) % ENDINGS for word in islice(numbers, own, None)]
    items = np.array([*range(own), *group, *range(own, own + ENDINGS)])
    pairs = neighbours(df, text, numbers, items)
    found = np.arange(own + ENDINGS) % classes
    table = class_pairs(pairs, found, classes)
    for turn in range(turns):
        moves = exchanged(pairs, found, table, turn).toArrow()
        found = found.copy()
        found[moves["item"].to_numpy()] = moves["class"].to_numpy()
        table = class_pairs(pairs, found, classes)
        if len(moves) < len(found) / 1000:
            break
    found = found[items]
    follow = table.sum(1, keepdims=True)
    spread = np.maximum((table > 0).sum(1, keepdims=True), 1)  # the more classes follow one, the likelier is a new one
    alone = (table.sum(0) + 1) / (table.sum() + classes)
    inside = np.bincount(found, size, classes) + UNSEEN * (np.bincount(found, different, classes) + 1)
    return ClassModel(numbers, counts, found, np.log10((table + spread * alone) / (follow + spread)), np.log10(inside),
                      int(total.tokens), total.words), words


def text_scores(df: DataFrame, text: str, model: ClassModel, words: DataFrame) -> DataFrame:
    """Each ``row`` of ``df`` with a struct ``lm`` of its text's tokens, known tokens and log10 probabilities.

    ``base_score`` takes each token by its own frequency, ``score`` by the model's classes.
    """
    shared = broadcast(df.sparkSession, model)

    @F.arrow_udf("struct<n_tokens long, n_known long, base_score double, score double, rare array<struct<word binary, times long>>>")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(part) for part in chunks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], shared.value.score(pa.array([""])).type)

    rows = stored(df.select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("at"), scored(text).alias("lm")), "scored_texts")
    listed = rows.select("at", F.explode("lm.rare").alias("one")).select("at", "one.word", "one.times").join(words, "word", "left")
    sums = listed.groupBy("at").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("shares"),
                                    F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"))
    shares, known = F.coalesce("shares", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return rows.join(sums, "at", "left").select("row", F.struct(
        "lm.n_tokens", (F.col("lm.n_known") + known).alias("n_known"), (F.col("lm.base_score") + shares).alias("base_score"),
        (F.col("lm.score") + shares).alias("score")).alias("lm"))
