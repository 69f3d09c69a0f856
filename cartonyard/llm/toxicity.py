"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams, each with a learnt vector, so a
misspelling shares most vectors with the word it hides.  A text is the average
of its words, read by a linear softmax.  Vectors and softmax are trained
jointly.  As everything after the vectors is linear, a trained model gives each
word one number, and a text's score follows from their average.

A text without words gets the score that an average of nothing has.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonyard.llm.shared import broadcast, remember

BUCKETS = 1 << 16  # n-grams are numbered by hash
PIECE = 1000  # characters of a run that are hashed at once
WORDS = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def subwords(word: str) -> list[int] | np.ndarray:
    """The buckets of a word's n-grams of three to five characters, word ends included, and of the word itself.

    Long runs, as in texts without spaces, are hashed piece by piece into an array, which takes less memory.
    """
    marked = f"<{word}>"
    if len(marked) <= PIECE:
        grams = [marked[at : at + n] for n in (3, 4, 5) for at in range(len(marked) - n + 1)]
        return [crc32(gram.encode("utf-8", "replace")) % BUCKETS for gram in (*grams, marked)]
    found = [np.array([crc32(marked.encode("utf-8", "replace")) % BUCKETS], np.int32)]
    for start in range(0, len(marked), PIECE):
        piece = marked[start : start + PIECE + 4]  # n-grams that start in a piece end within four characters of it
        grams = [piece[at : at + n] for n in (3, 4, 5) for at in range(min(PIECE, len(piece) - n + 1))]
        found.append(np.array([crc32(gram.encode("utf-8", "replace")) % BUCKETS for gram in grams], np.int32))
    return np.concatenate(found)


def subword_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, which sum to 1."""
    words = Counter(WORDS.findall((text or "").lower()))
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    lists = [subwords(word) for word in words]
    shares = np.repeat([n / len(x) for n, x in zip(words.values(), lists)], [len(x) for x in lists])
    weights = np.bincount(np.concatenate(lists), shares / words.total(), BUCKETS)
    found = np.flatnonzero(weights)
    return found, weights[found].astype(np.float32)


@F.arrow_udf(T.BinaryType())
def bags(texts: pa.Array) -> pa.Array:
    """Buckets and weights one after the other, in four bytes each."""
    found = (subword_bag(t.as_py()) for t in texts)
    return pa.array([ids.astype(np.int32).tobytes() + weights.tobytes() for ids, weights in found], pa.binary())


@dataclass
class ToxicityModel:
    logits: np.ndarray  # by bucket: how much it speaks for toxicity
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    MOST_WORDS = 100_000  # kept for reuse, if of up to 100 characters; beyond it the memory starts anew

    def word(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            found = subwords(word)
            value = float(self.logits[found].sum()) / len(found)
            if len(self.known) >= self.MOST_WORDS:
                self.known.clear()
            if len(word) <= 100:
                self.known[word] = value
        return value

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        words = WORDS.findall((text or "").lower())
        logit = self.bias + (sum(map(self.word, words)) / len(words) if words else 0.0)
        return 1 / (1 + np.exp(-min(50.0, max(-50.0, logit))))


def train(found: list[np.ndarray], weights: list[np.ndarray], toxic: np.ndarray, size: int = 4, epochs: int = 12,
          rate: float = 0.05, decay: float = 3e-4, seed: int = 7) -> ToxicityModel:
    """Vectors of ``size`` numbers and the softmax over them, by Adam steps on batches of texts."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = random.normal(0, 0.5, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    values = [vectors, softmax, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    scale, step = 100.0, 0  # averages are small; this keeps the vectors so as well
    for _ in range(max(epochs, 50_000 // max(1, len(toxic)))):  # small samples take as many steps as others
        order = random.permutation(len(toxic))
        for start in range(0, len(order), 128):
            batch, step = order[start : start + 128], step + 1
            sizes = np.array([len(found[i]) for i in batch])
            ids = np.concatenate([found[i] for i in batch])
            shares = scale * np.concatenate([weights[i] for i in batch])
            rows = np.repeat(np.arange(len(batch)), sizes)
            taken = vectors[ids] * shares[:, None]
            means = np.stack([np.bincount(rows, taken[:, k], len(batch)) for k in range(size)], axis=1)
            odds = means @ softmax + bias
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), toxic[batch]] -= 1
            error /= len(batch)
            back = (error @ softmax.T)[rows] * shares[:, None]
            slopes = [np.stack([np.bincount(ids, back[:, k], BUCKETS) for k in range(size)], axis=1) + decay * vectors,
                      means.T @ error, error.sum(axis=0)]
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel((scale * (vectors @ (softmax[:, 1] - softmax[:, 0]))).astype(np.float64), float(bias[1] - bias[0]))


def fit_toxicity(labelled: DataFrame, text: str, toxic: str, key: str, most_toxic: int = 1400,
                 most_clean: int = 2600) -> ToxicityModel:
    """A model learnt from rows whose ``toxic`` is 0 or 1.

    At most about ``most_toxic`` and ``most_clean`` rows of the classes are
    taken, by the hash of ``key``, and the score is corrected for their odds.
    They reach the driver as bags of subwords, which are bounded however long
    the texts are.  Rows with a null label aren't used, and
    without both classes every score is 0.
    """
    known = labelled.where(F.col(toxic).isin(0, 1))
    counts = {row[0]: row[1] for row in known.groupBy(toxic).count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    place = F.pmod(F.xxhash64(key, F.lit("toxicity")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    toxic_share, clean_share = most_toxic / counts[1], most_clean / counts[0]
    share = F.when(F.col(toxic) == 1, toxic_share).otherwise(clean_share)
    rows = (known.where(place < max(toxic_share, clean_share)).where(place < share).select(F.xxhash64(key).alias("at"), F.col(toxic).alias("toxic"), bags(text).alias("bag"))
            .collect())
    rows.sort(key=lambda row: row["at"])
    toxic = np.array([row.toxic for row in rows], np.int64)
    drawn = np.bincount(toxic, minlength=2)
    if not drawn.all():
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    halves = [(len(row.bag) // 8, row.bag) for row in rows]
    model = train([np.frombuffer(bag, np.int32, n) for n, bag in halves],
                  [np.frombuffer(bag, np.float32, n, 4 * n) for n, bag in halves], toxic)
    model.bias += float(np.log(counts[1] / counts[0]) - np.log(drawn[1] / drawn[0]))
    return model


def toxicity(df: DataFrame, model: ToxicityModel, text: str | Column) -> Column:
    """The probability that a text is toxic, from 0 to 1."""
    shared = broadcast(df.sparkSession, model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        remember("toxicity", shared.value.known.clear)
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return scored(text)
