"""Language identification by a string kernel.

Two texts are as alike as the character n-grams of one to three characters
that both contain: the blended-spectrum presence kernel, the number of shared
n-grams over the root of the product of both counts.  The kernel is
approximated by the Nystrom method on some landmark texts, and one kernel
ridge regression per language separates it from the rest.  The kernel is a
scalar product of presence vectors, so landmarks and regression weights fold
into one matrix, and a batch of texts is scored by sums over its rows.

Letter case, digits and runs of other characters don't matter.  Texts that are
null or without any letter get the label ``und`` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonyard.llm.shared import broadcast

BUCKETS = 1 << 16  # n-grams are numbered by hash
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def ngram_presence(text: str | None, flags: np.ndarray) -> np.ndarray:
    """The buckets of the text's n-grams, each once; ``flags`` is scratch space of BUCKETS zeros."""
    words = NOT_LETTERS.sub(" ", text or "").lower()
    if not LETTER.search(words):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    grams = codes * np.uint32(0x9E3779B1)
    flags[grams >> 16] = 1
    for gap in (1, 2):
        grams = (grams[:-1] ^ (grams[:-1] >> 15)) * np.uint32(0x85EBCA6B) + codes[gap:] * np.uint32(0xC2B2AE35)
        flags[grams >> 16] = 1
    found = np.flatnonzero(flags)
    flags[found] = 0
    return found


@F.arrow_udf(T.BinaryType())
def presence(texts: pa.Array) -> pa.Array:
    """The buckets of a text's n-grams in four bytes each."""
    flags = np.zeros(BUCKETS, np.bool_)
    return pa.array([ngram_presence(t.as_py(), flags).astype(np.int32).tobytes() for t in texts], pa.binary())


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # a row for each bucket, a column for each label
    bias: np.ndarray

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """A row for each text and a column for each label, from 0 to 1."""
        sizes = np.array([len(x) for x in found])
        sums = np.zeros((len(found), len(self.labels)))
        full = np.flatnonzero(sizes)
        if len(full):
            starts = np.cumsum(sizes[full]) - sizes[full]
            sums[full] = np.add.reduceat(self.weights[np.concatenate([found[i] for i in full])], starts)
        margins = sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias
        odds = np.exp(6 * (margins - margins.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_kernel_ridge(found: list[np.ndarray], labels: list[str], landmarks: int = 256,
                     ridge: float = 1e-3) -> LanguageModel:
    """Nystrom features on evenly spread landmarks, then a ridge regression for each label against the rest."""
    names = sorted(set(labels))
    order = sorted(range(len(labels)), key=lambda i: labels[i])  # so landmarks follow the share of each label
    chosen = [order[i] for i in np.unique(np.linspace(0, len(order) - 1, min(landmarks, len(order))).astype(int))]
    bases = np.zeros((BUCKETS, len(chosen)), np.float32)
    for k, i in enumerate(chosen):
        bases[found[i], k] = 1 / np.sqrt(len(found[i]))
    kernel = np.array([bases[x].sum(axis=0) / np.sqrt(len(x)) for x in found], np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    targets = np.array([[1.0 if label == name else -1.0 for name in names] for label in labels])
    shares = np.array([labels.count(label) for label in labels])
    weight = (1 / shares)[:, None] * len(labels) / len(names)
    bias = np.zeros(len(names)) if len(names) == 1 else np.full(len(names), (2 - len(names)) / len(names))
    inner = features.T @ (weight * features) + ridge * len(labels) * np.eye(features.shape[1])
    solved = whiten @ np.linalg.solve(inner, features.T @ (weight * (targets - bias)))
    return LanguageModel(names, (bases @ solved).astype(np.float32), bias)


def fit_languages(labelled: DataFrame, text: str, lang: str, key: str, most_per_label: int = 600,
                  most_rows: int = 120_000) -> LanguageModel | None:
    """A model learnt from a sample of ``labelled``.

    Of each label at most about ``most_per_label`` rows are taken, by the hash
    of ``key``, and fewer if ``most_rows`` don't suffice for all labels; a sampled
    text reaches the driver as its n-gram set, which is bounded however long it is.
    Without labelled texts there is no model.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = known.groupBy(lang).count().collect()
    if not counts:
        return None
    most_per_label = max(1, min(most_per_label, most_rows // len(counts)))
    share = F.create_map(*[F.lit(x) for row in counts for x in (row[0], min(1.0, most_per_label / row[1]))])
    place = F.pmod(F.xxhash64(key, F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (known.where(place < F.coalesce(F.try_element_at(share, F.col(lang)), F.lit(0.0)))
              .select(F.xxhash64(key).alias("at"), F.col(lang).alias("label"), presence(F.col(text)).alias("found"))
              .collect())
    rows = sorted((r for r in sample if r.found), key=lambda r: r.at)
    if not rows:
        return None
    return fit_kernel_ridge([np.frombuffer(r.found, np.int32) for r in rows], [r.label for r in rows])


def language(df: DataFrame, model: LanguageModel | None, text: str | Column) -> Column:
    """The likeliest label of a text and its score, as struct<lang: string, score: double>."""
    shared = broadcast(df.sparkSession, model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        model, flags = shared.value, np.zeros(BUCKETS, np.bool_)
        langs, scores = [], []
        for start in range(0, len(texts), 256):
            found = [ngram_presence(t.as_py(), flags) for t in texts[start : start + 256]]
            table = model.scores(found) if model else np.zeros((len(found), 1))
            best = table.argmax(axis=1)
            known = [bool(model and len(x)) for x in found]
            langs += [model.labels[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += [float(row[b]) if k else 0.0 for row, b, k in zip(table, best, known)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predicted(text)
