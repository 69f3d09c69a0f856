"""Quality rules and the divergence of a text from its language.

Two histograms describe how a language is written: the kinds of its characters
and its common words.  Both are summed over the whole corpus per language.  A
text is compared with each language by the Jensen-Shannon distance (0 alike, 1
nothing in common) and judged by the nearest one.  Short texts vary by chance,
so each comparison has a least length below which it says nothing.  Nor is
anything said of a text whose own language is known and has too few words in
the corpus for histograms: another language can't judge it.

Words are runs of characters other than ASCII white space.  Null texts have
none and fail the base rules, which ask for 50 words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast

KINDS = ("lower", "upper", "digit", "space", "stop", "symbol", "other")
SYMBOLS = re.compile(r"[#*$%&|<>]")
KIND_CODES = 1 << 16  # characters beyond these are "other"
COMMON_SHARE = 0.002  # of a language's words that a common word has at least


def kind_of(char: str) -> str:
    if char.isupper():
        return "upper"
    if char.isspace():
        return "space"
    if char in ".,;:!?'\"()-":
        return "stop"
    category = unicodedata.category(char)
    return {"L": "lower", "M": "lower", "N": "digit", "P": "symbol", "S": "symbol"}.get(category[0], "other")


@lru_cache(maxsize=1)
def kind_table() -> np.ndarray:
    return np.array([KINDS.index(kind_of(chr(code))) for code in range(KIND_CODES)], np.uint8)


def kind_counts(text: str) -> np.ndarray:
    """Number of characters of each kind, in the order of KINDS."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), KIND_CODES - 1)
    return np.bincount(kind_table()[codes], minlength=len(KINDS))


def common_forms(words: list[bytes]) -> Counter:
    return Counter(word.strip(b".,;:!?") for word in words)


def base_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated three-word windows."""
    words = text.encode().split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")] if "\n" in text else []
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), -1
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 2 - max(covered, at - 1)
                covered = at + 2
    return len(words), len(text) - spaces, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms of equal length, from 0 to 1."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


@dataclass
class Reference:
    lang: str
    kinds: np.ndarray
    words: dict[bytes, int]  # common word to its place in the histogram, of which the last holds all other words
    shares: np.ndarray

    def distances(self, kinds: np.ndarray, forms: Counter) -> tuple[float, float]:
        counts = np.zeros(len(self.shares))
        for word in forms.keys() & self.words.keys():
            counts[self.words[word]] = forms[word]
        counts[-1] = forms.total() - counts.sum()
        return distance(kinds, self.kinds), distance(counts, self.shares)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, words = {}, {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            kinds[lang] = kinds.get(lang, 0) + kind_counts(text)
            words.setdefault(lang, Counter()).update(common_forms(text.lower().encode().split()))
        rows = [(lang, "kind", kind.encode(), int(n)) for lang, found in kinds.items() for kind, n in zip(KINDS, found)]
        for lang, found in words.items():
            rows.append((lang, "words", b"", found.total()))
            rows += [(lang, "word", word, n) for word, n in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64()))]
            if rows else [pa.array([], t) for t in (pa.string(), pa.string(), pa.binary(), pa.int64())],
            ["lang", "part", "name", "n"])


def language_references(df: DataFrame, text: str, lang: str, least_words: int = 2000) -> list[Reference]:
    """The histograms of every language with ``least_words`` words or more, over all texts.

    At most 1 / COMMON_SHARE words per language reach the driver.
    """
    counts = (df.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(lang, text)
              .mapInArrow(_histograms, "lang string, part string, name binary, n long")
              .groupBy("lang", "part", "name").agg(F.sum("n").alias("n")))
    totals = counts.where("part = 'words'").select("lang", F.col("n").alias("total"))
    rows = (counts.join(totals.where(F.col("total") >= least_words), "lang")
            .where((F.col("part") != "word") | (F.col("n") >= COMMON_SHARE * F.col("total"))).collect())
    references = []
    for name in sorted({row.lang for row in rows}):
        own = {(row.part, bytes(row.name)): row.n for row in rows if row.lang == name}
        words = sorted(word for part, word in own if part == "word")
        shares = [own["word", word] for word in words]
        references.append(Reference(
            name, np.array([own.get(("kind", kind.encode()), 0) for kind in KINDS], float),
            {word: at for at, word in enumerate(words)}, np.array([*shares, own["words", b""] - sum(shares)], float)))
    return references


STATISTICS = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
              "nearest: string, kind_distance: double, word_distance: double>")


def text_quality(df: DataFrame, references: list[Reference], text: str | Column, lang: str | Column | None = None,
                 least_chars: int = 200, least_words: int = 50) -> Column:
    """The base statistics of a text, and its distances from the nearest language.

    The distances are null below the least lengths, and where ``lang`` names a language without a reference.
    """
    shared = broadcast(df.sparkSession, references)

    def judged(text: str, own: str | None) -> tuple:
        base = base_statistics(text)
        by_kinds, by_words = len(text) >= least_chars, base[0] >= least_words
        if not (by_kinds or by_words) or not any(own in (None, r.lang) for r in shared.value):
            return *base, None, None, None
        kinds, forms = kind_counts(text).astype(float), common_forms(text.lower().encode().split())
        found = [(*(r.distances(kinds, forms) if base[0] else (1.0, 1.0)), r.lang) for r in shared.value]
        kind, word, nearest = min(found, key=lambda x: by_kinds * x[0] + by_words * x[1])
        return *base, nearest, kind if by_kinds else None, word if by_words else None

    @F.arrow_udf(STATISTICS)
    def statistics(texts: pa.Array, langs: pa.Array) -> pa.Array:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "nearest", "kind_distance", "word_distance")
        types = [pa.int64()] * 5 + [pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*(judged(t.as_py() or "", own.as_py()) for t, own in zip(texts, langs)))) or [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return statistics(text, F.lit(None).cast("string") if lang is None else lang)


def diverges(statistics: Column, most_kind: float = 0.25, most_word: float = 0.42) -> Column:
    """Whether a text is too far from every language by the kinds of its characters or by its common words."""
    return (F.coalesce(statistics["kind_distance"] > most_kind, F.lit(False))
            | F.coalesce(statistics["word_distance"] > most_word, F.lit(False)))
