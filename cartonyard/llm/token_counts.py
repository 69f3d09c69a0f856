"""Token counts of texts for a sentencepiece vocabulary.

No token of such a vocabulary spans the gap between a word and the spaces
after it, so a text's count is the sum over its words, each with the spaces
before it.  Which vocabulary strings encode alone as a single token is proved
once, by encoding all of them.  Words among these count one without any
merging; only the rest is merged.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartonyard.llm.shared import broadcast, read_bytes, remember

SPACE = "▁"  # stands for a space in the vocabulary


class WordCounts(dict):
    """Number of tokens by word, the word without the first space before it."""

    MOST_WORDS = 200_000  # kept for reuse; beyond it only the proved words stay

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        for i, piece in enumerate(pieces):
            if SPACE in piece.lstrip(SPACE) or not (
                    self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                    or self.library.is_unused(i) or piece == self.library.decode([i]).replace(" ", SPACE)
                    or piece.startswith(SPACE)):
                raise ValueError(f"texts can't be cut into words for this vocabulary: {piece!r}")
        words = [piece[1:].replace(SPACE, " ") for piece in pieces if piece.startswith(SPACE)]
        self.whole = {w: 1 for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1 and w}
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        # the library puts a space before each text, which stands for the one left out; a lone space is a token itself
        n = len(self.library.encode(word)) if word else len(self.library.encode(" ")) and 1
        if len(word) <= 64:
            if len(self) >= self.MOST_WORDS:
                self.clear()
                self.update(self.whole)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Number of tokens of each text by the sentencepiece model at ``model_path``, a long."""
    model = broadcast(spark, read_bytes(model_path))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        remember("token_counts", word_counts.cache_clear)
        counts = word_counts(model.value)
        return pa.array([counts.count(text.as_py()) for text in texts], pa.int64())

    return counted(text)
