"""Token counts of a unigram tokenizer without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces whose scores sum
highest.  Only the number of pieces is wanted here, so the dynamic programme
carries one best score and one piece count per position and keeps no path.
An Aho-Corasick automaton over the vocabulary lists every piece that ends at a
position, longest first; a later candidate must score strictly more, which is
the tokenizer's own rule: of equal paths the one whose last piece starts first
wins.  A character that is in no piece costs one token per UTF-8 byte.

Pieces never reach over the start of a word, so each word is counted on its
own and frequent words are counted once per worker (a bounded cache).

A null or empty text has no tokens.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # how the vocabulary writes a blank
UNKNOWN_PENALTY = 10.0  # below the lowest score, as unigram tokenizers score an unknown character
CACHED_WORDS = 1 << 18
LONGEST_CACHED = 48
WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

COUNTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())])


def read_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file with byte fallback.

    Only the driver reads the file.  A file of merge type holds minus the rank
    of each piece; Zipf's law turns a rank into the log probability
    ``-ln(1 + rank)``.  Scores are rounded to 1/256, so that sums are exact and
    equal paths tie exactly.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    if not any(map(model.is_byte, ids)):
        raise ValueError("the vocabulary needs a piece for every byte")
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    ranked = all(s == int(s) for s in scores.values())
    scores = {p: -math.log(1 - s) if ranked else s for p, s in scores.items()}
    return {p: round(s * 256) / 256 for p, s in scores.items()}


class PieceCounter:
    """Counts the pieces of single texts; built once per worker from the vocabulary."""

    def __init__(self, vocabulary: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in vocabulary):
            raise ValueError("a piece reaches over a word start or a line end")
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.cached = functools.lru_cache(CACHED_WORDS)(self.count_word)

    def count_word(self, word: str) -> tuple[int, float]:
        """Pieces and score of the best path over one word."""
        size = len(word)
        scores, counts = [None] * (size + 1), [0] * (size + 1)
        scores[0], reached = 0.0, 0
        for last, (length, score) in self.pieces.iter(word):
            end = last + 1
            while reached < last:  # characters in no piece before this match
                reached = self._step(word, scores, counts, reached)
            total = scores[end - length] + score
            if scores[end] is None or total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
            if length == 1:
                reached = end
        while reached < size:
            reached = self._step(word, scores, counts, reached)
        return counts[size], scores[size]

    def _step(self, word: str, scores: list, counts: list, at: int) -> int:
        """Let the character at ``at``, which is no piece itself, be unknown if that is best."""
        total = scores[at] + self.unknown
        if scores[at + 1] is None or total > scores[at + 1]:
            scores[at + 1], counts[at + 1] = total, counts[at] + len(word[at].encode("utf-8", "replace"))
        return at + 1

    def count(self, text: str | None) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        found = [self.cached(w) if len(w) <= LONGEST_CACHED else self.count_word(w) for w in words]
        return sum(n for n, _ in found), math.fsum(s for _, s in found)


def token_counts(text: Column | str, vocabulary: dict[str, float]) -> Column:
    """Struct column ``(n_tokens, score)`` of each text under a unigram vocabulary.

    The vocabulary goes to the workers with the function; its size is that of
    a tokenizer file, whatever the number of texts.
    """

    @F.pandas_udf(COUNTS)
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(vocabulary)
        for batch in texts:
            yield pd.DataFrame(map(counter.count, batch), columns=COUNTS.names)

    return counts(text)
