"""Quality rules: does a text look like running text of a known language?

Two histograms describe a text: the share of each character class, and the
share of each common word among all words.  A *language reference* holds both
histograms summed over all documents of a language.  A text is kept when its
Jensen-Shannon distance to the nearest reference is small: symbol noise,
shouted text, lists of single words and foreign boilerplate lie far from every
language.  Short texts have unsteady histograms, so texts of fewer than
``MIN_WORDS`` words are not judged by distance, and the common-word distance
counts only from ``MIN_WORDS_FOR_WORDS`` words.

Plain base rules come first: fewer than 50 words, or more than half of the
words inside three-word windows that repeat within the text, reject a text.
Words are runs of characters other than ASCII white space.  A null or empty
text has no words and is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 50
MIN_WORDS_FOR_WORDS = 100
MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.28

# frequent function words, by language tag
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son mais".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si".split(),
}
WORD_SLOTS = {w: i for i, w in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words}))}
N_WORD_SLOTS = len(WORD_SLOTS) + 1  # the last slot counts all other words

SYMBOLS = "#*$%&|<>"
# character classes by UTF-8 byte; bytes that continue a character count nowhere
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other", "beyond_ascii")
_CLASS_OF = np.full(256, CLASSES.index("other"), np.uint8)
for _name, _chars in {
    "lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789",
    "space": " \t\n\v\f\r", "stop": ".,;:!?'\"()-", "symbol": SYMBOLS,
}.items():
    _CLASS_OF[np.frombuffer(_chars.encode(), np.uint8)] = CLASSES.index(_name)
_CLASS_OF[0x80:0xC0] = len(CLASSES)
_CLASS_OF[0xC0:] = CLASSES.index("beyond_ascii")

REPORT = T.StructType([
    *(T.StructField(n, T.LongType())
      for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("class_distance", T.DoubleType()),
    T.StructField("word_distance", T.DoubleType()),
])


def histograms(raw: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the character classes and of the common words of one text."""
    classes = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=len(CLASSES) + 1)[:-1]
    slots = np.zeros(N_WORD_SLOTS, np.int64)
    for word, n in Counter(words).items():
        if len(word) <= _LONGEST and (slot := _SLOT_OF_BYTES.get(word.lower())) is not None:
            slots[slot] += n
    slots[-1] = len(words) - slots.sum()
    return classes, slots


_SLOT_OF_BYTES = {w.encode(): i for w, i in WORD_SLOTS.items()}
_LONGEST = max(map(len, _SLOT_OF_BYTES))


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms."""
    if not counts.sum() or not reference.sum():
        return 1.0
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple]:
    """Both histograms of every known language, summed over all its documents.

    Tags count by their first two letters in either case; texts without a
    known tag add nothing.  Tasks send one short array per batch and language,
    so what reaches the driver does not depend on the number of documents.
    """
    width = len(CLASSES) + N_WORD_SLOTS

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {tag: np.zeros(width, np.int64) for tag in COMMON_WORDS}
        for batch in batches:
            for tag, content in zip(batch["tag"], batch["content"]):
                raw = content.encode()
                sums[tag] += np.concatenate(histograms(raw, raw.split()))
        for tag, counts in sums.items():
            yield pd.DataFrame({"tag": tag, "slot": range(width), "n": counts})

    tagged = docs.select(F.lower(F.substring(F.trim(lang), 1, 2)).alias("tag"), F.col(text).alias("content"))
    known = tagged.where(F.col("tag").isin(*COMMON_WORDS) & F.col("content").isNotNull())
    sums = known.mapInPandas(totals, "tag string, slot int, n long").groupBy("tag", "slot").agg(F.sum("n").alias("n"))
    references = {tag: np.zeros(width, np.int64) for tag in COMMON_WORDS}
    for row in sums.collect():  # languages x slots
        references[row.tag][row.slot] = row.n
    return {tag: (c[:len(CLASSES)], c[len(CLASSES):]) for tag, c in references.items() if c.sum()}


def judge(text: str | None, references: dict[str, tuple], comparable: bool = True) -> tuple:
    """The values of ``REPORT`` for one text; only base rules decide if it isn't ``comparable``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # of bytes: splits at ASCII white space only
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    repeated = 0
    if len(counts) < len(triples):
        covered = 0  # words before this position are counted
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    failed = n < MIN_WORDS or 100 * repeated > 50 * n
    classes, common = histograms(raw, words)
    by_class = min((distance(classes, r[0]) for r in references.values()), default=0.0)
    by_word = min((distance(common, r[1]) for r in references.values()), default=0.0)
    near = not comparable or by_class <= MAX_CLASS_DISTANCE and (n < MIN_WORDS_FOR_WORDS or by_word <= MAX_WORD_DISTANCE)
    return (n, len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, not failed and near, by_class, by_word)


def quality_report(text: Column | str, references: dict[str, tuple], lang: Column | str | None = None) -> Column:
    """Struct column of the base measures, the verdict ``kept`` and both distances.

    ``lang`` gives each text's language tag.  A text tagged with a language that
    has no reference is judged by the base rules alone, since it is far from
    every reference however clean it is.  Untagged texts are compared with all.
    """
    tag = F.lit(None).cast("string") if lang is None else F.lower(F.substring(F.trim(lang), 1, 2))
    comparable = F.coalesce((tag == "") | tag.isin(*references), F.lit(True))

    @F.pandas_udf(REPORT)
    def report(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, known in batches:
            yield pd.DataFrame([judge(t, references, k) for t, k in zip(texts, known)], columns=REPORT.names)

    return report(text, comparable)
