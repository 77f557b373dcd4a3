"""Text preparation: tokenizer stages and normalising expressions."""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators of the regex tokenizer: whitespace runs and nine punctuation marks.
# Everything else (hyphens, colons, @, $, curly quotes, no-break spaces) stays
# inside tokens.
REGEX_SPLIT = r"""\s+|[.,;!?()"']"""


def regex_tokenizer(input_col: str = "text", output_col: str = "tokens", pattern: str = REGEX_SPLIT) -> RegexTokenizer:
    """Lower-case, split at every match of ``pattern``, drop empty tokens."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern, gaps=True,
                          toLowercase=True, minTokenLength=1)


def whitespace_tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split at each single whitespace character.

    Leading and inner empty tokens stay, trailing ones are dropped; an empty
    text gives one empty token.  Punctuation stays attached.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def tokenizer_stage(kind: str, input_col: str = "text", output_col: str = "tokens", pattern: str | None = None):
    if kind == "regex":
        return regex_tokenizer(input_col, output_col, pattern or REGEX_SPLIT)
    if kind == "whitespace":
        return whitespace_tokenizer(input_col, output_col)
    raise ValueError(f"unknown tokenizer {kind!r}")


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered_tokens",
                       stop_words: list[str] | None = None) -> StopWordsRemover:
    """Remove stop words case-insensitively, keeping order and repeats.

    Defaults to Spark's English list with the locale pinned, so results do
    not depend on the JVM's default locale.
    """
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False, locale="en_US")
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover


def tokenize(docs: DataFrame, kind: str = "regex", pattern: str | None = None,
             input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    return tokenizer_stage(kind, input_col, output_col, pattern).transform(docs)


def filtered_tokens(docs: DataFrame, kind: str = "regex", pattern: str | None = None,
                    keep_tokens: bool = False) -> DataFrame:
    """Add ``filtered_tokens``: tokens without the default English stop words."""
    out = stop_words_remover().transform(tokenize(docs, kind, pattern))
    return out if keep_tokens else out.drop("tokens")


def normalize_lang(col: str | Column = "lang") -> Column:
    """Language tag trimmed, lower-cased and cut before the first '-'; null is 'unknown'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.substring_index(F.lower(F.trim(c)), "-", 1), F.lit("unknown"))


def normalize_host(col: str | Column = "host") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def snippet(col: str | Column = "text", n: int = 100) -> Column:
    """First ``n`` code points followed by '...', even when nothing was cut."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.substring(c, 1, n), F.lit("..."))


def min_length(col: str | Column, n: int = 2) -> Column:
    """True for terms of at least ``n`` code points."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c) >= n
