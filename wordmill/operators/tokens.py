"""Token-level operators: term relations, per-document counts, custom stop lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import min_length, normalize_lang


def explode_terms(df: DataFrame, tokens: str = "filtered_tokens", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per token occurrence: ``(*keep, pos, word)``; an empty list gives no row."""
    return df.select(*keep, F.posexplode(tokens).alias("pos", "word"))


def filter_terms(terms: DataFrame, n: int = 2, word: str = "word") -> DataFrame:
    """Keep terms of at least ``n`` code points (used for vocabulary counts only)."""
    return terms.where(min_length(word, n))


def document_token_counts(tokenized: DataFrame) -> DataFrame:
    """Per document: tokens, tokens left after stop words, distinct tokens left."""
    return tokenized.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        F.size("filtered_tokens").alias("n_filtered"),
        F.size(F.array_distinct("filtered_tokens")).alias("n_distinct"),
    )


def language_stop_lists(stop_lists: DataFrame, list_name: str = "default") -> DataFrame:
    """``(lang, stop_words)`` from a stop-list table: words trimmed and lower-cased, repeats removed."""
    return (
        stop_lists.where(F.col("list_name") == list_name)
        .select(normalize_lang("lang").alias("lang"), F.lower(F.trim("word")).alias("word"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_set("word")).alias("stop_words"))
    )


def remove_language_stop_words(tokenized: DataFrame, lists: DataFrame) -> DataFrame:
    """Drop tokens found in the document language's list; languages without a list keep all.

    ``lists`` has one small row per language (the stop-list table does not grow
    with the corpus), so the join is broadcast; each document keeps its tokens
    in order with repeats.
    """
    joined = tokenized.join(F.broadcast(lists), on="lang", how="left")
    return joined.select(
        "doc_id",
        "lang",
        F.when(F.col("stop_words").isNull(), F.col("tokens"))
        .otherwise(F.filter("tokens", lambda t: ~F.array_contains(F.col("stop_words"), t)))
        .alias("filtered_tokens"),
    )
