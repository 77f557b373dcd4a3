"""The training-data operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or
page, with digests in place of long texts so that results are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import decontamination, merge_dropout, near_dedup, personal_data, quality_rules, secret_scan, simhash, spans, suffix_dedup, substring_dedup, token_counts
from wordmill.llm.workers import prepare_workers
from wordmill.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token count and path score of every document, to size a training run."""
    prepare_workers(spark)
    vocabulary = token_counts.read_vocabulary(tokenizer_file(PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.token_counts("text", vocabulary).alias("t")).select("doc_id", "t.*")


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document under merge-dropout, and whether they decode to the exact text."""
    prepare_workers(spark)
    vocabulary = merge_dropout.read_vocabulary(tokenizer_file(PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", "text", merge_dropout.encode("text", "doc_id", vocabulary).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), (merge_dropout.decode("ids", vocabulary) == F.col("text")).alias("lossless"), "ids")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What byte-level de-duplication removes from every document, with a digest of the rest."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", length.alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    prepare_workers(spark)
    docs = read_table(spark, data_dir, "documents")
    references = quality_rules.language_references(docs)
    return docs.select("doc_id", quality_rules.quality_report("text", references, "lang").alias("q")).select("doc_id", "q.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What word-level passage de-duplication removes from every document, with a digest of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def span_report(docs: DataFrame, base: Column, found: Column, base_kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the count of each base kind, a digest of the ``base`` spans, and all spans ``found``."""
    return docs.select("doc_id", base.alias("base"), found.alias("found")).select(
        "doc_id",
        *(F.size(spans.of_kinds("base", kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(spans.span_list("base"), 256).alias("base_sha256"), spans.span_list("found").alias("spans"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    prepare_workers(spark)
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.secret_spans("text")
    return span_report(docs, spans.of_kinds(found, *secret_scan.BASE_KINDS), found, secret_scan.BASE_KINDS)


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; the tagger learns from the patterns' spans in a sample of them."""
    prepare_workers(spark)
    docs = read_table(spark, data_dir, "documents")
    by_pattern = personal_data.personal_spans("text")
    weights = personal_data.train(docs.select("text", by_pattern.alias("spans")))
    return span_report(docs, by_pattern, personal_data.personal_spans("text", weights), personal_data.KINDS)


def linked_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the documents it is linked to by the smallest id."""
    found = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
