"""Corpus, token and vocabulary jobs over the crawled ``web_docs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.hashing import with_term_bucket
from wordmill.functions.labels import random_label_column
from wordmill.functions.time import hours_between_exceeds, utc_day
from wordmill.functions.text import filtered_tokens, normalize_host, normalize_lang, snippet, tokenize
from wordmill.operators import tokens as tok
from wordmill.operators.numbering import number_rows
from wordmill.operators import vocabulary as voc
from wordmill.sources.tables import corpus, distinct_terms_source, documents, per_document, read_table, read_web_docs


def _web_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_web_docs(spark, data_dir)


def _corpus(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    return corpus(_web_docs(spark, data_dir), columns)


def _terms(spark: SparkSession, data_dir: str, kind: str = "regex", pattern: str | None = None) -> DataFrame:
    return tok.explode_terms(filtered_tokens(_corpus(spark, data_dir), kind, pattern))


# --- corpus bookkeeping -------------------------------------------------------

def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of corpus documents: distinct doc_ids with non-null text."""
    docs = _web_docs(spark, data_dir).where(F.col("text").isNotNull())
    return docs.agg(F.count_distinct("doc_id").alias("n_docs"))


def text_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 code points of every document followed by '...'."""
    return per_document(_web_docs(spark, data_dir), [snippet("text").alias("snippet")])


def random_label(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable fair 0/1 label per document from md5 of '<seed>:<doc_id>'."""
    return per_document(_web_docs(spark, data_dir), []).select(
        "doc_id", random_label_column("doc_id", seed).alias("label"))


def limit_corpus(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` documents with the smallest doc_id (all when fewer), whatever the row order.

    The ``n`` ids are chosen from ids alone (a distributed top-n), and only
    their rows are fetched through a broadcast of at most ``n`` ids, so no
    other text is shuffled.
    """
    web = _web_docs(spark, data_dir).where(F.col("text").isNotNull())
    ids = web.select("doc_id").distinct().orderBy("doc_id").limit(n)
    rows = web.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    return rows.dropDuplicates(["doc_id"])


def index_rows(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Number documents 0..D-1 in doc_id order without a single-task window.

    Ids are range-partitioned, de-duplicated inside their range and numbered
    by ``number_rows``; the ids are the only column shuffled.
    """
    ids = _web_docs(spark, data_dir).where(F.col("text").isNotNull()).select("doc_id")
    return number_rows(ids, "doc_id", ranges, distinct_keys=True).select("doc_id", "row_index")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose exact text another document shares, grouped by the smallest doc_id.

    Groups by the SHA-256 digest of the text instead of the text itself, so
    the grouping shuffle and the join back carry fixed-size keys only.
    """
    docs = per_document(_web_docs(spark, data_dir), [F.sha2("text", 256).alias("digest")])
    groups = docs.groupBy("digest").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    ).where(F.col("group_size") >= 2)
    return docs.join(groups, "digest").select("doc_id", "group_id", "group_size")


def daily_crawl_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC crawl day and language: documents, late arrivals (> 48 h) and null texts."""
    docs = per_document(_web_docs(spark, data_dir), [
        "lang", "crawled_at", "ingested_at", F.col("text").isNull().alias("no_text")], with_text_only=False)
    late = hours_between_exceeds("ingested_at", "crawled_at", 48)
    return docs.groupBy(utc_day("crawled_at").alias("day"), normalize_lang("lang").alias("lang"),
    ).agg(
        F.count("*").alias("n_docs"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("no_text"), 1)).alias("n_null_text"),
    )


def host_corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised host (null is its own group): documents, null texts, regex tokens."""
    rows = tokenize(_web_docs(spark, data_dir).withColumn("body", F.coalesce("text", F.lit(""))), "regex",
                    input_col="body")
    docs = per_document(rows, ["host", F.col("text").isNull().alias("no_text"),
                               F.size("tokens").alias("n")], with_text_only=False)
    out = docs.groupBy(normalize_host("host").alias("host")).agg(
        F.count("*").alias("n_docs"),
        F.count(F.when(F.col("no_text"), 1)).alias("n_null_text"),
        F.sum("n").cast("bigint").alias("n_tokens"),
    )
    with_text = F.col("n_docs") - F.col("n_null_text")
    return out.withColumn("avg_tokens", F.when(with_text > 0, F.col("n_tokens") / with_text))


# --- tokens -------------------------------------------------------------------

def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens split at whitespace runs and nine punctuation marks, per document."""
    return tokenize(_corpus(spark, data_dir), "regex").select("doc_id", "tokens")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens split at each single whitespace character, punctuation attached, per document."""
    return tokenize(_corpus(spark, data_dir), "whitespace").select("doc_id", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex tokens of each document without the default English stop words, in order with repeats."""
    return filtered_tokens(_corpus(spark, data_dir)).select("doc_id", "filtered_tokens")


def explode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term relation: one row per remaining token occurrence with its 0-based position."""
    return _terms(spark, data_dir).select("doc_id", F.col("pos").cast("int").alias("pos"), "word")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, tokens left after stop words and distinct tokens left, per document.

    The counts are computed on every crawled row and only they are
    de-duplicated, so no text crosses the network.
    """
    rows = filtered_tokens(_web_docs(spark, data_dir).where(F.col("text").isNotNull()), keep_tokens=True)
    counts = tok.document_token_counts(rows)
    return counts.dropDuplicates(["doc_id"])


def custom_stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language stop words from the ``stop_lists`` table ('default' lists)."""
    docs = _corpus(spark, data_dir, ("doc_id", "lang", "text")).withColumn("lang", normalize_lang("lang"))
    lists = tok.language_stop_lists(read_table(spark, data_dir, "stop_lists"))
    return tok.remove_language_stop_words(tokenize(docs, "regex"), lists)


# --- vocabulary -----------------------------------------------------------------

def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining token occurrences and exact vocabulary for regex and whitespace tokens."""
    web = _web_docs(spark, data_dir)
    parts = []
    for kind in ("regex", "whitespace"):
        prepared = filtered_tokens(distinct_terms_source(web), kind)
        # occurrences need one row per document; the vocabulary, a set, does not
        sizes = prepared.select("doc_id", F.size("filtered_tokens").cast("bigint").alias("n")).dropDuplicates(
            ["doc_id"]).select("n", F.lit(None).cast("string").alias("word"))
        words = voc.vocabulary(tok.explode_terms(prepared)).select(F.lit(None).cast("bigint").alias("n"), "word")
        parts.append(sizes.unionByName(words).agg(
            F.sum("n").alias("n_tokens"), F.count("word").alias("vocab_size")).select(
            F.lit(kind).alias("tokenizer"), F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
            "vocab_size"))
    return parts[0].unionByName(parts[1])


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary (relative standard deviation ``rsd``).

    Replays and copies cannot change a distinct count, so this skips the
    de-duplicating shuffle: only null texts are left out.
    """
    docs = _web_docs(spark, data_dir).select("doc_id", "text").where(F.col("text").isNotNull())
    terms = tok.explode_terms(filtered_tokens(docs))
    return terms.where(F.length("word") >= 2).agg(F.approx_count_distinct("word", rsd).alias("approx_vocab_size"))


def approx_distinct_terms_by_host(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct terms each host uses (relative standard deviation ``rsd``)."""
    docs = _web_docs(spark, data_dir).select("doc_id", "host", "text").where(
        F.col("text").isNotNull() & F.col("host").isNotNull())
    terms = tok.explode_terms(filtered_tokens(docs.withColumn("host", normalize_host("host"))), keep=("doc_id", "host"))
    return terms.where(F.length("word") >= 2).groupBy("host").agg(
        F.approx_count_distinct("word", rsd).alias("approx_terms"))


def approx_token_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of document length in regex tokens (rank error 1/accuracy)."""
    rows = tokenize(_web_docs(spark, data_dir).where(F.col("text").isNotNull()), "regex")
    sizes = rows.select("doc_id", F.size("tokens").cast("bigint").alias("n")).dropDuplicates(["doc_id"])
    qs = [0.5, 0.9, 0.99]
    agg = sizes.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))))


def hash_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size against hash width, and the buckets the vocabulary uses.

    Rows for (regex, 20000), (regex, 1000) and (whitespace, 20000).  Each
    vocabulary is computed once (without de-duplicating documents: replays add
    no term) and hashed at all its widths in the same pass.
    """
    docs = distinct_terms_source(_web_docs(spark, data_dir))
    parts = []
    for kind, widths in (("regex", (20000, 1000)), ("whitespace", (20000,))):
        vocab = voc.vocabulary(tok.explode_terms(filtered_tokens(docs, kind)))
        for w in widths:
            vocab = with_term_bucket(vocab, "word", w, f"b{w}")
        stats = vocab.agg(F.count("*").alias("vocab_size"),
                          *[F.count_distinct(f"b{w}").alias(f"u{w}") for w in widths])
        # one output row per width from the single aggregate row
        rows = F.array(*[F.struct(F.lit(w).cast("int").alias("num_features"), F.col(f"u{w}").alias("used_buckets"))
                         for w in widths])
        parts.append(stats.select("vocab_size", F.inline(rows)).select(
            F.lit(kind).alias("tokenizer"), "num_features", "vocab_size",
            (F.col("num_features") < F.col("vocab_size")).alias("collisions_expected"), "used_buckets"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_collisions(spark: SparkSession, data_dir: str, num_features: int = 20000) -> DataFrame:
    """Hash buckets that two or more distinct terms share, with the terms in code-point order."""
    docs = distinct_terms_source(_web_docs(spark, data_dir))
    words = tok.explode_terms(filtered_tokens(docs)).select("word").distinct()
    return voc.bucket_collisions(words, num_features).select("bucket", "n_terms", "terms")


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: documents containing it and total occurrences."""
    return voc.document_terms_frequency(filtered_tokens(_corpus(spark, data_dir))).select("word", "doc_freq", "occurrences")


def top_terms_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms (>= 2 code points), ties by word, with document frequency."""
    stats = voc.document_terms_frequency(filtered_tokens(_corpus(spark, data_dir)), n=2)
    return voc.top_terms(stats, k).select("rank", "word", "occurrences", "doc_freq")


def top_terms_by_host(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of each normalised site host."""
    # copies of a document are identical, so the host filter can run before de-duplication and reach the scan
    docs = corpus(_web_docs(spark, data_dir).where(F.col("host").isNotNull()), ("doc_id", "host", "text"))
    terms = tok.explode_terms(filtered_tokens(docs.withColumn("host", normalize_host("host"))), keep=("host",))
    counts = tok.filter_terms(terms).groupBy("host", "word").agg(F.count("*").alias("occurrences"))
    return voc.top_terms(counts, k, ("host",)).select("host", "rank", "word", "occurrences")


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, remaining token occurrences and vocabulary per normalised language."""
    rows = distinct_terms_source(_web_docs(spark, data_dir)).withColumn("lang", normalize_lang("lang"))
    prepared = filtered_tokens(rows)
    per_doc = prepared.select("doc_id", "lang", F.size("filtered_tokens").alias("n")).dropDuplicates(["doc_id"])
    per_lang = per_doc.groupBy("lang").agg(F.count("*").alias("n_docs"), F.sum("n").cast("bigint").alias("n_tokens"))
    # a document's copies share its language, so the per-language vocabulary needs no de-duplication
    vocab = tok.explode_terms(prepared, keep=("lang",)).where(F.length("word") >= 2).groupBy("lang").agg(
        F.count_distinct("word").alias("vocab_size"))
    return per_lang.join(vocab, "lang", "left").select(
        "lang", "n_docs", "n_tokens", F.coalesce("vocab_size", F.lit(0)).cast("bigint").alias("vocab_size"))


def stopword_ratio_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of regex tokens that the English stop-word list removes, per normalised language."""
    prepared = filtered_tokens(_web_docs(spark, data_dir).where(F.col("text").isNotNull()), keep_tokens=True)
    docs = prepared.select("doc_id", normalize_lang("lang").alias("lang"), F.size("tokens").alias("n"),
                           F.size("filtered_tokens").alias("nf")).dropDuplicates(["doc_id"])
    out = docs.groupBy("lang").agg(
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.sum(F.col("n") - F.col("nf")).cast("bigint").alias("n_stop"),
    )
    return out.withColumn("stop_ratio", F.when(F.col("n_tokens") > 0, F.col("n_stop") / F.col("n_tokens")))
