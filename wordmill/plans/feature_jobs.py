"""Hashed TF-IDF jobs: the basic, whitespace and compact flows and their views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import filtered_tokens, REGEX_SPLIT
from wordmill.operators import tfidf as tf
from wordmill.session import materialize, output_path, write_table
from wordmill.sources.tables import corpus, distinct_terms_source, read_table, read_web_docs


@dataclass(frozen=True)
class FlowSettings:
    name: str
    tokenizer: str = "regex"
    num_features: int | None = 20000
    pattern: str | None = None


BASIC = FlowSettings("basic", "regex", 20000)
WHITESPACE = FlowSettings("whitespace", "whitespace", 20000)
COMPACT = FlowSettings("compact", "regex", 1000)


def load_corpus(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    return corpus(read_web_docs(spark, data_dir), columns)


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of every crawled row with a text, repeats included."""
    return distinct_terms_source(read_web_docs(spark, data_dir)).select("doc_id", "text")


def text_sizes(tokenized: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """One row: documents and vocabulary (terms of >= 2 code points).

    ``tokenized`` holds ``filtered_tokens`` and ``documents`` one row per
    document (by default the same rows).  The
    vocabulary is a two-phase distinct over the terms (partial distinct per
    partition, then a shuffle of distinct words), counted together with the
    documents in one small aggregation over a union.
    """
    documents = tokenized if documents is None else documents
    docs = documents.select(F.lit(1).alias("doc"), F.lit(None).cast("string").alias("word"))
    # a plain explode would first filter by the list's size and tokenize every text again for it
    words = (tokenized.select(F.explode_outer("filtered_tokens").alias("word")).where(F.length("word") >= 2)
             .distinct().select(F.lit(None).cast("int").alias("doc"), "word"))
    return docs.unionByName(words).agg(F.count("doc").alias("n_docs"), F.count("word").alias("vocab_size"))


def _described(sizes: DataFrame, flow: str, num_features: int | None) -> DataFrame:
    """``text_sizes`` with the flow's name, its width and the pigeonhole flag."""
    width = F.lit(num_features).cast("int")
    return sizes.select(
        F.lit(flow).alias("flow"), "n_docs", "vocab_size", width.alias("num_features"),
        F.when(width.isNull(), F.lit(None).cast("boolean")).otherwise(width < F.col("vocab_size"))
        .alias("collisions_expected"),
    )


def flow_statistics(tokenized: DataFrame, flow: str, num_features: int | None, documents: DataFrame | None = None) -> DataFrame:
    """One row: documents, vocabulary (see ``text_sizes``) and the pigeonhole flag."""
    return _described(text_sizes(tokenized, documents), flow, num_features)


def tfidf_flows(spark: SparkSession, texts: DataFrame, flows: dict[str, FlowSettings]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Fit TF-IDF flows on ``texts``, given by folder; return each one's ``(entries, statistics)``, read back from files.

    ``texts`` may hold a document several times.  Hashed counts are
    de-duplicated, not texts, and kept for the passes that need them: the IDF
    fit, the weighting and the document count.  Flows that tokenize alike
    share the tokens and the vocabulary; those of equal width too share one
    table of entries.
    """
    ways: dict[tuple, dict[str, FlowSettings]] = {}
    for folder, flow in flows.items():
        way = flow.tokenizer, (flow.pattern or REGEX_SPLIT) if flow.tokenizer == "regex" else None
        ways.setdefault(way, {})[folder] = flow
    out = {}
    for (tokenizer, pattern), alike in ways.items():
        hashed = tf.hashed_widths(texts, tokenizer, sorted({flow.num_features for flow in alike.values()}), pattern).persist()
        try:
            sizes = materialize(text_sizes(filtered_tokens(texts, tokenizer, pattern), hashed), "text-sizes")
            entries = {}
            for folder, flow in alike.items():
                width = flow.num_features
                if width not in entries:
                    counts = hashed.select("doc_id", F.col(f"raw_{width}").alias("raw_features"))
                    entries[width] = write_table(tf.tfidf_entries(tf.fit_idf(counts).transform(counts)), output_path(spark, folder, "tfidf"))
                out[folder] = entries[width], write_table(_described(sizes, flow.name, width), output_path(spark, folder, "stats"))
        finally:
            hashed.unpersist()
    return out


def tfidf_flow(spark: SparkSession, texts: DataFrame, settings: FlowSettings, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit one TF-IDF flow on ``texts``, as ``tfidf_flows`` does."""
    folder = folder or settings.name
    return tfidf_flows(spark, texts, {folder: settings})[folder]


def _run_flow(spark: SparkSession, data_dir: str, settings: FlowSettings) -> DataFrame:
    return tfidf_flow(spark, load_texts(spark, data_dir), settings)[0]


def tfidf_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex tokens, English stop words out, 20,000 hashed buckets, smoothed IDF."""
    return _run_flow(spark, data_dir, BASIC)


def tfidf_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex tokens, English stop words out, 1,000 hashed buckets, smoothed IDF."""
    return _run_flow(spark, data_dir, COMPACT)


def tfidf_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens, English stop words out, 20,000 hashed buckets, smoothed IDF."""
    return _run_flow(spark, data_dir, WHITESPACE)


def hashing_tf(spark: SparkSession, data_dir: str, num_features: int = 20000) -> DataFrame:
    """Raw hashed term counts per document (no IDF)."""
    return tf.term_frequency_entries(tf.hashed_documents(load_texts(spark, data_dir), "regex", num_features))


def idf_table(spark: SparkSession, data_dir: str, num_features: int = 20000) -> DataFrame:
    """Document frequency and smoothed IDF of every used bucket, from the fitted model."""
    idf = tf.fit_idf(tf.hashed_documents(load_texts(spark, data_dir), "regex", num_features))
    return tf.idf_table(spark, PipelineModel(stages=[idf]))


def top_tfidf_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every document's ``k`` heaviest buckets."""
    hashed = tf.hashed_documents(load_texts(spark, data_dir)).persist()
    try:
        out = write_table(tf.top_weighted_buckets(tf.fit_idf(hashed).transform(hashed), k), output_path(spark, "top_tfidf_terms"))
    finally:
        hashed.unpersist()
    return out


def preview_results(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` documents by doc_id with their TF-IDF vector over the whole corpus."""
    texts = load_texts(spark, data_dir)
    idf = tf.fit_idf(tf.hashed_documents(texts))
    first = texts.join(F.broadcast(texts.select("doc_id").distinct().orderBy("doc_id").limit(n)), "doc_id").dropDuplicates(["doc_id"])
    featurized = idf.transform(first.join(tf.hashed_documents(first), "doc_id"))
    return featurized.select("doc_id", "text", F.unwrap_udt("features").getField("indices").alias("buckets"),
                             F.unwrap_udt("features").getField("values").alias("weights"))


# --- settings-driven runs ---------------------------------------------------------

def run_configured_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF for every 'hashing_tfidf' row of the settings table."""
    configs = read_table(spark, data_dir, "run_configs").where("vectorizer = 'hashing_tfidf'").orderBy("config_id").collect()
    flows = {f"configured/{c['config_id']}": FlowSettings(c["name"], c["tokenizer"], int(c["num_features"]), c["split_pattern"]) for c in configs}
    written = tfidf_flows(spark, load_texts(spark, data_dir), flows)
    out = spark.createDataFrame([], "config_id int, doc_id bigint, bucket int, tf double, weight double")
    for c in configs:
        entries, _ = written[f"configured/{c['config_id']}"]
        out = out.unionByName(entries.select(F.lit(c["config_id"]).cast("int").alias("config_id"), "*"))
    return out


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per configured run: its settings and the corpus statistics they give.

    Runs that tokenize alike share one vocabulary computation.  The document
    count needs only ids and the vocabulary is a set of terms, so neither
    shuffles texts: replays cannot add a term.
    """
    configs = read_table(spark, data_dir, "run_configs").withColumn(
        "pattern", F.when(F.col("tokenizer") == "regex", F.coalesce("split_pattern", F.lit(REGEX_SPLIT))))
    rows_with_text = read_web_docs(spark, data_dir).where(F.col("text").isNotNull())
    n_docs = rows_with_text.select("doc_id").distinct().count()
    sizes = []
    for tokenizer, pattern in configs.select("tokenizer", "pattern").distinct().collect():
        prepared = filtered_tokens(rows_with_text.select("doc_id", "text"), tokenizer, pattern or REGEX_SPLIT)
        terms = prepared.select(F.explode("filtered_tokens").alias("word")).where(F.length("word") >= 2)
        sizes.append((tokenizer, pattern or "", terms.distinct().count()))
    vocabularies = spark.createDataFrame(sizes, "tokenizer string, pattern string, vocab_size bigint")
    return configs.withColumn("pattern", F.coalesce("pattern", F.lit(""))).join(vocabularies, ["tokenizer", "pattern"]).select(
        F.col("config_id").cast("int").alias("config_id"), "name", "tokenizer", "vectorizer", "classifier",
        F.col("num_features").cast("int").alias("num_features"), F.lit(n_docs).cast("bigint").alias("n_docs"), "vocab_size",
        (F.col("num_features") < F.col("vocab_size")).alias("collisions_expected"))
