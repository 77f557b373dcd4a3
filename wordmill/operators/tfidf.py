"""Hashed term frequencies and smoothed IDF weights.

The feature stages are ``pyspark.ml`` transformers (tokenizer, stop-word
remover, ``HashingTF``) plus an ``IDF`` estimator; fitting the IDF is one
distributed pass that tree-aggregates a document-frequency array of
``num_features`` counters.  Sparse vectors are read through ``unwrap_udt`` so
the 20,000-wide weights never become dense arrays.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import stop_words_remover, tokenizer_stage
from wordmill.functions.vectors import sparse_indices, sparse_values


def tfidf_stages(tokenizer: str = "regex", num_features: int = 20000, pattern: str | None = None,
                 input_col: str = "text") -> list:
    return [
        tokenizer_stage(tokenizer, input_col, "tokens", pattern),
        stop_words_remover("tokens", "filtered_tokens"),
        HashingTF(inputCol="filtered_tokens", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
    ]


def fit_tfidf(docs: DataFrame, tokenizer: str = "regex", num_features: int = 20000,
              pattern: str | None = None) -> PipelineModel:
    """Fit tokenizer -> stop words -> HashingTF -> IDF on ``docs`` (``doc_id, text``)."""
    return Pipeline(stages=tfidf_stages(tokenizer, num_features, pattern)).fit(docs)


def hashed_widths(rows: DataFrame, tokenizer: str, widths: list[int], pattern: str | None = None) -> DataFrame:
    """``(doc_id, raw_<width>, ...)``: hashed term counts for every width, one row per document.

    ``rows`` may hold a document several times.  Texts are tokenized once and
    where they are read, so the shuffle that removes repeats carries sparse
    counts only.
    """
    hashed = stop_words_remover().transform(tokenizer_stage(tokenizer, pattern=pattern).transform(rows.select("doc_id", "text")))
    for width in widths:
        hashed = HashingTF(inputCol="filtered_tokens", outputCol=f"raw_{width}", numFeatures=width).transform(hashed)
    return hashed.select("doc_id", *[f"raw_{width}" for width in widths]).dropDuplicates(["doc_id"])


def hashed_documents(rows: DataFrame, tokenizer: str = "regex", num_features: int = 20000,
                     pattern: str | None = None) -> DataFrame:
    """``(doc_id, raw_features)``: hashed term counts of one width, one row per document."""
    return hashed_widths(rows, tokenizer, [num_features], pattern).withColumnRenamed(f"raw_{num_features}", "raw_features")


def fit_idf(hashed: DataFrame) -> IDFModel:
    """Document frequencies and smoothed IDF of hashed term counts."""
    return IDF(inputCol="raw_features", outputCol="features", minDocFreq=0).fit(hashed)


def idf_model(model: PipelineModel) -> IDFModel:
    return next(s for s in model.stages if isinstance(s, IDFModel))


def tfidf_entries(featurized: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Long form ``(*keep, bucket, tf, weight)``: one row per stored sparse entry.

    Zero weights (buckets present in every document) are kept.  HashingTF and
    IDF share the sparse indices, so the two value arrays line up.
    """
    zipped = F.arrays_zip(
        sparse_indices("raw_features").alias("bucket"),
        sparse_values("raw_features").alias("tf"),
        sparse_values("features").alias("weight"),
    )
    return featurized.select(*keep, F.inline(zipped))


def term_frequency_entries(featurized: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    zipped = F.arrays_zip(sparse_indices("raw_features").alias("bucket"), sparse_values("raw_features").alias("tf"))
    return featurized.select(*keep, F.inline(zipped))


def idf_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket some document uses.

    Built from the fitted model's parameters, whose size is bounded by
    ``num_features`` and independent of the corpus size.
    """
    idf = idf_model(model)
    freqs = idf.docFreq
    weights = idf.idf.toArray()
    rows = [(int(i), int(f), float(weights[i])) for i, f in enumerate(freqs) if f > 0]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def top_weighted_buckets(featurized: DataFrame, k: int = 5, digits: int = 9) -> DataFrame:
    """Each document's ``k`` heaviest buckets, ranked inside the row (no shuffle).

    Ranks by weight rounded to ``digits`` descending, ties by bucket ascending.
    """
    entries = F.arrays_zip(sparse_indices("features").alias("bucket"), sparse_values("features").alias("weight"))
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(F.round(a["weight"], digits) > F.round(b["weight"], digits), -1)
        .when(F.round(a["weight"], digits) < F.round(b["weight"], digits), 1)
        .when(a["bucket"] < b["bucket"], -1)
        .when(a["bucket"] > b["bucket"], 1)
        .otherwise(0),
    )
    top = F.slice(ordered, 1, k)
    return featurized.select("doc_id", F.posexplode(top).alias("pos", "e")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.bucket").alias("bucket"), F.col("e.weight").alias("weight"),
    )
