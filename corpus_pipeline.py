"""From raw documents to token ids for training, in five stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents that it keeps; the last returns their token ids.
``run`` applies them to the ``documents`` table of a data folder and writes
every stage's result before the next begins, so a lost executor costs one
stage at most.

Rows with the same ``doc_id`` are one document.  Documents without an id pass
every stage that has no reason of its own to reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import decontamination, merge_dropout, near_dedup, personal_data, quality_rules
from wordmill.llm.queries import PIECE_MODEL, tokenizer_file
from wordmill.llm.workers import prepare_workers
from wordmill.session import materialize
from wordmill.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    prepare_workers(spark)
    references = quality_rules.language_references(docs)
    return docs.where(quality_rules.quality_report("text", references, "lang")["kept"])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every near-duplicate class, keep the document with the smallest id."""
    classes = near_dedup.near_duplicate_classes(docs)
    first = classes.where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    prepare_workers(spark)
    weights = personal_data.train(docs.select("text", personal_data.personal_spans("text").alias("spans")))
    return docs.withColumn("text", personal_data.masked("text", weights))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, under merge-dropout."""
    prepare_workers(spark)
    vocabulary = merge_dropout.read_vocabulary(tokenizer_file(PIECE_MODEL))
    encoded = docs.select("doc_id", "lang", "source", merge_dropout.encode("text", "doc_id", vocabulary).alias("ids"))
    return encoded.withColumn("n_ids", F.size("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
