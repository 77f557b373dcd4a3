"""Approximate jobs against the exact answers, within their stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wordmill.operators.sketches import frequent_items
from wordmill.plans import text_jobs


def test_approx_vocabulary_size(spark, sf001):
    exact = {r["tokenizer"]: r["vocab_size"] for r in text_jobs.vocabulary_size(spark, sf001).collect()}["regex"]
    approx = text_jobs.approx_vocabulary_size(spark, sf001).first()["approx_vocab_size"]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_terms_by_host(spark, sf001):
    from wordmill.functions.text import filtered_tokens, normalize_host
    from wordmill.sources.tables import corpus, read_table
    docs = corpus(read_table(spark, sf001, "web_docs"), ("doc_id", "host", "text")).where("host is not null")
    terms = filtered_tokens(docs.withColumn("host", normalize_host("host"))).select(
        "host", F.explode("filtered_tokens").alias("w")).where(F.length("w") >= 2)
    exact = {r["host"]: r["n"] for r in terms.groupBy("host").agg(F.count_distinct("w").alias("n")).collect()}
    approx = {r["host"]: r["approx_terms"] for r in text_jobs.approx_distinct_terms_by_host(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert abs(approx[h] - n) <= (2 if n < 40 else 0.05 * n), h


def test_approx_token_count_quantiles(spark, sf001):
    from wordmill.functions.text import tokenize
    from wordmill.sources.tables import corpus, read_table
    sizes = np.array([r["n"] for r in tokenize(corpus(read_table(spark, sf001, "web_docs")), "regex")
                      .select(F.size("tokens").alias("n")).collect()])
    for r in text_jobs.approx_token_count_quantiles(spark, sf001).collect():
        q, v = r["q"], r["value"]
        assert (sizes <= v).mean() >= q - 0.01
        assert (sizes < v).mean() <= q + 0.01


def test_misra_gries_bound_on_skewed_items(spark):
    rng = np.random.default_rng(3)
    # made-up stream: one item a third of the time, a few heavy ones, a long tail
    items = ["hot"] * 3000 + [f"w{i % 7}" for i in range(1400)] + [f"t{x}" for x in rng.integers(0, 4000, 4600)]
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(6)
    summary, total = frequent_items(df, "word", capacity=50)
    est = {r["word"]: r["estimate"] for r in summary.collect()}
    true = {}
    for x in items:
        true[x] = true.get(x, 0) + 1
    assert total == len(items)
    for w, n in true.items():
        e = est.get(w, 0)
        assert n - total / 51 - 1e-9 <= e <= n
