"""Tokenizers, stop words, hashing and TF-IDF on small hand-made tables."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import StopWordsRemover

from wordmill.functions.hashing import with_term_bucket
from wordmill.functions.stopwords import ENGLISH_STOP_WORDS
from wordmill.functions.text import filtered_tokens, normalize_lang, snippet, tokenize
from wordmill.operators import tfidf as tf

TEXTS = [
    ("The quick, brown FOX!", ["the", "quick,", "brown", "fox!"], ["the", "quick", "brown", "fox"],
     ["quick", "brown", "fox"]),
    ("  a  b ", ["", "", "a", "", "b"], ["a", "b"], ["b"]),
    ("", [""], [], []),
    ("   ", [], [], []),
    ("I've don't you'll", ["i've", "don't", "you'll"], ["i", "ve", "don", "t", "you", "ll"], ["ve", "ll"]),
    ("e-mail: x@y.com $3.5", ["e-mail:", "x@y.com", "$3.5"], ["e-mail:", "x@y", "com", "$3", "5"],
     ["e-mail:", "x@y", "com", "$3", "5"]),
    ("one\ntwo\tthree", ["one", "two", "three"], ["one", "two", "three"], ["one", "two", "three"]),
    ("Über l’été", ["über", "l’été"], ["über", "l’été"], ["über", "l’été"]),
    ("the of and", ["the", "of", "and"], ["the", "of", "and"], []),
    ("...", ["..."], [], []),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t[0]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def _by_id(df, col):
    return {r["doc_id"]: list(r[col]) for r in df.collect()}


def test_whitespace_tokens(texts):
    got = _by_id(tokenize(texts, "whitespace"), "tokens")
    assert [got[i] for i in range(len(TEXTS))] == [t[1] for t in TEXTS]


def test_regex_tokens(texts):
    got = _by_id(tokenize(texts, "regex"), "tokens")
    assert [got[i] for i in range(len(TEXTS))] == [t[2] for t in TEXTS]


def test_stop_words_keep_order_and_repeats(texts, spark):
    got = _by_id(filtered_tokens(texts), "filtered_tokens")
    assert [got[i] for i in range(len(TEXTS))] == [t[3] for t in TEXTS]
    rep = spark.createDataFrame([(0, "Data data THE data")], "doc_id bigint, text string")
    assert _by_id(filtered_tokens(rep), "filtered_tokens")[0] == ["data", "data", "data"]


def test_stop_word_copy_matches_spark(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_hash_buckets(spark):
    words = ["spark", "data", "fast", "slow", "cat", "über", ""]
    expected = {20000: [3286, 1695, 19263, 18203, 2451, 2954, 13372],
                1000: [286, 695, 263, 203, 451, 954, 372],
                4: [2, 3, 3, 3, 3, 2, 0]}
    df = spark.createDataFrame([(w,) for w in words], "word string")
    for n, buckets in expected.items():
        got = {r["word"]: r["bucket"] for r in with_term_bucket(df, "word", n).collect()}
        assert [got[w] for w in words] == buckets


def test_tfidf_small_corpus(spark):
    docs = spark.createDataFrame([(0, "Spark data, spark!"), (1, "The fast data"), (2, "Slow data cat"),
                                  (3, "Spark data, spark!")], "doc_id bigint, text string")
    model = tf.fit_tfidf(docs, "regex", 20000)
    rows = {(r["doc_id"], r["bucket"]): (r["tf"], r["weight"]) for r in tf.tfidf_entries(model.transform(docs)).collect()}
    expected = {(0, 1695): (1, 0.0), (0, 3286): (2, 1.021651), (1, 1695): (1, 0.0), (1, 19263): (1, 0.916291),
                (2, 1695): (1, 0.0), (2, 2451): (1, 0.916291), (2, 18203): (1, 0.916291),
                (3, 1695): (1, 0.0), (3, 3286): (2, 1.021651)}
    assert set(rows) == set(expected)
    for key, (tf_, w) in expected.items():
        assert rows[key][0] == tf_
        assert rows[key][1] == pytest.approx(w, abs=1e-6)
    idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in tf.idf_table(spark, model).collect()}
    assert idf[1695] == (4, 0.0)
    assert idf[3286][1] == pytest.approx(math.log(5 / 3))


def test_empty_documents_count_in_idf(spark):
    docs = spark.createDataFrame([(0, "alpha beta"), (1, ""), (2, "the")], "doc_id bigint, text string")
    model = tf.fit_tfidf(docs, "regex", 1000)
    entries = tf.tfidf_entries(model.transform(docs)).collect()
    assert {r["doc_id"] for r in entries} == {0}
    assert all(r["weight"] == pytest.approx(math.log(4 / 2)) for r in entries)


def test_top_weighted_buckets_tie_break(spark):
    docs = spark.createDataFrame([(0, "aa bb cc dd ee ff gg"), (1, "zz")], "doc_id bigint, text string")
    model = tf.fit_tfidf(docs, "regex", 20000)
    top = tf.top_weighted_buckets(model.transform(docs), 5).where("doc_id = 0").orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    buckets = [r["bucket"] for r in top]
    assert buckets == sorted(buckets)  # all weights equal, so ties go to the smaller bucket


def test_language_and_snippet(spark):
    df = spark.createDataFrame([(" EN ", "x" * 150), ("en-US", "😀" * 3), (None, "")], "lang string, text string")
    out = df.select(normalize_lang("lang").alias("l"), snippet("text").alias("s")).collect()
    assert [r["l"] for r in out] == ["en", "en", "unknown"]
    assert out[0]["s"] == "x" * 100 + "..."
    assert out[1]["s"] == "😀😀😀..."
    assert out[2]["s"] == "..."


def test_fit_transform_generic_stages(spark):
    from wordmill.functions.text import regex_tokenizer, stop_words_remover
    from wordmill.operators.pipeline import fit_transform
    from pyspark.ml.feature import IDF, HashingTF
    docs = spark.createDataFrame([(0, "Spark data, spark!"), (1, "The fast data")], "doc_id bigint, text string")
    model, out = fit_transform(docs, [regex_tokenizer(), stop_words_remover(),
                                      HashingTF(inputCol="filtered_tokens", outputCol="raw_features", numFeatures=20000),
                                      IDF(inputCol="raw_features", outputCol="features")])
    rows = {(r["doc_id"], r["bucket"]): r["tf"] for r in tf.tfidf_entries(out).collect()}
    assert rows == {(0, 1695): 1.0, (0, 3286): 2.0, (1, 1695): 1.0, (1, 19263): 1.0}
    assert len(model.stages) == 4
