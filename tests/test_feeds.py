"""JSON Lines scanning and validation, exports and tables that grow in batches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

# made-up feed lines for the test, including deliberately broken ones
LINES = [
    (1, '{"id": 1, "text": "a", "url": "u", "timestamp": "2026-03-02T17:12:08Z"}'),
    (2, '{"url": "u2", "id": 2}'),
    (3, '{oops'),
    (4, "{'id': 4, 'text': 'single'}"),
    (5, '{"id": 5, "text": 57}'),
    (6, '   '),
    (7, '{"id": 7, "text": "cut'),
    (8, '{"id": 8.5, "text": "x"}'),
    (9, '{"id": 9, "text": "\\ud83d\\ude00 caf\\u00e9\\n", "lang": 3, "timestamp": "2026-03-02 17:12:08"}'),
    (10, '{"id": 1, "text": "later copy"}'),
    (11, '{"id": 11, "text": null}'),
    (12, '{"id": 12, "text": "", "meta": {"a": [1, {"b": null}]}, "timestamp": "yesterday"}'),
]


def test_export_keeps_awkward_values(spark, tmp_path):
    # made-up rows with characters that break naive text formats
    rows = [(1, None, "en", 'tab\tquote"back\\slash\nnew 😀', dt.datetime(2026, 3, 1, 1, 2, 3, 456789)),
            (2, "u", None, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, url string, lang string, text string, crawled_at timestamp")
    path = str(tmp_path / "j")
    df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("ignoreNullFields", "false").json(path)
    back = spark.read.schema(df.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_every_settings_row_is_compared(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from wordmill.plans.feature_jobs import compare_runs, run_configured_tfidf
    spark.read.parquet(f"{sf0001}/web_docs.parquet").limit(20).write.parquet(f"{tmp_path}/web_docs.parquet")
    one = spark.read.parquet(f"{sf0001}/run_configs.parquet").orderBy("config_id").limit(1).drop("config_id").withColumn("vectorizer", F.lit("word2vec"))
    one.crossJoin(spark.range(10_050).select(F.col("id").cast("int").alias("config_id"))).write.parquet(f"{tmp_path}/run_configs.parquet")
    assert compare_runs(spark, str(tmp_path)).count() == 10_050
    assert run_configured_tfidf(spark, str(tmp_path)).count() == 0


def test_clean_up_removes_only_written_tables(spark, monkeypatch):
    import os
    from wordmill import session
    monkeypatch.setattr(session, "_OWN", set())
    monkeypatch.setattr(session, "_NEWEST", {})
    path = session.output_path(spark, "clean-up-test")
    spark.range(3).write.parquet(f"{path}/kept")
    session.write_table(spark.range(5), path)
    written = session.newest_version(path).removeprefix("file:")
    assert os.path.exists(written)
    assert session.remove_written_tables(spark) == 1
    assert not os.path.exists(written) and spark.read.parquet(f"{path}/kept").count() == 3


def test_runs_with_equal_settings_share_their_tokens_and_entries(spark, tmp_path):
    from wordmill.plans.feature_jobs import run_configured_tfidf, text_sizes
    spark.createDataFrame([(1, "red kites, red roofs"), (1, "red kites, red roofs"), (2, "blue roofs"), (3, None)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/web_docs.parquet")
    configs = [(1, "one", "regex", 50, None), (2, "same", "regex", 50, r"""\s+|[.,;!?()"']"""), (3, "wide", "regex", 5000, None), (4, "plain", "whitespace", 50, "x")]
    spark.createDataFrame([(*c, "hashing_tfidf") for c in configs], "config_id int, name string, tokenizer string, num_features int, split_pattern string, vectorizer string"
                          ).write.parquet(f"{tmp_path}/run_configs.parquet")
    result = run_configured_tfidf(spark, str(tmp_path))
    rows = {c: sorted(r[1:] for r in result.where(f"config_id = {c}").collect()) for c in (1, 2, 3, 4)}
    assert rows[1] == rows[2] and all(sum(r[1 + 1] for r in rows[c]) == 6 for c in rows)
    assert len({os.path.dirname(f) for f in result.inputFiles()}) == 3
    tokens = spark.createDataFrame([(["red", "a"],), ([],), (None,)], "filtered_tokens array<string>")
    assert text_sizes(tokens).first()[:] == (3, 1)
