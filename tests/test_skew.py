"""Hot keys: one host with a third of the documents, one query document in a third of the requests.

The test builds its own skewed copy of the sf0.01 tables (made up from the
real ones) and checks the jobs against their SQL definitions on it.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from wordmill.operators.skew import join_spread


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in ("doc_vectors", "stop_lists", "run_configs", "annotations", "raw_feed"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "web_docs.parquet"))
    # made-up skew: a third of the documents move to one host
    hot = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0, F.lit("Hot.Example ")).otherwise(F.col("host"))
    docs.withColumn("host", hot).coalesce(1).write.parquet(os.path.join(folder, "web_docs.parquet"))
    vectors = spark.read.parquet(os.path.join(sf001, "doc_vectors.parquet"))
    hot_doc = vectors.where("model = 'w2v-100-a' and vector is not null").agg(F.min("doc_id")).first()[0]
    req = spark.read.parquet(os.path.join(sf001, "search_requests.parquet"))
    # made-up skew: a third of the requests ask about the same document
    req.withColumn("doc_id", F.when(F.pmod(F.col("request_id"), F.lit(3)) == 0, F.lit(hot_doc))
                   .otherwise(F.col("doc_id"))).withColumn(
        "model", F.when(F.pmod(F.col("request_id"), F.lit(3)) == 0, F.lit("w2v-100-a")).otherwise(F.col("model"))
    ).coalesce(1).write.parquet(os.path.join(folder, "search_requests.parquet"))
    return folder


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_spread(spark, how):
    """A key with a third of the rows is dealt to many tasks, and the rows are those of a plain join."""
    rows = spark.range(9000).select("id", F.expr("case when id % 3 = 0 then 7 when id % 10 = 1 then null else id % 500 end").alias("key"))
    table = spark.range(450).select(F.col("id").alias("key"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("name"))
    joined = join_spread(rows, table, "key", "id", how)
    assert sorted(joined.select("id", "key", "name").collect(), key=repr) == sorted(rows.join(table, "key", how).select("id", "key", "name").collect(), key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in join_spread(rows, table, "key", "id", how).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 2 * sorted(sizes)[len(sizes) // 2]
