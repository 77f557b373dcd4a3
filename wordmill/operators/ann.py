"""Approximate similarity search: SimHash bands and inverted lists.

* ``simhash_band_keys`` buckets vectors by random-hyperplane signatures
  (Charikar 2002).  Two vectors at angle theta agree on one bit with
  probability 1 - theta/pi, so near duplicates share a band key with high
  probability while unrelated vectors rarely do.
* ``ivf_top_k`` is an inverted-file index: KMeans centres split the vectors
  into lists, each query scans only its ``n_probe`` nearest lists.

Exact scores are always computed for the candidates found, through the tiled
operators in ``wordmill.operators.similarity``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.vectors import norm, scale_to_unit
from wordmill.session import materialize, ship_package
from wordmill.operators.similarity import _stack, blocked_threshold_pairs, blocked_top_k, top_k_by_similarity


FIT_ROWS_PER_LIST = 256  # the centres are fitted on a sample of this size; every vector is filed


def simhash_band_keys(vector: str | Column, dim: int, bands: int = 16, bits: int = 10, seed: int = 7) -> Column:
    """``array<bigint>`` of ``bands`` keys, each packing ``bits`` hyperplane signs."""
    planes = np.random.default_rng(seed).standard_normal((bands * bits, dim))
    weights = (1 << np.arange(bits, dtype=np.int64))

    @F.pandas_udf("array<bigint>")
    def keys(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=object)
        m = _stack(v.values)
        signs = (m @ planes.T) > 0
        packed = (signs.reshape(len(v), bands, bits) * weights).sum(axis=2)
        return pd.Series([row.astype(np.int64) for row in packed])

    return keys(F.col(vector) if isinstance(vector, str) else vector)


def band_layout(n: int, threshold: float, recall: float = 0.99, bucket_rows: int = 1000) -> tuple[int, int]:
    """``(bands, bits)`` so buckets hold about ``bucket_rows`` vectors and pairs at the threshold are found.

    ``bits`` is log2(1 + n / bucket_rows), rounded up, at every size.
    With ``bits`` hyperplanes per band a pair at angle theta shares a band key
    with probability p = (1 - theta/pi) ** bits; ``bands`` is chosen so that
    1 - (1 - p) ** bands >= ``recall`` for a pair exactly at the threshold
    (closer pairs are found more often).
    """
    bits = math.ceil(math.log2(1 + max(n, 1) / bucket_rows))
    p_bit = 1.0 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    p_band = p_bit ** bits
    bands = max(1, math.ceil(math.log(1.0 - recall) / math.log(1.0 - p_band)))
    return bands, bits


def lsh_threshold_pairs(vectors: DataFrame, threshold: float, dim: int = 100, bands: int | None = None,
                        bits: int | None = None, seed: int = 7, block_rows: int = 20000) -> DataFrame:
    """Pairs ``doc_a < doc_b`` with cosine >= ``threshold`` among vectors sharing a band key.

    Zero vectors are left out.  A pair found in several bands is kept once.
    Without ``bands`` and ``bits`` the layout follows the number of vectors
    (see ``band_layout``), so buckets stay small as the collection grows.
    """
    ship_package(vectors.sparkSession)
    nonzero = vectors.where(norm("vector") > 0)
    if bands is None or bits is None:
        nonzero = materialize(nonzero, "lsh-input")
        d_bands, d_bits = band_layout(nonzero.count(), threshold)
        bands, bits = bands or d_bands, bits or d_bits
    banded = nonzero.select("doc_id", "vector", F.posexplode(simhash_band_keys("vector", dim, bands, bits, seed))
                            .alias("band", "band_key"))
    pairs = blocked_threshold_pairs(banded, threshold, ("band", "band_key"), block_rows)
    return pairs.groupBy("doc_a", "doc_b").agg(F.max("similarity").alias("similarity"))


def default_lists(n: int) -> tuple[int, int]:
    """Inverted lists and lists probed per query for ``n`` vectors.

    sqrt(n) lists at every size, so a query scans about n_probe x sqrt(n) vectors.
    """
    n_lists = max(1, math.ceil(math.sqrt(n)))
    n_probe = min(n_lists, max(8, math.ceil(math.sqrt(n_lists))))
    return n_lists, n_probe


def ivf_top_k(queries: DataFrame, candidates: DataFrame, n_lists: int | None = None, n_probe: int | None = None,
              seed: int = 11, cand_block_rows: int = 20000) -> DataFrame:
    """Approximate top-k cosine neighbours, per embedding model.

    ``queries``: ``(model, query_id, q_vector, k)``; ``candidates``:
    ``(model, doc_id, vector)``.  For each model, KMeans on the unit-length
    candidates, or on a sample of about ``FIT_ROWS_PER_LIST`` for each list
    where there are more, gives ``n_lists`` centres (default about sqrt(n)); each
    candidate is filed under its nearest centre and each query scans its
    ``n_probe`` nearest lists.  All models are then searched in one tiled
    pass.  Returns ``(model, query_id, doc_id, similarity, rank)``.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    unit = candidates.select("model", "doc_id", "vector",
                             array_to_vector(scale_to_unit("vector", norm("vector"))).alias("features")).persist()
    sizes = {r["model"]: r["n"] for r in unit.groupBy("model").agg(F.count("*").alias("n")).collect()}
    filed_parts, centres = [], {}
    for model_name, n in sorted(sizes.items()):
        d_lists, d_probe = default_lists(n)
        lists = min(n_lists or d_lists, n)
        part = unit.where(F.col("model") == model_name)
        km = KMeans(k=lists, seed=seed, maxIter=10, tol=1e-4, initMode="random", featuresCol="features",
                    predictionCol="list_id").fit(part.sample(min(1.0, FIT_ROWS_PER_LIST * lists / n), seed))
        centres[model_name] = (np.stack([np.asarray(c, dtype=np.float64) for c in km.clusterCenters()]),
                               min(n_probe or d_probe, len(km.clusterCenters())))
        filed_parts.append(km.transform(part).select("model", "doc_id", "vector",
                                                     F.col("list_id").cast("int").alias("list_id")))
    if not filed_parts:
        unit.unpersist()
        return spark.createDataFrame([], "model string, query_id bigint, doc_id bigint, similarity double, rank int")
    filed = filed_parts[0]
    for p in filed_parts[1:]:
        filed = filed.unionByName(p)

    @F.pandas_udf("array<int>")
    def nearest_lists(model: pd.Series, v: pd.Series) -> pd.Series:
        out = []
        for m_name, vec in zip(model, v):
            if m_name not in centres:
                out.append(np.zeros(0, dtype=np.int32))
                continue
            c, probe = centres[m_name]
            x = np.asarray(vec, dtype=np.float64)
            nx = np.sqrt(x @ x)
            x = x / nx if nx > 0 else x
            d = ((c - x[None, :]) ** 2).sum(axis=1)
            out.append(np.argsort(d, kind="stable")[:probe].astype(np.int32))
        return pd.Series(out)

    probed = queries.select("model", "query_id", "q_vector", "k",
                            F.explode(nearest_lists("model", "q_vector")).alias("list_id"))
    local = blocked_top_k(probed, filed, ("model", "list_id"), cand_block_rows=cand_block_rows)
    merged = top_k_by_similarity(local.select("model", "query_id", "doc_id", "similarity"), 1 << 30,
                                 ("model", "query_id"))
    ks = queries.select("model", "query_id", "k")
    return merged.join(ks, ["model", "query_id"]).where(F.col("rank") <= F.col("k")).drop("k")
