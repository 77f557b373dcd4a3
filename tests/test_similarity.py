"""Cosine search, tiled top-k and threshold pairs against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from wordmill.functions.vectors import norm, scale_to_unit
from wordmill.operators import similarity as sim
from wordmill.operators.graph import connected_components


def _brute_cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))


def test_search_fixture(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [6.0, 8.0]), (4, [0.0, 1.0]),
            (5, [0.0, 0.0]), (6, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "doc_id bigint, vector array<double>")
    top = sim.top_k_by_similarity(sim.cosine_to_query(df, 0), 5).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in top] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert [round(r["similarity"], 9) for r in top] == [1.0, 0.6, 0.6, 0.0, 0.0]
    unit = df.select("doc_id", scale_to_unit("vector", norm("vector")).alias("u")).orderBy("doc_id").collect()
    assert unit[2]["u"] == pytest.approx([0.6, 0.8])
    assert unit[5]["u"] == [0.0, 0.0]


def _random_vectors(n, dim, seed, with_odd=True):
    rng = np.random.default_rng(seed)
    vecs = rng.standard_normal((n, dim))
    if with_odd:
        vecs[3] = 0.0                 # a zero vector
        vecs[5] = vecs[4] * 2.5        # same direction, other length
        vecs[7] = vecs[6]              # an exact copy
    return vecs


def test_blocked_top_k_matches_brute_force(spark):
    dim, n = 8, 120
    vecs = _random_vectors(n, dim, 1)
    groups = ["a" if i % 3 else "b" for i in range(n)]
    cands = spark.createDataFrame([(groups[i], i, vecs[i].tolist()) for i in range(n)],
                                  "model string, doc_id bigint, vector array<double>")
    qids = [0, 4, 6, 3, 10, 11, 30]
    ks = [5, 3, 1, 4, 200, 0, 2]
    queries = spark.createDataFrame([(groups[q], q, vecs[q].tolist(), k) for q, k in zip(qids, ks)],
                                    "model string, query_id bigint, q_vector array<double>, k int")
    # small tiles force several query and candidate tiles per group
    got = sim.blocked_top_k(queries, cands, ("model",), cand_block_rows=17, query_block_rows=2).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"], r["similarity"]))
    for q, k in zip(qids, ks):
        pool = [(round(_brute_cos(vecs[q], vecs[j]), 6), j) for j in range(n) if groups[j] == groups[q] and j != q]
        want = [j for _, j in sorted(pool, key=lambda x: (-x[0], x[1]))[:k]]
        have = [d for _, d, _ in sorted(by_q.get(q, []))]
        assert have == want, (q, have, want)
        for _, d, s in by_q.get(q, []):
            assert s == pytest.approx(_brute_cos(vecs[q], vecs[d]), abs=1e-12)


def test_top_k_with_many_equal_zero_and_broken_vectors(spark):
    vecs = np.random.default_rng(5).standard_normal((400, 6)).astype(np.float32)
    vecs[100:300], vecs[300:340], vecs[340, 2], vecs[341, 0] = vecs[0], 0, np.nan, np.inf
    vecs[342:380] = vecs[1] * (1 + np.arange(38)[:, None] * 1e-7)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "doc_id long, vector array<float>")
    queries = rows.selectExpr("doc_id query_id", "vector q_vector", "cast(doc_id % 7 as int) k")
    found = {}
    for r in sim.blocked_top_k(queries, rows, (), cand_block_rows=150).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.doc_id)
    fine = [i for i in range(400) if i not in (340, 341)]
    assert not {340, 341} & found.keys()
    for q in fine:
        near = [(-round(_brute_cos(vecs[q].astype(float), vecs[d].astype(float)), 6), d) for d in fine if d != q]
        assert found.get(q, []) == [d for _, d in sorted(near)[:q % 7]], q


def test_a_search_compares_vectors_in_little_memory():
    import tracemalloc
    rows = np.random.default_rng(8).standard_normal((30_000, 20)).astype(np.float32)
    side = sim._side(np.arange(30_000), rows)
    tracemalloc.start()
    found = list(sim._nearest_in_tile(side.at(slice(500)), np.full(500, 3), side, 256))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(ids) for ids, _, _ in found) == 1500 and peak < 60 << 20


def test_threshold_pairs_match_brute_force(spark):
    dim, n = 4, 90
    vecs = _random_vectors(n, dim, 2)
    df = spark.createDataFrame([(i, vecs[i].tolist()) for i in range(n)], "doc_id bigint, vector array<double>")
    t = 0.9
    got = {(r["doc_a"], r["doc_b"]): r["similarity"] for r in sim.blocked_threshold_pairs(df, t, block_rows=13).collect()}
    want = {(i, j) for i in range(n) for j in range(i + 1, n) if _brute_cos(vecs[i], vecs[j]) >= t}
    assert set(got) == want
    assert (4, 5) in got and (6, 7) in got
    assert all(3 not in pair for pair in got)


def test_latest_vectors_rules(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    v, w = [1.0] * 100, [2.0] * 100
    rows = [
        (1, "m", v, t0), (1, "m", w, t1),            # latest wins
        (2, "m", v, t1), (2, "m", w, t1),            # tied latest rows differ: left out
        (3, "m", v, t1), (3, "m", v, t1),            # tied latest rows agree
        (4, "m", None, t1), (4, "m", v, t0),         # latest is null: left out
        (5, "m", [1.0] * 99, t1),                    # wrong width
        (6, "m", v, t1), (6, "m", None, t1),         # tie of a vector and a null
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, model string, vector array<float>, made_at timestamp")
    got = {r["doc_id"]: list(r["vector"]) for r in sim.latest_vectors(df, "m").collect()}
    assert set(got) == {1, 3}
    assert got[1] == w


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 60, size=(45, 2))]
    edges += [(100 + i, 101 + i) for i in range(30)]  # a long chain
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    comps = {}
    for x in nodes:
        comps.setdefault(find(x), []).append(x)
    want = {x: min(members) for members in comps.values() for x in members}
    assert got == want


def test_forest_joins_the_same_rows_with_fewer_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 10))
    rows = [(i, (centres[i % 6] + 0.02 * rng.standard_normal(10)).tolist()) for i in range(300)]
    vectors = spark.createDataFrame(rows, "doc_id long, vector array<double>")
    pairs = sim.blocked_threshold_pairs(vectors, 0.95, block_rows=70)
    links = sim.blocked_threshold_pairs(vectors, 0.95, block_rows=70, forest=True).persist()
    n_tiles = 5 * 6 // 2
    assert links.count() < n_tiles * 140 < pairs.count()
    found = [{r.node: r.component for r in connected_components(e, "doc_a", "doc_b").collect()} for e in (pairs, links)]
    assert found[0] == found[1] and len(set(found[0].values())) == 6


def _store_vectors(spark, folder, rows):
    import datetime as dt
    made = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(d, m, v, made) for d, m, v in rows], "doc_id long, model string, vector array<double>, made_at timestamp"
                          ).write.parquet(f"{folder}/doc_vectors.parquet")


def test_tiles_grow_with_large_sides(spark):
    """All rows are copied once per tile of the other side, so their number must stay small."""
    rows = spark.createDataFrame([(n,) for n in (0, 20_000, 45_000, 450_000, 2_700_000)], "n long")
    assert [r[0] for r in rows.select(sim.n_tiles(rows.n, 20_000)).collect()] == [1, 1, 3, 8, 27]


def test_candidates_are_copied_to_few_tiles_of_queries(spark):
    rows = spark.createDataFrame([(n,) for n in (3_000, 60_000, 350_000, 1_000_000)], "n long")
    assert [r[0] for r in rows.select(sim.n_tiles(rows.n, 2000, sim.QUERY_GROWTH)).collect()] == [2, 8, 8, 8]


def test_a_search_copies_no_more_rows_in_proportion_when_both_sides_grow(spark):
    copied = []
    for candidates, queries in ((440_000, 65_000), (2_640_000, 390_000)):
        sizes = spark.createDataFrame([(candidates, queries)], "c long, q long")
        n_c, n_q = sizes.select(*sim.search_tiles(sizes.c, sizes.q, 20_000, 2000)).first()
        assert n_c * n_q >= 32 and candidates / n_c <= 200_000 and queries / n_q <= 150_000
        copied.append(candidates * n_q + queries * n_c)
    assert copied[1] <= 6 * copied[0] < 6 * 8 * (440_000 + 65_000)


def test_a_search_of_few_tiles_copies_the_smaller_side(spark):
    sizes = spark.createDataFrame([(44_000, 5_700), (5_700, 44_000), (900, 0), (4_400, 600)], "c long, q long")
    tiles = [tuple(r) for r in sizes.select(*sim.search_tiles(sizes.c, sizes.q, 20_000, 2000)).collect()]
    assert tiles[0] == (3, 1) and tiles[1][0] == 1 < tiles[1][1] and tiles[2:] == [(1, 1), (1, 1)]


def test_pairs_of_a_tile_need_little_memory():
    import tracemalloc
    rows = np.random.default_rng(8).standard_normal((6000, 20))
    rows[5999] = 2 * rows[17]
    ids = np.arange(6000)
    tracemalloc.start()
    found = list(sim._pairs_in_tile(ids, rows, ids, rows, True, 0.999, False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [tuple(r) for frame in found for r in frame[["doc_a", "doc_b"]].to_numpy()] == [(17, 5999)]
    assert peak < 50 << 20
