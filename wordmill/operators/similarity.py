"""Cosine similarity search over stored document vectors.

* ``latest_vectors`` - one current vector per (model, doc_id)
* ``cosine_to_query`` - one query against every document (broadcast of one row)
* ``top_k_by_similarity`` - ranking by score rounded to 6 decimals, ties by id
* ``blocked_top_k`` - exact top-k for many queries at once
* ``blocked_threshold_pairs`` - every pair with cosine >= t

The many-to-many operators tile both sides into blocks of bounded size.
Spark shuffles the tiles so that each task holds one block pair and scores it
as a dense matrix product with NumPy; only the winning rows leave the task,
never the full set of pairs.  A hot group (one model, one LSH bucket, one
inverted list) is cut into more tiles instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.vectors import cosine, dot, norm
from wordmill.session import materialize, ship_package


# --- current vectors --------------------------------------------------------------

def latest_vectors(doc_vectors: DataFrame, model: str | None = None, width: int = 100) -> DataFrame:
    """``(model, doc_id, vector)``: the vector with the latest ``made_at`` per (model, doc_id).

    A document is left out when that vector is null, not ``width`` wide or
    has an element that is null or not finite, or when rows tied on the latest ``made_at`` disagree.  One aggregation (with
    map-side partial aggregation, so a hot key costs no more than any other)
    keeps both the largest and the smallest vector at the latest time; they
    are equal exactly when the tied rows agree.
    """
    df = doc_vectors if model is None else doc_vectors.where(F.col("model") == model)
    agg = df.groupBy("model", "doc_id").agg(
        F.max(F.struct(F.col("made_at"), F.col("vector"))).alias("hi"),
        F.min(F.struct((-F.unix_micros("made_at")).alias("t"), F.col("vector"))).alias("lo"),
    )
    return agg.where(
        F.col("hi.vector").isNotNull()
        & F.col("lo.vector").isNotNull()
        & (F.col("hi.vector") == F.col("lo.vector"))
        & (F.size("hi.vector") == width)
        & F.forall("hi.vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    ).select("model", "doc_id", F.col("hi.vector").alias("vector"))


# --- bounds of a tile ---------------------------------------------------------------

CELLS = 1 << 22  # scores that a task holds at once
PAIRS_AT_ONCE = 1 << 16
ROUGH = 1e-4  # more than single precision can change a cosine
TILES = 8  # a side is cut into tiles of the given size up to so many, then into larger ones
GROWTH = 5  # by how much tiles grow at most
QUERY_GROWTH = 75  # tiles of queries start smaller
TILE_PAIRS = 48  # tasks of a search before its tiles are full
CANDIDATE_GROWTH = 10


# --- one query ------------------------------------------------------------------------

def cosine_to_query(vectors: DataFrame, query_id: int, id_col: str = "doc_id", vec_col: str = "vector") -> DataFrame:
    """``(query_id, doc_id, similarity)`` of one query vector against every other vector.

    The query row is joined to every candidate through a broadcast of that
    single row; norms are computed once per vector, in double.
    """
    with_norm = vectors.select(F.col(id_col).alias("doc_id"), F.col(vec_col).alias("vector"),
                               norm(vec_col).alias("d_norm"))
    query = with_norm.where(F.col("doc_id") == F.lit(query_id)).select(
        F.col("doc_id").alias("query_id"), F.col("vector").alias("q_vector"), F.col("d_norm").alias("q_norm"))
    cands = with_norm.where(F.col("doc_id") != F.lit(query_id)).withColumn("query_id", F.lit(query_id).cast("bigint"))
    joined = cands.join(F.broadcast(query), "query_id")
    return joined.select(
        "query_id", "doc_id", cosine(dot("vector", "q_vector"), F.col("d_norm"), F.col("q_norm")).alias("similarity"))


def top_k_by_similarity(scored: DataFrame, k: int, group: tuple[str, ...] = (), digits: int = 6) -> DataFrame:
    """Keep the best ``k`` rows (per group) by similarity rounded to ``digits`` desc, then doc_id.

    Adds ``rank`` from 1.  Without a group this is a distributed top-k
    (``TakeOrderedAndProject``); with one, Spark limits each group inside
    every partition before the window's shuffle.
    """
    order = [F.round("similarity", digits).desc(), F.col("doc_id").asc()]
    if not group:
        best = scored.orderBy(*order).limit(k)
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# --- tiling ---------------------------------------------------------------------------------

def n_tiles(rows: Column, rows_per_block: int, growth: int = GROWTH) -> Column:
    """Tiles for so many rows.

    Every tile of one side is sent to all tiles of the other, so many small
    tiles would multiply what is shuffled; few are enough to keep tasks busy.
    """
    return F.greatest(F.lit(1), F.least(F.ceil(rows / rows_per_block), F.greatest(
        F.lit(TILES), F.ceil(rows / (growth * rows_per_block))))).cast("int")


def search_tiles(candidates: Column, queries: Column, cand_block_rows: int, query_block_rows: int) -> tuple[Column, Column]:
    """Tiles of candidates and of queries for a search over so many rows.

    Candidates are copied once per tile of queries and queries once per tile
    of candidates.  The larger side therefore gets more tiles, which copies
    the fewest rows for about ``TILE_PAIRS`` tasks, or for fewer while tiles
    of the given numbers of rows make fewer.  Tiles hold the given number of
    rows or more, up to ``CANDIDATE_GROWTH`` and ``QUERY_GROWTH`` times as many.
    """
    def between(n: Column, rows: Column, block: int, growth: int) -> Column:
        return F.greatest(F.lit(1), F.ceil(rows / (growth * block)), F.least(F.ceil(rows / block), n)).cast("int")

    tasks = F.least(F.lit(TILE_PAIRS), F.ceil(candidates / cand_block_rows) * F.ceil(queries / query_block_rows))
    n_queries = between(F.round(F.sqrt(tasks * queries / F.greatest(candidates, F.lit(1)))), queries, query_block_rows, QUERY_GROWTH)
    return between(F.ceil(tasks / n_queries), candidates, cand_block_rows, CANDIDATE_GROWTH), n_queries


def _stack(values) -> np.ndarray:
    out = np.empty((len(values), len(values[0]) if len(values) else 0))
    for i, v in enumerate(values):
        out[i] = v
    return out


class Side(NamedTuple):
    """One side of a tile: ids, vectors, their lengths, and the vectors scaled to length one in single precision."""

    ids: np.ndarray
    rows: np.ndarray
    length: np.ndarray
    rough: np.ndarray

    def at(self, places) -> Side:
        return Side(*(values[places] for values in self))


def _side(ids: np.ndarray, rows: np.ndarray) -> Side:
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))
    rough = np.empty(rows.shape, np.float32)
    np.divide(rows, np.where(length == 0, 1, length)[:, None], out=rough, casting="same_kind")
    return Side(ids, rows, length, rough)


def _k_best(i: np.ndarray, j: np.ndarray, q: Side, c: Side, ks: np.ndarray, digits: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pairs (query ``i``, candidate ``j``) the ``k`` best of every query by (rounded cosine desc, id asc), with their cosine."""
    dots = np.concatenate([np.einsum("ij,ij->i", q.rows[i[at:at + PAIRS_AT_ONCE]], c.rows[j[at:at + PAIRS_AT_ONCE]], dtype=np.float64)
                           for at in range(0, len(i), PAIRS_AT_ONCE)] or [np.zeros(0)])
    lengths = q.length[i] * c.length[j]
    sims = np.where(lengths == 0, 0.0, dots / np.where(lengths == 0, 1.0, lengths))
    order = np.lexsort((c.ids[j], -np.round(sims, digits), i))
    i, j, sims = i[order], j[order], sims[order]
    best = np.arange(len(i)) - np.searchsorted(i, i) < ks[i]
    return i[best], j[best], sims[best]


def _nearest_in_tile(q: Side, ks: np.ndarray, c: Side, chunk: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, document and cosine of every query's ``k`` best candidates, never itself.

    ``chunk`` queries and some candidates at a time are compared in single
    precision; what may be among the best is settled in double.
    """
    for start in range(0, len(q.ids), chunk):
        wanted = int(ks[start:start + chunk].max()) + 1  # one may be the query itself
        width = max(CELLS // chunk, 2 * wanted)
        floor, i, j = -np.inf, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for first in range(0, len(c.ids), width):
            scores = q.rough[start:start + chunk] @ c.rough[first:first + width].T
            if scores.shape[1] >= wanted:
                floor = np.maximum(floor, np.partition(scores, -wanted, axis=1)[:, -wanted, None] - 2 * ROUGH)
            row, col = np.divmod(np.flatnonzero(scores >= floor), scores.shape[1])
            row, col = start + row, first + col
            other = q.ids[row] != c.ids[col]
            i, j = np.concatenate([i, row[other]]), np.concatenate([j, col[other]])
            if len(i) > PAIRS_AT_ONCE:
                i, j, _ = _k_best(i, j, q, c, ks)
        i, j, sims = _k_best(i, j, q, c, ks)
        yield q.ids[i], c.ids[j], sims


def _scan_clustered(keys: list[str], solve):
    """mapInPandas body: rows arrive clustered and sorted by ``keys``; call ``solve`` once per key
    and pass on the frames that it yields.

    Batches are buffered only until the key changes, so a task holds one
    tile's rows at a time, never its whole partition.
    """
    def scan(batches):
        pending = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if frame.empty:
                continue
            last = frame.iloc[-1][keys]
            is_last = np.ones(len(frame), dtype=bool)
            for c in keys:
                is_last &= (frame[c] == last[c]).to_numpy()
            pending = frame[is_last]
            done = frame[~is_last]
            if len(done):
                for _, tile in done.groupby(keys, sort=False, dropna=False):
                    yield from solve(tile)
        if pending is not None and len(pending):
            for _, tile in pending.groupby(keys, sort=False, dropna=False):
                yield from solve(tile)
    return scan


def blocked_top_k(queries: DataFrame, candidates: DataFrame, group: tuple[str, ...] = ("model",),
                  cand_block_rows: int = 20000, query_block_rows: int = 2000, chunk: int = 256, stored: bool = False) -> DataFrame:
    """Exact top-k cosine neighbours for many queries.

    ``queries``: ``(*group, query_id, q_vector, k)``, one row per query;
    ``candidates``: ``(*group, doc_id, vector)``.  A query never matches its
    own id.  Returns ``(*group, query_id, doc_id, similarity, rank)`` with at
    most ``k`` rows per query, ranked by similarity rounded to 6 decimals
    descending, ties by doc_id.

    Candidates are cut into tiles of ``cand_block_rows`` rows or more and
    queries into tiles of ``query_block_rows`` or more (``search_tiles``); every (query tile,
    candidate tile) pair of a group meets in one task, which keeps only its
    local top-k per query.  The local winners are then merged per query.

    ``stored`` says that both inputs are read from written tables as they are.
    """
    ship_package(candidates.sparkSession)
    g = list(group)
    if not stored:
        # both inputs feed a count and the tiles; write them once instead of computing them twice
        candidates = materialize(candidates.select(*g, "doc_id", "vector"), "topk-candidates")
        queries = materialize(queries.select(*g, "query_id", "q_vector", "k"), "topk-queries")
    if not g:
        # one group: tile counts are two numbers
        sizes = candidates.agg(F.count("*").alias("nc")).crossJoin(queries.agg(F.count("*").alias("nq")))
        n_c, n_q = sizes.select(*search_tiles(F.col("nc"), F.col("nq"), cand_block_rows, query_block_rows)).first()
        candidates = candidates.withColumn("scope", F.lit(0))
        queries = queries.withColumn("scope", F.lit(0))
        g = ["scope"]
        c_tiled = candidates.withColumn("n_cblocks", F.lit(n_c)).withColumn("n_qblocks", F.lit(n_q))
        q_tiled = queries.withColumn("n_cblocks", F.lit(n_c)).withColumn("n_qblocks", F.lit(n_q))
    else:
        sizes = candidates.groupBy(*g).agg(F.count("*").alias("nc")).join(queries.groupBy(*g).agg(F.count("*").alias("nq")), g)
        n_c, n_q = search_tiles(F.col("nc"), F.col("nq"), cand_block_rows, query_block_rows)
        # Spark knows the size of a written table: one row a group joins without a shuffle of the vectors by group
        tiles = materialize(sizes.select(*g, n_c.alias("n_cblocks"), n_q.alias("n_qblocks")), "topk-tiles")
        c_tiled = candidates.join(tiles, g)
        q_tiled = queries.join(tiles, g)
    cand = c_tiled.select(
        *g, "doc_id", "vector",
        F.pmod(F.xxhash64("doc_id"), F.col("n_cblocks")).cast("int").alias("cblock"),
        F.explode(F.sequence(F.lit(0), F.col("n_qblocks") - 1)).alias("qblock"),
    )
    qry = q_tiled.select(
        *g, "query_id", "q_vector", "k",
        F.pmod(F.xxhash64("query_id"), F.col("n_qblocks")).cast("int").alias("qblock"),
        F.explode(F.sequence(F.lit(0), F.col("n_cblocks") - 1)).alias("cblock"),
    )
    key_types = {f.name: f.dataType.simpleString() for f in cand.schema.fields if f.name in g}
    schema = ", ".join([f"{c} {key_types[c]}" for c in g] + ["query_id bigint", "doc_id bigint", "similarity double"])
    vec_type = cand.schema["vector"].dataType
    keys = g + ["qblock", "cblock"]
    # candidates (side 0) and queries (side 1) of a tile pair meet in one clustered run of rows
    both = cand.select(*keys, F.lit(0).alias("side"), F.col("doc_id").alias("id"), "vector",
                       F.lit(None).cast("int").alias("k")).unionByName(
        qry.select(*keys, F.lit(1).alias("side"), F.col("query_id").alias("id"),
                   F.col("q_vector").cast(vec_type).alias("vector"), F.col("k").cast("int").alias("k")))
    clustered = both.repartition(*[F.col(c) for c in keys]).sortWithinPartitions(*keys, "side")

    def solve(tile: pd.DataFrame):
        # a vector that is not finite is similar to none
        tile = tile[np.isfinite([v.sum(dtype=np.float64) for v in tile["vector"]])].sort_values("id")
        c_pdf, q_pdf = tile[tile["side"] == 0], tile[tile["side"] == 1]
        if c_pdf.empty or q_pdf.empty:
            return
        ks = q_pdf["k"].to_numpy(np.int64)
        most = ks.max() + 1  # one may be the query itself
        # of candidates that are equally near, those with the smallest ids are the best: of copies of a vector, and of all for a zero vector
        few = c_pdf[c_pdf.groupby([hash(v.tobytes()) for v in c_pdf["vector"]]).cumcount() < most]
        q, c, smallest = (_side(part["id"].to_numpy(np.int64), np.stack(part["vector"].values)) for part in (q_pdf, few, c_pdf[:most]))
        zero = q.length == 0
        found = [*_nearest_in_tile(q.at(~zero), ks[~zero], c, chunk), *_nearest_in_tile(q.at(zero), ks[zero], smallest, chunk)]
        out_q, out_d, out_s = zip(*found, strict=True)
        n = sum(len(x) for x in out_q)
        if n == 0:
            return
        first = tile.iloc[0]
        data = {c: pd.Series([first[c]] * n, dtype=object) for c in g}
        data["query_id"] = np.concatenate(out_q)
        data["doc_id"] = np.concatenate(out_d)
        data["similarity"] = np.concatenate(out_s)
        yield pd.DataFrame(data)

    local = clustered.mapInPandas(_scan_clustered(keys, solve), schema)
    ks = queries.select(*g, "query_id", "k")
    merged = top_k_by_similarity(local, 1 << 30, tuple(g + ["query_id"]))
    out = merged.join(ks, g + ["query_id"]).where(F.col("rank") <= F.col("k")).drop("k")
    return out.drop("scope") if group == () else out


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows / np.where(length == 0, 1, length)


def _near(a: np.ndarray, b: np.ndarray, rough_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and cosine of the unit rows with cosine >= ``threshold``: sought in single precision, settled in double."""
    ii, jj = np.nonzero(a.astype(np.float32) @ rough_b.T >= threshold - ROUGH)
    sims = np.concatenate([np.einsum("ij,ij->i", a[ii[i:i + PAIRS_AT_ONCE]], b[jj[i:i + PAIRS_AT_ONCE]])
                           for i in range(0, len(ii), PAIRS_AT_ONCE)] or [np.zeros(0)])
    keep = sims >= threshold
    return ii[keep], jj[keep], sims[keep]


def _pairs_in_tile(a_ids, a_mat, b_ids, b_mat, same: bool, threshold: float, forest: bool) -> Iterator[pd.DataFrame]:
    """Pairs of a tile, some rows of ``a`` at a time; with ``forest`` only those that join two trees."""
    ids, at = np.unique(np.concatenate([a_ids, b_ids]), return_inverse=True)
    at_a, at_b, tree = at[:len(a_ids)], at[len(a_ids):], np.arange(len(ids))
    a_mat, b_mat = _unit(a_mat), _unit(b_mat)
    rough_b, step = b_mat.astype(np.float32), max(1, CELLS // len(b_ids))
    for start in range(0, len(a_ids), step):
        ii, jj, sims = _near(a_mat[start:start + step], b_mat, rough_b, threshold)
        x, y = a_ids[start + ii], b_ids[jj]
        keep = np.flatnonzero(x < y if same else x != y)
        if forest and len(keep):
            joining = []
            for hits in np.split(keep, np.flatnonzero(np.diff(ii[keep])) + 1):
                own = tree[at_a[start + ii[hits[0]]]]
                others, first = np.unique(tree[at_b[jj[hits]]], return_index=True)
                joining.append(hits[first[others != own]])
                if (others != own).any():
                    tree[np.isin(tree, others)] = own
            keep = np.concatenate(joining)
        if len(keep):
            x, y = x[keep], y[keep]
            yield pd.DataFrame({"doc_a": np.minimum(x, y), "doc_b": np.maximum(x, y), "similarity": sims[keep]})


def blocked_threshold_pairs(vectors: DataFrame, threshold: float, group: tuple[str, ...] = (),
                            block_rows: int = 20000, forest: bool = False) -> DataFrame:
    """Every pair ``doc_a < doc_b`` within a group with cosine >= ``threshold``.

    With ``forest`` each tile returns only pairs that join rows not yet joined
    through others: fewer than its rows, with the same connected components.

    ``vectors``: ``(*group, doc_id, vector)``.  Zero vectors pair with
    nothing; groups of one row are dropped before any shuffle of vectors.
    Each group is cut into tiles of ``block_rows`` rows or more (``n_tiles``); a row of tile
    ``b`` is sent to the tile pairs ``(min(b, j), max(b, j))`` of its group,
    so every pair of rows meets in exactly one task, which emits only the
    pairs above the threshold.  Tiles are clustered by key and scanned in one
    pass per partition, so many small groups (LSH buckets) cost no per-group
    Python call.  A pair found in several groups is returned once per group.
    """
    ship_package(vectors.sparkSession)
    g = list(group)
    # the input feeds a count and the tiles; write it once instead of computing it twice
    vectors = materialize(vectors.select(*g, "doc_id", "vector"), "pair-input")
    if not g:
        n, n_blocks = vectors.agg(F.count("*"), n_tiles(F.count("*"), block_rows)).first()
        vectors = vectors.withColumn("scope", F.lit(0))
        g = ["scope"]
        counts_known = vectors.withColumn("n_blocks", F.lit(n_blocks))
        base = counts_known if n >= 2 else counts_known.limit(0)
    else:
        counts = vectors.groupBy(*g).agg(F.count("*").alias("n")).where(F.col("n") >= 2).select(
            *g, n_tiles(F.col("n"), block_rows).alias("n_blocks"))
        base = vectors.join(counts, g)
    tiled = base.select(
        *g, "doc_id", "vector",
        F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    ).select(F.xxhash64(*[F.col(c) for c in g]).alias("gkey"), *g, "doc_id", "vector", "block",
             F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    keys = ["gkey", *g, "lo", "hi"]
    clustered = tiled.repartition(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    out_schema = "doc_a bigint, doc_b bigint, similarity double"

    def solve(tile: pd.DataFrame):
        lo, hi = int(tile["lo"].iloc[0]), int(tile["hi"].iloc[0])
        a = tile[tile["block"] == lo]
        b = tile[tile["block"] == hi] if hi != lo else a
        if len(a) and len(b):
            yield from _pairs_in_tile(a["doc_id"].to_numpy(np.int64), _stack(a["vector"].values), b["doc_id"].to_numpy(np.int64),
                                      _stack(b["vector"].values), hi == lo, threshold, forest)

    return clustered.mapInPandas(_scan_clustered(keys, solve), out_schema)
