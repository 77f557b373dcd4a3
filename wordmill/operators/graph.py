"""Connected components of an undirected edge list with DataFrames.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
couple of aggregations and joins over the edge list, and the number of rounds
grows with log^2 of the component size rather than with its diameter.  The
edge list is checkpointed every round so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, without repeats or self loops."""
    return edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # connect every larger neighbour of u to the smallest node around u
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are canonical: v < u, so v is a smaller neighbour of u
    m = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(m, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select(F.col("u"), F.col("m").alias("v")))
    return _canonical(out)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: every node of an edge with the smallest node of its component."""
    current = _canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # in the final stars every node links to its component's smallest node
    both = current.select("u", "v").unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))
