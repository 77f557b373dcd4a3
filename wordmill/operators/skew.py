"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000  # a key is frequent when it holds more than one row in this many


def join_spread(rows: DataFrame, table: DataFrame, on: str, spread_by: str, how: str = "inner", share: int = SHARE) -> DataFrame:
    """``rows`` joined to ``table`` on the column ``on``, with frequent keys dealt to several tasks.

    A key with more than ``1 / share`` of the rows is cut into parts of about
    that size by a hash of ``spread_by``, and its table rows are repeated once
    per part.  There can be no more than ``share`` such keys, so their list is
    broadcast, and the parts add at most ``2 * share`` copies of table rows with
    a unique key.  Rows with a null key match nothing and are dealt evenly.

    ``rows`` is read three times: write it first if it is costly to compute.
    ``how`` is ``inner`` or ``left``.
    """
    total = rows.count()
    frequent = rows.where(F.col(on).isNotNull()).groupBy(on).agg(F.count("*").alias("__n")).where(F.col("__n") * share > total)
    parts = F.broadcast(frequent.select(on, F.ceil(F.col("__n") * share / F.lit(max(total, 1))).cast("int").alias("__parts")))
    n_parts = F.when(F.col(on).isNull(), share).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = rows.join(parts, on, "left").withColumn("__part", F.pmod(F.xxhash64(spread_by), n_parts).cast("int"))
    copied = table.join(parts, on, "left").withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)))
    return dealt.drop("__parts").join(copied.drop("__parts"), [on, "__part"], how).drop("__part")
