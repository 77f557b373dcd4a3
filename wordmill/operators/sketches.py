"""Bounded-memory summaries computed inside tasks and merged by Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import ship_package


def _misra_gries(capacity: int):
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["item"].dropna()
            total += len(words)
            counts = counts.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = int(counts.nlargest(capacity + 1).iloc[-1])
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": pd.array(list(counts.index) + [None], dtype="string"),
                            "count": np.append(counts.to_numpy(dtype=np.int64), total)})
    return summarize


def frequent_items(df: DataFrame, column: str, capacity: int = 4000) -> tuple[DataFrame, int]:
    """Misra-Gries heavy hitters of ``column``: ``(summary(item, estimate), total)``.

    Each partition keeps at most ``capacity`` counters (mergeable summaries,
    Agarwal et al., PODS 2012); Spark then adds the per-partition counters by
    item.  An item's estimate is at most ``total / (capacity + 1)`` below its
    true count.  The summary rows are bounded by partitions x capacity.
    """
    ship_package(df.sparkSession)
    # the per-partition summaries are small (partitions x capacity rows) and read twice
    per_part = df.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _misra_gries(capacity), "item string, count bigint").persist()
    total = per_part.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    summary = per_part.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.sum("count").alias("estimate")).withColumnRenamed("item", column)
    return summary, int(total)
