"""URL filters: listed rules first, a character n-gram classifier for the rest.

A rule is a host and a path, such as ``example.com/en/``; it fits its host and
all subdomains where the path starts with the rule's path, and the longest
fitting rule decides.  Every other address is judged by logistic regression on
hashed character n-grams of host and path, fitted on a small labelled table.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
end, with A-Z in lower case; the path runs from there to ``?``, ``#`` or the
end.  A null address, or one without ``://``, has an empty host and path, fits
no rule and is allowed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 1 << 16
MAX_TRAINING_ROWS = 20_000
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """Host of an address, or an empty string."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """Path of an address, or an empty string."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule that fits, or null; of equally long rules the first by name."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of three to five characters, host and path apart."""
    marked = (f"h^{host}$", f"p^{path}$")
    return np.array(sorted({
        zlib.crc32((text[0] + text[i:i + n]).encode()) % N_FEATURES
        for text in marked for n in (3, 4, 5) for i in range(1, len(text) - n + 1)
    }), np.int64)


def fit(labelled: pd.DataFrame, steps: int = 300, rate: float = 2.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression; the last one is the intercept.

    ``labelled`` has ``host``, ``path`` and ``blocked`` (0 or 1).
    """
    rows = [features(h, p) for h, p in zip(labelled["host"], labelled["path"])]
    weights = np.zeros(N_FEATURES + 1)
    if not rows:
        return weights
    target = labelled["blocked"].to_numpy(float)
    lengths = np.array([len(r) for r in rows])
    row_of, columns = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows)
    values = 1 / np.sqrt(np.maximum(lengths, 1))[row_of]
    for _ in range(steps):
        margin = np.bincount(row_of, values * weights[columns], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - target) / len(rows)
        gradient = np.bincount(columns, values * error[row_of], N_FEATURES)
        weights[:-1] -= rate * len(rows) ** 0.5 * (gradient + penalty * weights[:-1])
        weights[-1] -= rate * error.sum()
    return weights


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit the classifier on ``(url, blocked)`` rows; rows with a null are left out.

    At most ``max_rows`` rows are used, those with the smallest hashes of
    their address, so the choice does not depend on how the table is stored.
    """
    rows = labelled.select("url", F.col("blocked").cast("int").alias("blocked")).dropna()
    chosen = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows)
    return fit(chosen.select(host_of("url").alias("host"), path_of("url").alias("path"), "blocked").toPandas())


def block_probability(host: Column | str, path: Column | str, weights: np.ndarray) -> Column:
    """Probability that an address should be blocked, by the classifier."""

    @F.pandas_udf("double")
    def probability(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in columns:
            margins = [weights[-1] + weights[f].sum() / max(len(f), 1) ** 0.5
                       for f in map(features, hosts, paths)]
            yield pd.Series(1 / (1 + np.exp(-np.array(margins, float))))

    return probability(host, path)


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: np.ndarray, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``.

    ``rules`` maps each rule to ``allow`` or ``block``.  Columns of ``pages``
    with these names are replaced.
    """
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = parts.withColumns({
        "rule": fitting_rule(F.col("host"), F.col("path"), rules),
        "p_block": F.when(F.col("host") == "", 0.0).otherwise(block_probability("host", "path", weights)),
    })
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_method = F.when(F.col("p_block") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_method))
