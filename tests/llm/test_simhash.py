"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from wordmill.llm.simhash import GrayIndex, fingerprint, simhash_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(prints):
    """Component of every position: the smallest position reachable over links of at most four bits."""
    component = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def chained_prints(pick, n):
    """Fingerprints made up as random ones and short walks away from them."""
    prints = []
    while len(prints) < n:
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 1, 2, 30])):
            prints.append(value)
            for bit in pick.sample(range(64), pick.choice([1, 3, 4, 5])):
                value ^= 1 << bit
    return prints[:n]


def test_index_finds_every_link_within_buckets():
    pick = random.Random(3)
    prints = chained_prints(pick, 700)
    buckets = np.array([pick.randrange(3) for _ in prints])
    index = GrayIndex(buckets, np.array(prints, np.uint64))
    root = index.components()
    for bucket in range(3):
        members = np.flatnonzero(buckets[index.order] == bucket)
        want = expected_components([int(p) for p in index.prints[members]])
        assert root[members].tolist() == [members[c] for c in want]


@pytest.mark.parametrize("most", [1 << 16, 8])  # 8: nearly every bucket is cut into ranges
def test_components(spark, most):
    pick = random.Random(11)
    words = [f"W{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "É", "é"]
    for _ in range(25):
        base = pick.choices(words, k=300)
        for _ in range(5):
            texts.append(" ".join(base))
            base = list(base)
            base[pick.randrange(300)] = pick.choice(words)
    rows = [(5000 - 3 * i, text) for i, text in enumerate(texts)] + [(5000, "one"), (None, texts[9]), (None, "nowhere else to be found")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "1 as print", "2 as bucket")
    got = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash_components(docs, most, text="body").collect()), key=repr)
    prints = [plain_fingerprint(text) for _, text in rows]
    component = expected_components(prints)
    smallest = {c: min((rows[i][0] for i in range(len(rows)) if component[i] == c and rows[i][0] is not None), default=None) for c in set(component)}
    assert got == sorted(((row[0], p, smallest[c]) for row, p, c in zip(rows, prints, component)), key=repr)


def test_long_text_and_empty_table(spark):
    text = " ".join(f"w{i % 977}" for i in range(90_000))
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
