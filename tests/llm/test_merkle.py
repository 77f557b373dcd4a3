"""The manifest's log, roots and proofs against trees built level by level."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wordmill.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha(*last[i:i + 2]) for i in range(0, len(last), 2)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        if i ^ 1 < len(level):
            out.append(level[i ^ 1])
        i //= 2
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 16, 21, 64, 100])
def test_places_in_the_log(n):
    leaves = [sha(str(i)) for i in range(n)]
    levels = levels_of(leaves)
    log = merkle.append_log([bytes.fromhex(x) for x in leaves], merkle.height(n))
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[merkle.place(level, i, n)].hex() for i in range(len(nodes))] == nodes


@pytest.mark.parametrize("tier", [12, 2])  # 2: blocks of four leaves, so trees have several tiers
def test_roots_and_proofs(spark, tier):
    pick = random.Random(9)
    rows = [(pick.choice([None, *range(500)]), pick.choice([None, "a", "é"]), pick.choice([None, "", "de", "en", "en", "zz"]), "x" * pick.randrange(9))
            for _ in range(150)] + [(7, "a", "only", None)] + [(8, "a", "en", "same")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "text")]
    given = docs.select("*", merkle.leaf_digest(*fields).alias("digest"), F.lit(1).alias("number"), F.lit("t").alias("tree"))
    proofs = merkle.prove(given, ["doc_id", "number"], group="lang", order="doc_id", digest="digest", tier=tier)
    found = proofs.select("*", merkle.folded_root("leaf", "path").alias("folded"), merkle.path_digest("path").alias("proof")).collect()
    assert len(found) == len(rows) and {r.number for r in found} == {1}

    trees = {}
    for row in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row[0]))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    forests = [levels_of([leaf for _, _, leaf, _ in sorted(trees[name], key=lambda x: x[:3])]) for name in names]
    top = levels_of([levels[-1][0] for levels in forests])
    want = [(key[3], key[2], levels[-1][0], top[-1][0], sha(*siblings(levels, i), *siblings(top, t)))
            for t, (name, levels) in enumerate(zip(names, forests)) for i, key in enumerate(sorted(trees[name], key=lambda x: x[:3]))]
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found], key=repr) == sorted(want, key=repr)
    assert {r.folded for r in found} == {top[-1][0]}


def test_changed_row_and_empty_table(spark):
    rows = spark.range(20).select("id", F.lit("x").alias("lang"), merkle.leaf_digest(F.col("id")).alias("leaf"), merkle.leaf_digest(F.col("id") + F.expr("int(id = 3)")).alias("found"))
    proofs = merkle.prove(rows, ["id", "found"], "lang", "id", "leaf")
    wrong = proofs.select("id", "root", merkle.folded_root("found", "path").alias("folded")).where("root != folded")
    assert [r.id for r in wrong.collect()] == [3]
    assert merkle.prove(rows.limit(0), ["id"], "lang", "id", "leaf").count() == 0
