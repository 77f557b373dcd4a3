"""Byte and word de-duplication against plain loops over small documents."""

from __future__ import annotations

import random

import pytest

from wordmill.llm.substring_dedup import remove_repeated_passages
from wordmill.llm.suffix_dedup import remove_repeated_bytes


def expected(tokens_by_doc, width):
    """Removed tokens by row: those in a window that starts in a document with a smaller id."""
    first = {}
    for doc, tokens in tokens_by_doc:
        for i in range(len(tokens) - width + 1):
            window = tuple(tokens[i:i + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, tokens in tokens_by_doc:
        gone = [False] * len(tokens)
        for i in range(len(tokens) - width + 1):
            if first[tuple(tokens[i:i + width])] < doc:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    passage = " ".join(pick.choices(words, k=40))
    texts = [" ".join(pick.choices(words, k=60)) + f"\n{passage} " + " ".join(pick.choices(words, k=20)) for _ in range(12)]
    texts += [texts[0], texts[3][:-1], passage, "ab " * 200, "ab " * 150, "x" * 500, "x" * 200, "", None, "  \n", "short"]
    return [(100 - i, text) for i, text in enumerate(texts)] + [(100, texts[0])]  # the last row repeats one


def test_bytes(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in remove_repeated_bytes(docs).collect())
    tokens = [(doc, (text or "").encode()) for doc, text in rows]
    want = sorted((doc, len(t), bytes(b for b, g in zip(t, gone) if not g), sum(gone)) for (doc, t), gone in zip(tokens, expected(tokens, 50)))
    assert got == want


def test_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect())
    tokens = [(doc, (text or "").split()) for doc, text in rows]
    want = sorted((doc, len(t), sum(gone), " ".join(w for w, g in zip(t, gone) if not g)) for (doc, t), gone in zip(tokens, expected(tokens, 13)))
    assert got == want


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string, kept string")
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == 0
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()} == {7: 0, None: 30}  # no id: the last document


def test_periodic_text_in_another_phase(spark):
    """Runs with the same windows in another order are told apart."""
    letters, words = "ABC" * 40, ["red", "green", "blue"] * 20
    rows = [(0, letters[:50]), (1, letters[1:59]), (2, letters[:58]), (3, letters[2:70])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_bytes(docs).collect()}
    gone = expected([(d, t) for d, t in rows], 50)
    assert got == {d: "".join(c for c, g in zip(t, cut) if not g) for (d, t), cut in zip(rows, gone)}

    rows = [(0, words[:13]), (1, words[1:20]), (2, words[:20]), (3, words[2:31])]
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in rows], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in remove_repeated_passages(docs).collect()}
    gone = expected(rows, 13)
    assert got == {d: " ".join(w for w, g in zip(t, cut) if not g) for (d, t), cut in zip(rows, gone)}
