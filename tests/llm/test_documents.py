"""Quality rules, URL filters, near duplicates, decontamination and the pipeline on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from wordmill.llm import decontamination, near_dedup, quality_rules, url_filters

COMMON = "the of and to in a is that for it as was with be by on".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(COMMON) if pick.random() < 0.4 else "".join(pick.choices("abcdefghijklm", k=6)) for _ in range(n))


def test_quality(spark):
    good = [prose(i, 300) for i in range(20)]
    noise = " ".join("#*$%" + w for w in prose(99, 300).split())
    lists = " | ".join(w for w in prose(98, 900).split() if w not in COMMON)
    docs = spark.createDataFrame([(t, "EN") for t in [*good, noise, lists, "", None, "one two three " * 40]], "text string, lang string")
    references = quality_rules.language_references(docs)
    rows = docs.select("text", quality_rules.quality_report("text", references).alias("q")).select("text", "q.*").collect()
    assert [r.kept for r in rows] == [True] * 20 + [False] * 5
    by_text = {r.text: r for r in rows}
    assert by_text[None].n_words == 0 and by_text["one two three " * 40].n_repeat_words == 120
    assert quality_rules.judge("a b\nc\nc\n \n", references)[:5] == (4, 4, 0, 1, 0)
    assert quality_rules.language_references(docs.limit(0)) == {}


def test_quality_of_languages_without_a_reference(spark):
    """Cyrillic prose made up of random words stays when its tag says so; repetition is still rejected."""
    pick = random.Random(1)
    other = " ".join("".join(pick.choices("абвгдежзиклмн", k=6)) for _ in range(200))
    english = [(prose(i, 300), "en") for i in range(20)]
    docs = spark.createDataFrame([*english, (other, "ru"), (other, "en-US"), (other, None), ("раз два три " * 40, "ru")], "text string, lang string")
    report = quality_rules.quality_report("text", quality_rules.language_references(spark.createDataFrame(english, "text string, lang string")), "lang")
    assert [r.kept for r in docs.select(report["kept"].alias("kept")).collect()] == [True] * 21 + [False] * 3


def test_urls(spark):
    labelled = [(f"http://{site}-{i}.example.org/p", blocked) for i in range(8) for site, blocked in (("casino-win", 1), ("city-news", 0), ("garden", 0), ("museum", 0))]
    weights = url_filters.train(spark.createDataFrame([*labelled, (None, 1)], "url string, blocked int"))
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com", "x.net/es/", None,
            "ftp://b.net/es/1#t", "http://casino-win.example.net/q", "http://old-museum.example.net/q", "http://notexample.com/en/2"]
    judged = url_filters.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), {
        "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}, weights)
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged.collect()] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.net", "/es/1", "net/es/", "block"),
        ("casino-win.example.net", "/q", None, "block"), ("old-museum.example.net", "/q", None, "allow"), ("notexample.com", "/en/2", "com/", "allow")]


@pytest.mark.parametrize("max_bucket", [2000, 4])
def test_near_duplicates(spark, max_bucket):
    family = prose(1, 200).split()
    rows = [(50 - i, " ".join([*family[:190 + i % 10], f"end{i}"])) for i in range(12)]
    rows += [(100 + i, prose(100 + i, 120)) for i in range(10)] + [(200, rows[0][1]), (201, prose(100, 120)), (201, prose(100, 120))]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "two words"), (304, "two words"), (None, prose(100, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.class_id or 0) for r in near_dedup.near_duplicate_classes(docs, max_bucket=max_bucket).collect())
    want = [(i, 39) for i in range(39, 51)] + [(100 + i, 100 + i) for i in range(10)] + [(200, 39), (201, 100), (201, 100)]
    assert got == sorted(want + [(300, 300), (301, 301), (302, 302), (303, 303), (304, 303), (0, 0)])


def test_near_duplicates_on_a_template(spark):
    template = prose(1, 200)
    rows = [(0, f"{template} {prose(999, 20)}")]
    for i in range(1, 150):
        own = prose(1000 + i, 20)
        rows += [(i, f"{template} {own}"), (200 + i, f"{template} {own} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs, max_bucket=20).collect()}
    assert got == {i: i % 200 for i, _ in rows}


def test_benchmark_items(spark):
    item, other = prose(7, 40), prose(8, 25)
    docs = spark.createDataFrame([(1, prose(1, 90) + "\n" + item.upper() + " " + prose(2, 30)), (2, prose(3, 200)), (3, None), (4, ""),
                                  (5, prose(4, 20) + " " + " ".join(item.split()[1:]) + " end"), (6, " ".join(other.split()[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, other), (12, "too short"), (13, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, round(r.similarity, 3)) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 10): (90, 40, 1.0), (5, 10): (19, 40, round(35 / 37, 3))}
    assert decontamination.find_items(docs, items.limit(0)).count() == decontamination.find_items(docs.limit(0), items).count() == 0


def test_near_copy_of_a_repeated_benchmark_item(spark):
    words = prose(7, 60).split()
    copy = " ".join([*words[:30], "changed", *words[31:]])
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {copy} {prose(2, 30)}")], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(words)) for i in range(3)], "item_id long, text string")
    found = {r.item_id: (r.first_word, round(r.similarity, 3)) for r in decontamination.find_items(docs, items).collect()}
    assert found == {i: (50, round(51 / 61, 3)) for i in range(3)}


def similarity(window, item, weight):
    """Weighted Jaccard similarity of the shingles of two word lists."""
    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))

    here, there = shingles(window), shingles(item)
    average = sum(n * weight[s] for s, n in there.items()) / sum(there.values())
    both = here | there
    return sum(min(here[s], there[s]) * weight.get(s, 0) for s in both) / sum(n * weight.get(s, average) for s, n in both.items())


def test_benchmark_items_against_all_windows(spark):
    """Edited copies of made-up items that share an opening, in documents that share it too."""
    pick = random.Random(3)
    opening = prose(500, 8)
    items = {i: f"{opening} {prose(600 + i, 20 + 4 * i)}".split() for i in range(12)} | {50: ["only", "three", "words"]}
    rows = {}
    for i in range(60):
        copy = list(items[i % 12])
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(copy))
            copy[at:at + pick.randrange(2)] = [["changed"], []][pick.randrange(2)]
        rows[i] = [*prose(700 + i, pick.randrange(30)).split(), *copy, *prose(800 + i, pick.randrange(30)).split()]
    rows |= {100 + i: f"{opening} {prose(900 + i, 40)}".split() for i in range(20)} | {200: "here only three words stand".split()}
    held = Counter(s for words in items.values() for s in {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))})
    weight = {s: 1 / n for s, n in held.items()}
    anywhere, aligned = set(), {}
    for d, words in rows.items():
        for i, item in items.items():
            scores = [similarity(words[a:a + len(item)], item, weight) for a in range(len(words))]
            if max(scores) >= 0.8:
                anywhere.add((d, i))
                # the best window that has one shingle where the item has it
                aligned[d, i] = round(max(scores[max(a, 0)] for a in range(-len(item), len(words)) if any(
                    words[max(a + j, 0):a + j + 5][:len(item)] == item[j:j + 5] for j in range(max(len(item) - 4, 1)))), 6)
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in rows.items()], "doc_id int, text string")
    given = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in decontamination.find_items(docs, given).collect()}
    assert set(got) == anywhere and got == aligned
    assert len(got) > 30 and (200, 50) in got


def test_benchmark_items_in_documents_without_id(spark):
    item = prose(7, 40)
    docs = spark.createDataFrame([(None, f"so {item}", 1), (None, prose(8, 60), 2), (3, item, 3), (4, None, 4), (None, None, 5), (6, "of the", 6)],
                                 "doc_id long, text string, n_words long")
    items = spark.createDataFrame([(1, item), (1, item), (2, "of the")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in decontamination.find_items(docs, items).where("item_id = 1").collect()) == [(0, 1), (3, 1)]
    kept = decontamination.without_items(docs, items)
    assert kept.columns == docs.columns and sorted(r.n_words for r in kept.collect()) == [2, 4, 5, 6]


def test_pipeline_stages(spark, tmp_path):
    item, base = prose(7, 40), prose(20, 150)
    texts = [prose(30 + i, 200) for i in range(8)] + [base, base, base + " end", prose(40, 80) + " " + item, "short", None, prose(41, 90) + " mail me@mail.example.org"]
    columns = "doc_id long, text string, lang string, source string, n_chars long, extra string"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), None) for i, t in enumerate(texts)], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert kept["quality rules"] == [*range(12), 14]
    assert kept["near duplicates"] == [*range(9), 11, 14]
    assert kept["benchmark decontamination"] == kept["personal data"] == [*range(9), 14]
    assert docs.where("doc_id = 14").head().text.endswith("mail <EMAIL>")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in result.collect()) == [*range(9), 14]
