"""Benchmark decontamination: documents that contain benchmark items.

An item is found where an *item-sized window* of a document, as many
consecutive words as the item has, is similar to it.  Everything is built from
DataFrame functions:

1. a window at least ``threshold`` similar to an item holds one of the item's
   *marks*: its rarest shingles, just enough of them to make up more than
   ``1 - threshold`` of its weight.  Only documents with a mark are read on, so
   a phrase that many items share brings nothing together;
2. around each mark, windows are laid where the document and that item have a
   shingle in the same position;
3. each window and each item gets a 64-bit SimHash of its words.  The bits are
   cut into ``RADIUS + 1`` blocks.  Fingerprints that differ in at most
   ``RADIUS`` bits agree on one block at least, so a join on item and block
   finds all of them;
4. the weighted Jaccard similarity of the shingles decides.  A shingle weighs
   its count, divided by the number of different item texts that hold it.  One
   that no item holds weighs as much as the item's average shingle, so that an
   edit costs the same whether or not other items resemble this one.

Words are lower-cased runs of characters other than ASCII white space.  A
shingle is five words; an item of fewer words is one shingle.  Null or empty
texts match nothing.  Rows with the same ``doc_id`` are one document, and so
are rows without an id that have the same text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import materialize

SHINGLE = 5
THRESHOLD = 0.8
RADIUS = 16  # edited copies that are 0.8 similar differ in 14 bits at most, in 4 to 6 on average
MAX_BROADCAST_SHINGLES = 2_000_000
LANES = 16  # counters of 16 bits in a long, one long for every sixteenth bit
LANE_MASK = 0x0001000100010001


def words_of(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def once(value: Column | str, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    Inside a lambda, the optimizer may put the whole expression in place of a
    column, and the text would be split again for every word.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles_of(words: Column | str, width: Column | int = SHINGLE) -> Column:
    """Hashes of every ``width`` consecutive words of an array column; fewer words have one hash."""
    def hashes(given: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(given) - width + 1, F.lit(1)))
        return F.when(F.size(given) > 0, F.transform(firsts, lambda i: F.xxhash64(F.slice(given, i, width))))

    return F.coalesce(once(words, hashes), F.array().cast("array<bigint>"))


def simhash(words: str) -> Column:
    """64-bit SimHash of an array of at most 65,535 words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def votes_of(lane: int) -> Column:
        shifted = F.transform(hashes, lambda h: F.shiftrightunsigned(h, lane).bitwiseAND(F.lit(LANE_MASK)))
        return F.aggregate(shifted, F.lit(0).cast("long"), lambda total, votes: total + votes)

    bits = []
    for lane in range(LANES):
        votes = votes_of(lane)
        for j in range(4):
            won = F.shiftrightunsigned(votes, 16 * j).bitwiseAND(F.lit(0xFFFF)) * 2 > F.size(words)
            bits.append(F.shiftleft(won.cast("long"), 16 * j + lane))
    return reduce(Column.bitwiseOR, bits)


def blocks_of(fingerprint: str, radius: int) -> Column:
    """One row for each of ``radius + 1`` blocks of the fingerprint's bits."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])))))


def _key(doc_id: str, text: str) -> tuple[Column, Column]:
    """What tells documents apart: the id or, without one, a hash of the text; and whether there is an id."""
    return F.coalesce(doc_id, F.xxhash64(text)).alias("__doc"), F.col(doc_id).isNotNull().alias("__named")


def _marks(texts: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """``(shingle, text_id, n_words, offset)``: the rarest shingles of each item text.

    Without all of them, a window lacks more than ``1 - threshold`` of the text's weight.
    """
    own = Window.partitionBy("text_id")
    before = own.orderBy(F.desc("weight"), "shingle", "offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = texts.select("text_id", "n_words", F.posexplode("item_shingles").alias("offset", "shingle")).join(weights, "shingle")
    ranked = placed.withColumn("lighter", F.coalesce(F.sum("weight").over(before), F.lit(0.0))).withColumn("all", F.sum("weight").over(own))
    return ranked.where(F.col("lighter") <= F.col("all") * (1 - threshold + 1e-9)).select("shingle", "text_id", "n_words", "offset")


def _windows(given: DataFrame, texts: DataFrame, marks: DataFrame, threshold: float) -> DataFrame:
    """``(__doc, __named, text_id, n_words, first_word, words, shingles)``: windows around the marks that documents hold."""
    short = [r.n_words for r in texts.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect()]
    held = reduce(DataFrame.unionByName, (
        given.select("__doc", "__named", F.posexplode(shingles_of("words", width)).alias("place", "shingle")) for width in (SHINGLE, *short)))
    # written, so that its size is known when the texts are joined to it
    hits = materialize(held.join(marks, "shingle").select(
        "__doc", "__named", "text_id", "n_words", (F.col("place") - F.col("offset")).alias("start")).distinct(), "benchmark-marks")

    # words before the window differ in position by no more than the edits that the threshold allows
    reach = F.ceil(F.col("n_words") * (1 - threshold)).cast("int") + 1
    begin = F.greatest(F.col("start") - reach, F.lit(0))
    regions = given.join(hits, ["__doc", "__named"]).select(
        "__doc", "__named", "text_id", "n_words", begin.alias("begin"), (F.col("start") - begin).alias("start"), reach.alias("reach"),
        F.slice("words", begin + 1, F.col("n_words") + 2 * reach).alias("words"))
    width = F.least("n_words", F.lit(SHINGLE))
    regions = regions.join(texts.select("text_id", "item_shingles"), "text_id").withColumn("shingles", shingles_of("words", width))
    shifts = F.transform("shingles", lambda s, i: F.when(
        F.array_contains("item_shingles", s), i - F.array_position("item_shingles", s).cast("int") + 1))
    laid = regions.withColumn("shift", F.explode(F.array_union(shifts, F.array("start"))))
    inside = (F.col("shift") <= 2 * F.col("reach")) & ((F.col("shift") >= 0) | (F.col("begin") == 0))
    shift = F.greatest("shift", F.lit(0))
    return laid.where(inside).select(
        "__doc", "__named", "text_id", "n_words", (F.col("begin") + shift).alias("first_word"),
        F.slice("words", shift + 1, F.col("n_words")).alias("words"),
        F.slice("shingles", shift + 1, F.col("n_words") - width + 1).alias("shingles")).dropDuplicates(["__doc", "__named", "text_id", "first_word"])


def _found(docs: DataFrame, items: DataFrame, threshold: float, radius: int, doc_id: str, text: str) -> DataFrame:
    """``(__doc, __named, item_id, first_word, n_words, similarity)``: the best window of each item in each document."""
    given = docs.select(*_key(doc_id, text), words_of(text).alias("words"))
    wanted = items.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0).withColumn("text_id", F.xxhash64("words"))
    texts = wanted.dropDuplicates(["text_id"]).select(
        "text_id", "words", F.size("words").alias("n_words"), shingles_of("words").alias("item_shingles"))
    weights = texts.select(F.explode(F.array_distinct("item_shingles")).alias("shingle")).groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    marks = _marks(texts, weights, threshold)
    if (texts.agg(F.sum(F.size("item_shingles"))).head()[0] or 0) <= MAX_BROADCAST_SHINGLES:
        marks, weights = F.broadcast(marks), F.broadcast(weights)

    marked = _windows(given, texts, marks, threshold).withColumn("print", simhash("words")).drop("words")
    known = texts.select("text_id", "item_shingles", simhash("words").alias("item_print"))
    pairs = marked.select("*", blocks_of("print", radius).alias("b")).select("*", "b.*").drop("b").join(
        known.select("*", blocks_of("item_print", radius).alias("b")).select("*", "b.*").drop("b"), ["text_id", "block", "bits"])
    near = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
    key = ["__doc", "__named", "text_id", "first_word", "n_words"]
    near = near.groupBy(*key).agg(F.any_value("shingles").alias("shingles"), F.any_value("item_shingles").alias("item_shingles"))

    sides = near.select(*key, F.explode(F.concat(
        F.transform("shingles", lambda s: F.struct(s.alias("shingle"), F.lit(1).alias("here"), F.lit(0).alias("there"))),
        F.transform("item_shingles", lambda s: F.struct(s.alias("shingle"), F.lit(0).alias("here"), F.lit(1).alias("there"))))).alias("s"))
    counts = sides.select(*key, "s.*").groupBy(*key, "shingle").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    average = F.sum(F.col("there") * F.col("weight")) / F.sum("there")
    foreign = F.sum(F.when(F.col("weight").isNull(), F.col("here")).otherwise(0))
    similar = counts.join(weights, "shingle", "left").groupBy(*key).agg(
        (F.sum(F.least("here", "there") * F.col("weight"))
         / (F.sum(F.greatest("here", "there") * F.col("weight")) + foreign * average)).alias("similarity"))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return similar.where(F.col("similarity") >= threshold).join(wanted.select("item_id", "text_id"), "text_id").groupBy(
        "__doc", "__named", "item_id").agg(best.alias("w")).select("__doc", "__named", "item_id", "w.*")


def find_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, radius: int = RADIUS,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)``: the best window of each item in each document.

    ``items`` has ``item_id`` and ``text``.  ``first_word`` counts from 0.
    """
    given_id = F.when(F.col("__named"), F.col("__doc")).cast(docs.schema[doc_id].dataType)
    return _found(docs, items, threshold, radius, doc_id, text).select(
        given_id.alias("doc_id"), "item_id", "first_word", "n_words", "similarity")


def without_items(docs: DataFrame, items: DataFrame, min_words: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no item of at least ``min_words`` words.

    A shorter item, such as a one-word answer, stands in many texts that have nothing to do with the benchmark.
    """
    long_enough = items.where(F.size(words_of("text")) >= min_words)
    found = _found(docs, long_enough, THRESHOLD, RADIUS, doc_id, text).select("__doc", "__named").distinct()
    keyed = docs.select("*", *_key(doc_id, text))
    return keyed.join(found, ["__doc", "__named"], "left_anti").select(*docs.columns)
