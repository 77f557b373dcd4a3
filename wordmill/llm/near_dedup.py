"""Near-duplicate classes by consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles (a shorter text is one
shingle).  Improved consistent weighted sampling draws shingles so that two
texts draw the same one with a probability equal to their weighted Jaccard
similarity.  Texts that agree on all draws of a band meet in a bucket, where
their exact weighted Jaccard similarity decides.  Texts linked directly or
through others form a class, named by its smallest document id.

How it stays bounded:

* exact copies are folded into one representative before anything else, and
  each copy is joined back by digest and salt, so no group of copies is one key;
* buckets that hold the same texts are compared once, and a bucket reports a
  spanning forest, never all its pairs;
* a bucket with more than ``MAX_BUCKET`` texts is split by the keys of the
  other bands (similar texts share most of them); what is still larger agrees
  on nearly every draw and is dealt into parts that share the smallest id.
  That links most of a large family at linear cost;
* texts of such buckets that are still in different classes then meet on their
  rarest shingles.  Two texts of the wanted similarity always share one of
  these, so no pair is lost, while texts that share only a template seldom meet;
* document frequencies are counted in ``2**20`` hash slots, so their table has
  a fixed size for any number of texts.

Weights grow with the logarithm of a shingle's count and with the fourth root
of its inverse document frequency.  The root keeps a text's similarity to its
copies nearly the same in a family of two and in a family of thousands.

A text without words (null, empty or blank) is alone in its class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.hashing import U64, combined, mixed, rolling, slices, text_bytes, word_hashes, word_spans
from wordmill.llm.workers import prepare_workers
from wordmill.operators.graph import connected_components
from wordmill.session import materialize, shared_dir

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 8, 3
SLOTS = 1 << 20
CHUNK = 1 << 10
MAX_BUCKET = 2000
SALTS = 32
SLICE_BYTES = 1 << 17

_RANDOM = np.random.default_rng(20110713)
SEEDS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=U64)
GAMMA = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
LOG_GAMMA = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit shingle hashes of some texts, repeats included, and the text each belongs to."""
    first, end, offsets = word_spans(data, bounds)
    words = word_hashes(data, first, end)
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    grams = rolling(words, SHINGLE)
    whole = text[:len(grams)] == text[SHINGLE - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    shorts = np.array([combined(words[offsets[i]:offsets[i + 1]], np.arange(counts[i], dtype=U64)).sum() for i in short], U64)
    return np.concatenate([grams[whole], shorts]).astype(np.uint32), np.concatenate([text[:len(grams)][whole], short])


def weighted(hashes: np.ndarray, text: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text, with their weights."""
    pairs, counts = np.unique(text.astype(U64) << U64(32) | hashes, return_counts=True)
    found = pairs.astype(np.uint32)
    return found, (pairs >> U64(32)).astype(np.int64), (1 + np.log(counts, dtype=np.float32)) * idf[found % SLOTS]


def _slices(batch: pa.RecordBatch):
    data, bounds = text_bytes(batch["text"])
    for a, b in slices(bounds, SLICE_BYTES):
        yield a, b, data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        for a, b, data, bounds in _slices(batch):
            hashes, text = shingles(data, bounds)
            slots = np.unique(text * SLOTS + hashes % SLOTS) % SLOTS
            table[:-1] += np.bincount(slots, minlength=SLOTS)
            table[-1] += b - a
    chunks = [table[i:i + CHUNK].tobytes() for i in range(0, SLOTS + 1, CHUNK)]
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(len(chunks)), pa.int32()), "counts": pa.array(chunks, pa.binary())})


def _summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for counts in batch["counts"]:
            counts = np.frombuffer(counts.as_py(), np.int64)
            total = counts if total is None else total + counts
    yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Damped inverse document frequency of every hash slot, over all texts (a table of fixed size)."""
    schema = "chunk int, counts binary"
    chunks = docs.select("text").mapInArrow(_counted, schema).groupBy("chunk").applyInArrow(_summed, schema).collect()
    table = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(chunks)] or [np.zeros(SLOTS + 1, np.int64)])
    return ((1 + np.log((table[-1] + 1) / (table[:-1] + 1))) ** 0.25).astype(np.float32)


def sample(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Band keys (texts x bands) by improved consistent weighted sampling; ``text`` is sorted."""
    keys = np.zeros((n_texts, BANDS), U64)
    if not len(text):
        return keys
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    owners, sizes = text[begin], np.diff(np.append(begin, len(text)))
    log_weights, wide = np.log(weights), hashes.astype(U64)
    for k, seed in enumerate(SEEDS):
        bits = mixed(mixed(wide + seed))
        r = GAMMA[bits & U64(0xFFFF)]
        shift = (bits >> U64(32)).astype(np.float32) * np.float32(2**-32)
        step = np.floor(log_weights / r + shift)
        score = LOG_GAMMA[bits >> U64(16) & U64(0xFFFF)] - r * (step - shift + 1)
        best = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, begin), sizes))
        drawn = best[np.searchsorted(best, begin)]
        draw = combined(wide[drawn], step[drawn].astype(np.int64).astype(U64))
        keys[owners, k // ROWS] = combined(keys[owners, k // ROWS], draw + U64(k))
    return keys


def _sketched(idf: np.ndarray):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, digests = [np.zeros((0, BANDS), U64)], []
            for a, b, data, bounds in _slices(batch):
                hashes, text = shingles(data, bounds)
                keys.append(sample(*weighted(hashes, text, idf), b - a))
                worded = np.bincount(text, minlength=b - a)
                digests += [hashlib.md5(data[s:e]).digest() if n else None for s, e, n in zip(bounds, bounds[1:], worded)]
            flat = np.concatenate(keys).astype(np.int64).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.binary()), lists], ["doc_id", "digest", "keys"])

    return sketch


def bounded_buckets(texts: DataFrame, most: int = MAX_BUCKET) -> DataFrame:
    """``(doc_id, bucket)``: texts that share a band, in buckets of about ``most`` texts or fewer."""
    bands = texts.select("doc_id", "keys", F.posexplode("keys").alias("band", "key")).select(
        "doc_id", "keys", "band", F.xxhash64("band", "key").alias("bucket"))

    def sized(rows: DataFrame) -> DataFrame:
        """Buckets of two or more texts; of several with the same texts, one."""
        sizes = rows.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("smallest"),
            F.sum(F.xxhash64("doc_id") % F.lit(1 << 40)).alias("texts")).where("n > 1")
        return sizes.groupBy("n", "smallest", "texts").agg(F.min("bucket").alias("bucket"))

    found = bands.select("doc_id", "keys", "bucket").join(sized(bands.select("doc_id", "bucket")), "bucket")
    small = found.where(F.col("n") <= most).select("doc_id", "bucket")
    split = found.where(F.col("n") > most).select("doc_id", "bucket", F.posexplode("keys").alias("band", "key")).select(
        "doc_id", F.xxhash64("bucket", "band", "key").alias("bucket"))
    parts = split.join(sized(split), "bucket").withColumn("n_parts", F.ceil(F.col("n") / most))
    dealt = parts.select("bucket", "doc_id", F.when(F.col("n_parts") > 1, F.pmod(F.xxhash64("doc_id"), "n_parts")).otherwise(0).alias("part"))
    shared = parts.where((F.col("n_parts") > 1) & (F.col("doc_id") == F.col("smallest"))).select(
        "bucket", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("part"))
    return small.unionByName(dealt.unionByName(shared).distinct().select("doc_id", F.xxhash64("bucket", "part").alias("bucket")))


def crowded_texts(texts: DataFrame, most: int = MAX_BUCKET) -> DataFrame:
    """``(doc_id)`` of the texts that share a band with more than ``most - 1`` others."""
    bands = texts.select("doc_id", F.posexplode("keys").alias("band", "key"))
    crowded = bands.groupBy("band", "key").count().where(F.col("count") > most).select("band", "key")
    return bands.join(crowded, ["band", "key"]).select("doc_id").distinct()


def _rarest(idf: np.ndarray, threshold: float):
    """The shingles on which a text must meet every similar one.

    Shingles are ordered from rare to common, alike in all texts.  Two similar
    texts have at least ``threshold`` of either's weight in common, and at least
    ``2 * threshold / (1 + threshold)`` of the lighter one's.  So they share a
    shingle before the point where less than that is left; ``leads`` marks
    those that count for the lighter text.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in _slices(batch):
                hashes, text, weights = weighted(*shingles(data, bounds), idf)
                order = np.lexsort([hashes, -idf[hashes % SLOTS], text])
                hashes, text, weights = hashes[order], text[order], weights[order].astype(np.float64)
                totals = np.bincount(text, weights, b - a)
                left = (np.cumsum(totals)[text] - np.cumsum(weights) + weights) / totals[text] * (1 + 1e-5)
                kept = left >= threshold
                owner = pa.array(text[kept])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[kept].astype(np.int64)), batch["doc_id"].slice(a, b - a).take(owner),
                     batch["component"].slice(a, b - a).take(owner), pa.array(left[kept] >= 2 * threshold / (1 + threshold))],
                    ["shingle", "doc_id", "component", "leads"])

    return rarest


def rare_buckets(held: DataFrame, most: int = MAX_BUCKET) -> DataFrame:
    """``(doc_id, bucket)``: texts of different components that share one of their rarest shingles.

    Of two texts to compare, one leads and one is outside the largest
    component.  Where more than ``most`` texts share a shingle, the fewer of
    these two kinds are compared with all texts, part by part.
    """
    mark = F.xxhash64("doc_id") % F.lit(1 << 40)
    families = held.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("smallest"), F.sum(mark).alias("texts"),
        F.count_if("leads").alias("leaders"), F.sum(F.when(F.col("leads"), mark).otherwise(0)).alias("leading"))
    sizes = families.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("smallest").alias("smallest"), F.sum("texts").alias("texts"),
        F.sum("leaders").alias("leaders"), F.sum("leading").alias("leading"),
        (F.sum("n") - F.max("n")).alias("outside"), F.max_by("component", F.struct("n", "component")).alias("largest"))
    # of several shingles with the same texts, one
    sizes = sizes.where("leaders > 0 and outside > 0").groupBy("n", "smallest", "texts", "leaders", "leading", "outside", "largest").agg(
        F.min("shingle").alias("shingle"))

    def parts(size: Column) -> Column:
        return F.when(F.col("n") > most, F.ceil(size / max(most // 2, 1))).otherwise(1).cast("int")

    def every(n_parts: str) -> Column:
        return F.sequence(F.lit(0), F.col(n_parts) - 1)

    sizes = sizes.select("shingle", "leaders", "outside", "largest", parts(F.col("n")).alias("n_all"),
                         parts(F.least("leaders", "outside")).alias("n_few"))
    few = F.when(F.col("leaders") <= F.col("outside"), F.col("leads")).otherwise(F.col("component") != F.col("largest"))
    own_all, own_few = (F.pmod(F.xxhash64("doc_id"), n).cast("int") for n in ("n_all", "n_few"))
    as_any = F.transform(every("n_few"), lambda i: F.xxhash64("shingle", own_all, i))
    as_few = F.transform(every("n_all"), lambda i: F.xxhash64("shingle", i, own_few))
    return held.join(sizes, "shingle").select("doc_id", F.explode(F.when(few, F.array_union(as_any, as_few)).otherwise(as_any)).alias("bucket"))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and bucket with the text's shingle hashes."""
    for batch in batches:
        buckets = batch["buckets"]
        for a, b, data, bounds in _slices(batch):
            hashes, text = shingles(data, bounds)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(b - a + 1))
            packed = [hashes[order[s:e]].tobytes() for s, e in zip(cuts, cuts[1:])]
            own = buckets.slice(a, b - a)
            parent = np.repeat(np.arange(b - a), np.diff(own.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [own.flatten(), batch["doc_id"].slice(a, b - a).take(pa.array(parent)), pa.array([packed[i] for i in parent], pa.binary())],
                ["bucket", "doc_id", "shingles"])


def _linked(idf: np.ndarray, threshold: float):
    def link(table: pa.Table) -> pa.Table:
        """A spanning forest of the similar texts of one bucket."""
        ids = table["doc_id"].to_numpy()
        packed = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
        n = len(ids)
        hashes, text, weights = weighted(np.concatenate(packed), np.repeat(np.arange(n), [len(p) for p in packed]), idf)
        totals = np.bincount(text, weights, n)
        begin = np.searchsorted(text, np.arange(n + 1))
        _, term = np.unique(hashes, return_inverse=True)
        by_term = np.argsort(term, kind="stable")
        posting = np.searchsorted(term[by_term], np.arange(term.max() + 2))
        holder, held = text[by_term], weights[by_term]
        component, edges = np.arange(n), []
        for i in range(n - 1):
            if (component == component[0]).all():
                break
            own = slice(begin[i], begin[i + 1])
            low, lengths = posting[term[own]], posting[term[own] + 1] - posting[term[own]]
            at = np.arange(lengths.sum()) + np.repeat(low - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(holder[at], np.minimum(held[at], np.repeat(weights[own], lengths)), n)
            similar = common >= threshold * (totals + totals[i] - common) * (1 - 1e-6)
            for j in np.flatnonzero(similar & (component != component[i])):
                if component[j] != component[i]:
                    edges.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        links = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    return link


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, max_bucket: int = MAX_BUCKET,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, class_id)``, one row per row of ``docs``; ``class_id`` is the smallest id of the class."""
    shared_dir(docs.sparkSession)  # the components are checkpointed there
    prepare_workers(docs.sparkSession)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    idf = inverse_frequencies(given)
    sketches = materialize(given.mapInArrow(_sketched(idf), "doc_id long, digest binary, keys array<long>"), "sketches")
    known = F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    texts = sketches.where(known).groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"))

    def similar(buckets: DataFrame) -> DataFrame:
        candidates = buckets.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
        members = given.join(candidates.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "buckets")
        return members.mapInArrow(_shingled, "bucket long, doc_id long, shingles binary").groupBy("bucket").applyInArrow(
            _linked(idf, threshold), "src long, dst long")

    components = connected_components(similar(bounded_buckets(texts, max_bucket)))
    crowded = crowded_texts(texts, max_bucket)
    if not crowded.isEmpty():
        apart = crowded.join(components, crowded["doc_id"] == components["node"], "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component"))
        held = materialize(given.join(apart, "doc_id").select("doc_id", "text", "component").mapInArrow(
            _rarest(idf, threshold), "shingle long, doc_id long, component long, leads boolean"), "rare-shingles")
        known_links = components.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        components = connected_components(known_links.unionByName(similar(rare_buckets(held, max_bucket))))

    classes = texts.join(components, texts["doc_id"] == components["node"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("class_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = sketches.where(known).select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(classes, ["digest", "salt"]).select("doc_id", "class_id").unionByName(
        sketches.where(~known).select("doc_id", F.col("doc_id").alias("class_id")))
