"""Near-duplicate texts by SimHash, linked through a Gray-order hierarchical index.

A text's *fingerprint* has a bit set where more than half of its shingle hashes
have it set.  Texts whose fingerprints differ in at most ``RADIUS`` bits are
linked, and linked texts form a component.

How all links are found without comparing all pairs:

1. Equal fingerprints are folded into one, so a group of copies weighs one row.
2. The 64 bits are cut into ``BLOCKS`` blocks.  ``RADIUS`` differing bits touch
   at most that many blocks, so linked fingerprints agree on the others.  Each
   fingerprint goes to one bucket for every choice of that many blocks, and
   linked ones always meet.
3. A bucket is sorted by Gray rank, which puts similar bit patterns next to each
   other.  Runs of neighbours become nodes of a tree that hold the bits their
   members share.  A search adds up differences from the root down and drops a
   whole node once they exceed the radius, or once all its members are known to
   be in the searcher's component.
4. A bucket reports a spanning forest, never all its pairs.  Buckets of more
   than ``MOST`` fingerprints are cut into ranges of Gray rank, and every two
   ranges whose shared bits can hold a link meet in a task of their own.

A text without words (null, empty or blank) has fingerprint zero and is linked
like any other.  Rows without an id take part; a component's name is its
smallest id, null only where no member has one.  Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.workers import prepare_workers
from wordmill.operators.graph import connected_components
from wordmill.operators.skew import join_spread
from wordmill.session import materialize, shared_dir

SHINGLE = 4
RADIUS = 4
BLOCKS = 6
MOST = 1 << 16
FANOUT = 16
SEED = 42
HASHES_AT_ONCE = 1 << 15
SEARCHERS = 1 << 14


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII spaces part
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - SHINGLE + 1, 1)
    firsts, lasts = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(firsts[i:i + HASHES_AT_ONCE], lasts[i:i + HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "print"])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The fingerprints of some buckets, in Gray order, under trees of the bits that neighbours share.

    ``levels[k]`` holds, for every run of ``FANOUT**(k+1)`` neighbours, the mask
    of bits on which they agree and that common pattern.  ``begin`` is the place
    where each fingerprint's bucket starts; searches stay within it.
    """

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort([gray_rank(prints), buckets])
        self.prints, buckets = prints[self.order], buckets[self.order]
        self.begin = np.searchsorted(buckets, buckets)
        ones, zeros, self.levels = self.prints, ~self.prints, []
        while len(ones) > 1 or not self.levels:
            cuts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
            self.levels.append((ones | zeros, ones))

    def components(self, radius: int = RADIUS) -> np.ndarray:
        """Per fingerprint, in Gray order, the first place of its component within the bucket.

        Fingerprints search for links to earlier places, many at once.  A
        searcher drops a node when its differences on the node's shared bits
        exceed the radius, or when the node's members are all in its component.
        """
        n = len(self.prints)
        near = 1 + np.flatnonzero((np.bitwise_count(self.prints[1:] ^ self.prints[:-1]) <= radius) & (self.begin[1:] < np.arange(1, n)))
        root = _joined(np.arange(n), near, near - 1)  # neighbours first: a dense family is one component at once
        for first in range(0, n, SEARCHERS):
            who = np.arange(first, min(first + SEARCHERS, n))
            who = who[self.begin[who] < who]
            nodes, same = np.zeros(len(who), np.int64), self._one_component(root)
            for level in range(len(self.levels) - 1, -1, -1):
                mask, pattern = self.levels[level]
                alive = np.bitwise_count((self.prints[who] ^ pattern[nodes]) & mask[nodes]) <= radius
                alive &= same[level][nodes] != root[who]
                who = np.repeat(who[alive], FANOUT)
                nodes = (nodes[alive][:, None] * FANOUT + np.arange(FANOUT)).ravel()
                size = FANOUT**level
                within = (nodes * size < who) & ((nodes + 1) * size > self.begin[who])
                who, nodes = who[within], nodes[within]
            linked = np.bitwise_count(self.prints[who] ^ self.prints[nodes]) <= radius
            root = _joined(root, who[linked], nodes[linked])
        return root

    def _one_component(self, root: np.ndarray) -> list[np.ndarray]:
        """Per node, the component that holds all its members, or -1."""
        low, high, out = root, root, []
        for _ in self.levels:
            cuts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            out.append(np.where(low == high, low, -1))
        return out


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components after linking ``a[i]`` with ``b[i]``; each is named by its first member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the fingerprints of each bucket into components; buckets arrive one after another."""
    def linked(parts: list[np.ndarray]) -> pa.RecordBatch:
        buckets, prints = np.concatenate(parts, axis=1)
        index = GrayIndex(buckets, prints.view(np.uint64))
        root = index.components()
        inner, held = np.flatnonzero(root != np.arange(len(root))), index.prints.view(np.int64)
        pairs = np.unique(np.stack([held[inner], held[root[inner]]], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    waiting, size = [], 0
    for batch in batches:
        rows = np.stack([batch["bucket"].to_numpy(), batch["print"].to_numpy()])
        if size >= SEARCHERS and len(batch):  # pass on all buckets that are complete
            cut = int(np.argmax(rows[0] != waiting[-1][0, -1])) if (rows[0] != waiting[-1][0, -1]).any() else None
            if cut is not None:
                yield linked([*waiting, rows[:, :cut]])
                waiting, size, rows = [], 0, rows[:, cut:]
        if rows.shape[1]:
            waiting.append(rows)
            size += rows.shape[1]
    if waiting:
        yield linked(waiting)


def _gray(pattern: Column) -> Column:
    """The Gray rank of a column of bit patterns, shifted so that signed order is unsigned order."""
    for shift in (1, 2, 4, 8, 16, 32):
        pattern = pattern.bitwiseXOR(F.shiftrightunsigned(pattern, shift))
    return pattern.bitwiseXOR(F.lit(-(1 << 63)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _agreements() -> list[int]:
    """The bit masks on which linked fingerprints can agree: one for each choice of ``BLOCKS - RADIUS`` blocks."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, BLOCKS - RADIUS)]


def shared_buckets(prints: DataFrame, most: int = MOST) -> DataFrame:
    """``(bucket, print)``: distinct fingerprints dealt so that linked ones meet; lone ones are left out."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_agreements())))
    ordered = Window.partitionBy("bucket").orderBy("rank")
    ranked = prints.select("print", _gray(F.col("print")).alias("rank"), F.explode(keys).alias("bucket")).select(
        "bucket", "print", F.row_number().over(ordered).alias("place"), F.lead("print").over(ordered).alias("next"))
    held = materialize(ranked.where("place > 1 or next is not null").select(
        "bucket", F.floor((F.col("place") - 1) / most).cast("int").alias("part"), "print"), "fingerprint-buckets")

    wide = held.join(held.where("part = 1").select("bucket").distinct(), "bucket", "left_semi")
    ranges = wide.groupBy("bucket", "part").agg(F.bit_and("print").alias("ones"), F.bit_and(F.bitwise_not("print")).alias("zeros"))
    a, b = ranges.alias("a"), ranges.alias("b")
    apart = F.expr("bit_count((a.ones ^ b.ones) & (a.ones | a.zeros) & (b.ones | b.zeros))")
    pairs = a.join(b, F.expr("a.bucket = b.bucket and a.part < b.part")).where(apart <= RADIUS).select(
        "a.bucket", F.xxhash64("a.bucket", "a.part", "b.part").alias("meeting"), F.explode(F.array("a.part", "b.part")).alias("part"))
    across = wide.join(pairs, ["bucket", "part"]).select(F.col("meeting").alias("bucket"), "print")
    return held.select(F.xxhash64("bucket", "part").alias("bucket"), "print").unionByName(across)


def simhash_components(docs: DataFrame, most: int = MOST, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is a signed 64-bit number; ``component_id`` the smallest id
    that can be reached over links.
    """
    shared_dir(docs.sparkSession)  # the components are checkpointed there
    prepare_workers(docs.sparkSession)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    printed = materialize(given.mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    prints = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))

    met = shared_buckets(prints.select("print"), most).repartition("bucket").sortWithinPartitions("bucket")
    components = connected_components(met.mapInArrow(_links, "src long, dst long"))
    placed = materialize(prints.join(components, prints["print"] == components["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")), "fingerprint-components")
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = join_spread(placed.select("print", "component"), names, "component", "print").select("print", "component_id")
    return join_spread(printed, labels, "print", "doc_id").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
