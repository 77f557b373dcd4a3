"""Remove token windows that also start in an earlier document.

The part that byte-level and word-level de-duplication share.  A *window* is a
fixed number of consecutive tokens of one document.  Every token covered by a
window whose tokens also start in a document with a smaller id is removed;
windows are judged on the input, not on what is left.

Consecutive windows that share their smallest gram hash form a *run*.  Equal
windows have equal smallest grams, so all copies of a window lie in runs with
the same key, and runs can be judged key by key.  Texts are dealt once into
*blocks* by document id, and everything else moves between blocks and *key
buckets*:

1. each block sends its distinct run keys (4 bytes each) to the buckets;
2. buckets report the keys that several blocks hold;
3. each block sends the distinct runs with a shared key, as packed strings with
   the smallest and largest document id that holds them;
4. buckets compare the windows of these strings exactly and report, for each
   run, from which document on its windows are repeats;
5. each block marks and removes the covered tokens.

A block sends a key or a run once, however often it holds it, so a passage
that a third of all documents share weighs one row per block.  The numbers of
blocks and buckets follow the size of the texts, which bounds what a task
holds.  Rows with the same id are one document; a null id counts as the last.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.hashing import U64, distinct, gathered, mixed, rolling_each, slices, sliding_minimum, text_bytes
from wordmill.llm.workers import prepare_workers

BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 17
LAST_ID = np.iinfo(np.int64).max
_STEP = U64(0x9E3779B97F4A7C15)
_STEP_BACK = U64(pow(int(_STEP), -1, 1 << 64))  # undoes one multiplication by _STEP


def _powers(step: U64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[U64(1)], np.full(n - 1, step, U64)]), dtype=U64) if n else np.zeros(0, U64)


_usual_powers = lru_cache(_powers)


def powers(step: U64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``step``; those for a slice are kept."""
    return _usual_powers(step, SLICE_BYTES)[:n] if n <= SLICE_BYTES else _powers(step, n)


@dataclass
class Tokens:
    """The tokens of a few texts: hashes, offsets between texts, and byte ranges."""

    data: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    first_byte: np.ndarray | None = None  # None: tokens are bytes
    end_byte: np.ndarray | None = None

    def span(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte of tokens ``first`` to ``end``."""
        return (first, end) if self.first_byte is None else (self.first_byte[first], self.end_byte[end - 1])


@dataclass
class Runs:
    """Runs of windows: first window, number of windows, text, key and, if asked for, identity."""

    first: np.ndarray
    size: np.ndarray
    text: np.ndarray
    key: np.ndarray
    identity: np.ndarray | None


@dataclass(frozen=True)
class Method:
    """How a kind of token is cut, compared and reported.

    ``tokens(data, bounds)`` cuts texts into ``Tokens``.  ``classes(data,
    bounds, sizes)`` numbers the windows of packed runs, run after run, so
    that equal windows and no others share a number.  ``rows(tokens,
    removed)`` gives the output columns of each text.
    """

    width: int
    gram: int
    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    classes: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    rows: Callable[[Tokens, np.ndarray], dict[str, pa.Array]]
    schema: str

    def runs(self, tokens: Tokens, identified: bool = True) -> Runs:
        grams, *windows = rolling_each(tokens.hashes, self.gram, *([self.width] if identified else []))
        smallest = sliding_minimum(grams, self.width - self.gram + 1)
        lengths = np.diff(tokens.bounds)
        within = np.arange(len(smallest)) + self.width <= np.repeat(tokens.bounds[1:], lengths)[:len(smallest)]
        begins = within.copy()  # windows of two texts never touch: invalid ones lie between
        begins[1:] &= ~within[:-1] | (smallest[1:] != smallest[:-1])
        first = np.flatnonzero(begins)
        running = np.concatenate([[0], np.cumsum(within)])
        ends = np.append(first[1:], len(within))
        size = running[ends] - running[first]
        text, key = np.searchsorted(tokens.bounds, first, "right") - 1, mixed(smallest[first])
        if not identified:
            return Runs(first, size, text, key, None)
        # a run's identity is a polynomial of its window hashes, so their order counts
        n = len(within)
        sums = np.concatenate([[U64(0)], np.cumsum(windows[0] * powers(_STEP, n), dtype=U64)])
        identity = (sums[first + size] - sums[first]) * powers(_STEP_BACK, n)[first]
        return Runs(first, size, text, key, mixed(identity + size.astype(U64)))


def _parts(method: Method, table: pa.Table, identified: bool = True):
    """The texts of a block, a slice at a time: document ids, tokens, runs and the slice's first byte."""
    ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
    data, bounds = text_bytes(table["text"])
    for a, b in slices(bounds, SLICE_BYTES):
        tokens = method.tokens(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        yield ids[a:b], tokens, method.runs(tokens, identified), bounds[a]


def _bucketed(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket in the upper half, 32 further bits of the key in the lower half."""
    return (keys % U64(n_buckets) << U64(32)) | (keys >> U64(32))


def _by_bucket(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of sorted codes and the offsets between them."""
    buckets, begin = np.unique(codes >> U64(32), return_index=True)
    return buckets.astype(np.int32), np.append(begin, len(codes))


def _packed(array: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([array[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _joined(arrays: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype)


def _sent_keys(method: Method, n_buckets: int):
    def send(table: pa.Table) -> pa.Table:
        found = [distinct(_bucketed(runs.key, n_buckets)) for _, _, runs, _ in _parts(method, table, identified=False)]
        codes = distinct(_joined(found, U64))
        buckets, bounds = _by_bucket(codes)
        return pa.table({"bucket": buckets, "block": pa.repeat(table["block"][0], len(buckets)),
                         "keys": _packed(codes.astype(np.uint32), bounds)})

    return send


def _shared_keys(table: pa.Table) -> pa.Table:
    payloads = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    keys = np.sort(np.concatenate(payloads))
    shared = distinct(keys[1:][keys[1:] == keys[:-1]])
    kept = [p[np.isin(p, shared, assume_unique=True)].tobytes() for p in payloads]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "keys": pa.array(kept, pa.binary())})


def _sent_runs(method: Method, n_buckets: int):
    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32).astype(U64) | U64(b << 32)
                for b, k in zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist())]
        found = [[np.zeros(0, U64), np.zeros(0, U64), *np.zeros((4, 0), np.int64)]]
        for ids, tokens, runs, base in _parts(method, texts):
            begin, end = tokens.span(runs.first, runs.first + runs.size + method.width - 1)
            found.append([_bucketed(runs.key, n_buckets), runs.identity, ids[runs.text], runs.size, begin + base, end + base])
        codes, identities, docs, sizes, begin, end = map(np.concatenate, zip(*found))
        order = np.lexsort([docs, codes])
        ordered, holders = codes[order], docs[order]
        # keys that two documents of this very block hold count as shared as well
        again = (ordered[1:] == ordered[:-1]) & (holders[1:] != holders[:-1])
        chosen = order[np.isin(ordered, np.concatenate([*keys, ordered[1:][again]]))]
        chosen = chosen[np.lexsort([docs[chosen], identities[chosen], codes[chosen]])]
        codes, identities, docs = codes[chosen], identities[chosen], docs[chosen]
        new = np.ones(len(chosen), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (identities[1:] != identities[:-1])
        heads = np.flatnonzero(new)
        last_docs = docs[np.append(heads[1:], len(docs))[:len(heads)] - 1]
        chosen = chosen[heads]
        content, offsets = gathered(text_bytes(texts["text"])[0], begin[chosen], end[chosen])
        buckets, bounds = _by_bucket(codes[heads])
        return pa.table({
            "bucket": buckets, "block": pa.repeat(texts["block"][0] if len(texts) else shared["block"][0], len(buckets)),
            "identity": _packed(identities[heads], bounds), "first_doc": _packed(docs[heads], bounds),
            "last_doc": _packed(last_docs, bounds), "size": _packed(sizes[chosen].astype(np.int32), bounds),
            "length": _packed(np.diff(offsets).astype(np.int32), bounds), "content": _packed(content, offsets[bounds]),
        })

    return send


def _judged_runs(method: Method):
    def judge(table: pa.Table) -> pa.Table:
        identity, size = _unpacked(table["identity"], U64), _unpacked(table["size"], np.int32).astype(np.int64)
        first_doc, last_doc = _unpacked(table["first_doc"], np.int64), _unpacked(table["last_doc"], np.int64)
        length, content = _unpacked(table["length"], np.int32).astype(np.int64), _unpacked(table["content"], np.uint8)
        counts = [len(x) // 8 for x in table["identity"].to_pylist()]
        block = np.repeat(table["block"].to_numpy(), counts)
        # each distinct run is compared once, under the smallest document that holds it
        _, chosen, which = np.unique(identity, return_index=True, return_inverse=True)
        holder = np.full(len(chosen), LAST_ID)
        np.minimum.at(holder, which, first_doc)
        ends = np.cumsum(length)
        phrases, bounds = gathered(content, ends[chosen] - length[chosen], ends[chosen])
        windows = size[chosen]
        number = method.classes(phrases, bounds, windows)
        earliest = np.full(int(number.max()) + 1, LAST_ID)
        np.minimum.at(earliest, number, np.repeat(holder, windows))
        since = earliest[number]
        # stretches of windows with the same earliest document
        begin = np.cumsum(windows) - windows
        change = np.ones(len(since), bool)
        change[1:] = since[1:] != since[:-1]
        change[begin] = True
        starts = np.flatnonzero(change)
        run_of = np.searchsorted(begin, starts, "right") - 1
        stops = np.append(starts[1:], len(since))
        per_run = np.bincount(run_of, minlength=len(chosen))
        head = np.cumsum(per_run) - per_run
        # every block gets the stretches of its own runs, where they matter to one of its documents
        times = per_run[which]
        row = np.repeat(np.arange(len(identity)), times)
        part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + head[which[row]]
        matter = since[starts[part]] < last_doc[row]
        row, part = row[matter], part[matter]
        order = np.argsort(block[row], kind="stable")
        row, part = row[order], part[order]
        blocks, cut = np.unique(block[row], return_index=True)
        cut = np.append(cut, len(row))
        return pa.table({
            "block": blocks, "identity": _packed(identity[row], cut),
            "begin": _packed((starts[part] - begin[run_of[part]]).astype(np.int32), cut),
            "end": _packed((stops[part] - begin[run_of[part]]).astype(np.int32), cut),
            "since": _packed(since[starts[part]], cut),
        })

    return judge


def _cleaned(method: Method, schema: pa.Schema):
    def clean(texts: pa.Table, judged: pa.Table) -> pa.Table:
        identity, since = _unpacked(judged["identity"], U64), _unpacked(judged["since"], np.int64)
        begin, end = _unpacked(judged["begin"], np.int32), _unpacked(judged["end"], np.int32)
        order = np.argsort(identity, kind="stable")
        identity, since, begin, end = identity[order], since[order], begin[order], end[order]
        out = []
        for ids, tokens, runs, _ in _parts(method, texts):
            low = np.searchsorted(identity, runs.identity, "left")
            times = np.searchsorted(identity, runs.identity, "right") - low
            run = np.repeat(np.arange(len(low)), times)
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[run]
            later = since[part] < ids[runs.text[run]]
            run, part = run[later], part[later]
            depth = np.zeros(len(tokens.hashes) + 1, np.int32)
            np.add.at(depth, runs.first[run] + begin[part], 1)
            np.add.at(depth, runs.first[run] + end[part] + method.width - 1, -1)
            removed = np.cumsum(depth[:-1]) > 0
            out.append(pa.table(method.rows(tokens, removed)))
        rows = pa.concat_tables(out) if out else schema.empty_table().drop_columns(["doc_id"])
        return pa.table([texts["doc_id"], *rows.columns], schema=schema)

    return clean


def without_repeats(docs: DataFrame, method: Method, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the method's output columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = docs.sparkSession
    prepare_workers(spark)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    n = max(math.ceil(size / BLOCK_BYTES), spark.sparkContext.defaultParallelism)
    blocks = given.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int"))

    keys = blocks.groupBy("block").applyInArrow(_sent_keys(method, n), "bucket int, block int, keys binary")
    shared = keys.groupBy("bucket").applyInArrow(_shared_keys, "block int, bucket int, keys binary")
    runs = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _sent_runs(method, n),
        "bucket int, block int, identity binary, first_doc binary, last_doc binary, size binary, length binary, content binary")
    judged = runs.groupBy("bucket").applyInArrow(
        _judged_runs(method), "block int, identity binary, begin binary, end binary, since binary")
    schema = StructType.fromDDL(f"doc_id long, {method.schema}")
    return blocks.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(
        _cleaned(method, to_arrow_schema(schema)), schema)
