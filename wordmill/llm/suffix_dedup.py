"""Byte-level de-duplication by phrases cut at the same places in every copy.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed.  The smallest rolling hash among the 16-byte grams of a
window cuts texts into phrases, at the same places in every copy of a passage.
Phrases with the same smallest gram meet in one bucket, where equal phrases
are kept once and their 50-byte windows are sorted, so equal windows stand
together and take their earliest document.  There is no suffix order of the
whole corpus: equal windows always meet in one bucket, and that is enough.

A null text is empty; matches never cross documents.  Removing bytes may cut a
character in two, so the kept part is returned as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordmill.llm.hashing import BYTE_VALUES
from wordmill.llm.repeats import Method, Tokens, without_repeats

WIDTH = 50
TRIGGER = 16


def _bytes(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    return Tokens(data, BYTE_VALUES[data], bounds)


def suffix_order(data: np.ndarray, starts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``width`` bytes, and where each differs from the one before."""
    words = np.zeros(max(len(data) - 7, 0), np.uint64)  # eight bytes from every position on
    for i in range(8):
        words = words << np.uint64(8) | data[i:i + len(words)]
    columns = [words[starts + i] for i in (*range(0, width - 8, 8), width - 8)]
    order = np.lexsort(columns[::-1])
    differs = np.ones(len(order), bool)
    differs[1:] = False
    for column in columns:
        column = column[order]
        differs[1:] |= column[1:] != column[:-1]
    return order, differs


def _classes(data: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    begin = np.cumsum(sizes) - sizes
    starts = np.arange(sizes.sum()) + np.repeat(bounds[:-1] - begin, sizes)
    order, differs = suffix_order(data, starts)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(differs) - 1
    return number


def _rows(tokens: Tokens, removed: np.ndarray) -> dict[str, pa.Array]:
    edges = removed.copy()
    edges[1:] &= ~removed[:-1]
    heads = tokens.bounds[:-1][np.diff(tokens.bounds) > 0]
    edges[heads] = removed[heads]
    first = np.flatnonzero(edges)
    stops = removed.copy()
    stops[:-1] &= ~removed[1:]
    stops[heads[heads > 0] - 1] = removed[heads[heads > 0] - 1]
    end = np.flatnonzero(stops) + 1
    offsets = np.searchsorted(first, tokens.bounds)
    base = np.repeat(tokens.bounds[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(end - base)], ["start", "end"])
    kept_before = np.concatenate([[0], np.cumsum(~removed)])[tokens.bounds]
    kept = pa.Array.from_buffers(pa.binary(), len(kept_before) - 1, [
        None, pa.py_buffer(kept_before.astype(np.int32).tobytes()), pa.py_buffer(tokens.data[~removed].tobytes())])
    return {"n_bytes": pa.array(np.diff(tokens.bounds)), "kept": kept,
            "removed": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)}


METHOD = Method(WIDTH, TRIGGER, _bytes, _classes, _rows,
                "n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` byte ranges of every document."""
    return without_repeats(docs, METHOD, doc_id, text)
