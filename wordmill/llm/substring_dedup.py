"""Word-level de-duplication of passages by super-k-mers.

Every word covered by a window of 13 consecutive words that also starts in a
document with a smaller id is removed.  Consecutive windows that share their
minimiser (the smallest hash among their five-word grams) travel as one packed
string to the minimiser's bucket, where sorting numbers the windows exactly,
on the words themselves.

Words are runs of characters other than ASCII white space.  A null text has no
words.  The kept words are joined by one space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from wordmill.llm.hashing import gathered, word_hashes, word_spans
from wordmill.llm.repeats import Method, Tokens, without_repeats

WIDTH = 13
GRAM = 5


def _words(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    first, end, offsets = word_spans(data, bounds)
    return Tokens(data, word_hashes(data, first, end), offsets, first, end)


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << np.int64(32) | right, return_inverse=True)[1]


def _classes(data: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number the windows of packed runs; equal numbers mean equal words."""
    first, end, offsets = word_spans(data, bounds)
    letters, cuts = gathered(data, first, end)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(letters.tobytes())])
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    for step in (1, 2, 4):  # two, four, then eight words
        ids = _numbered(ids, np.append(ids[step:], np.zeros(step, np.int64)))
    windows = gathered(np.arange(len(ids)), offsets[:-1], offsets[:-1] + sizes)[0]
    return _numbered(ids[windows], ids[windows + WIDTH - 8])


def _rows(tokens: Tokens, removed: np.ndarray) -> dict[str, pa.Array]:
    kept = np.flatnonzero(~removed)
    letters, cuts = gathered(tokens.data, tokens.first_byte[kept], tokens.end_byte[kept])
    words = pa.Array.from_buffers(pa.binary(), len(kept), [
        None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes())]).cast(pa.string())
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, tokens.bounds).astype(np.int32)), words)
    n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[tokens.bounds])
    return {"n_words": pa.array(np.diff(tokens.bounds)), "n_removed": pa.array(n_removed),
            "kept": pa.compute.binary_join(lists, " ")}


METHOD = Method(WIDTH, GRAM, _words, _classes, _rows, "n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every document."""
    return without_repeats(docs, METHOD, doc_id, text)
