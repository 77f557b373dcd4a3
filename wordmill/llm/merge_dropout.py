"""Encoding and decoding with a merge-type SentencePiece vocabulary and seeded merge-dropout.

A merge tokenizer starts from single characters and keeps joining the adjacent
pair of pieces whose union scores highest, leftmost first, until no union is
in the vocabulary.  With dropout, each candidate merge is skipped when a hash
keyed by seed, text key and the characters it spans falls below the dropout
rate.  A model trained on such ids sees words in varied pieces.  The same seed
and key always give the same ids, wherever the text is processed; a rate of 0
gives the tokenizer's own ids.  Every segmentation decodes to the exact text.

Pieces never reach over the start of a word, so every word has an agenda of its
own.  Short words take their merges in step, one per word and round, in
arrays; words of more than ``LONGEST_IN_STEP`` characters use a heap, so a text
without blanks costs little more than its length.

Characters without a piece become one byte piece per UTF-8 byte.  So does a
literal ``▁``, which the vocabulary reserves for blanks.  A null or empty text
has no ids, and no ids (or null) decode to an empty text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordmill.llm.hashing import U64, gathered, mixed, slices, text_bytes

SPACE = "▁"
DROPOUT = 0.1
SLICE_BYTES = 1 << 18
LONGEST_IN_STEP = 100
NEVER = np.int64(1 << 62)
_TABLE_BITS = 21
_SPREAD, _START, _END = U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order, their scores, and the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    first_byte: int
    special: frozenset[int]


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read a merge-type SentencePiece model file with byte fallback; only the driver reads it."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    first_byte = model.piece_to_id("<0x00>")
    if not model.is_byte(first_byte):
        raise ValueError("the vocabulary needs a piece for every byte")
    special = frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    return Vocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], first_byte, special)


class Merger:
    """Lookup tables of one vocabulary and the merging of texts; built once per worker."""

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special}
        self.first_byte, self.limit, self.seed = vocabulary.first_byte, U64(int(dropout * 2**32)), U64(seed)
        self.of_character = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.of_character[0x20], self.of_character[ord(SPACE)] = ids.get(SPACE, -1), -1
        # merges in order of preference: the higher score first
        places = {s: r for r, s in enumerate(sorted(set(vocabulary.scores), reverse=True))}
        self.rank = np.array([places[s] for s in vocabulary.scores], np.int64)
        pairs = {(ids[p[:k]] << 32) | ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.pair, self.union = np.full(1 << _TABLE_BITS, -1, np.int64), np.zeros(1 << _TABLE_BITS, np.int32)
        slots = self._slot(np.array(list(pairs), np.int64)).tolist()
        for slot, (pair, i) in zip(slots, pairs.items()):
            while self.pair[slot] != -1:
                slot = (slot + 1) % len(self.pair)
            self.pair[slot], self.union[slot] = pair, i

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(U64) * _SPREAD >> U64(64 - _TABLE_BITS)).astype(np.int64)

    def unions(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1 where there is none or the merge is dropped."""
        pairs = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slot(pairs)
        seen = self.pair[slots]
        found = np.where(seen == pairs, self.union[slots], -1)
        open_ = np.flatnonzero((seen != pairs) & (seen != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.pair)
            seen = self.pair[slots[open_]]
            hit = seen == pairs[open_]
            found[open_[hit]] = self.union[slots[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        some = np.flatnonzero((found >= 0) & (left >= 0) & (right >= 0))
        kept = some
        if self.limit:
            draw = mixed(key[some] + start[some].astype(U64) * _START + end[some].astype(U64) * _END) >> U64(32)
            kept = some[draw >= self.limit]
        result = np.full(len(found), -1, np.int32)
        result[kept] = found[kept]
        return result

    def merge_in_step(self, piece: np.ndarray, start: np.ndarray, first: np.ndarray, end: np.ndarray,
                      closes: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words that begin at the indices ``first``; returns pieces and their first characters.

        ``end``, ``closes`` (a word ends here) and ``key`` are looked up by
        character and keep their length, so a round only copies the pieces.
        """
        def candidates(at: np.ndarray) -> np.ndarray:
            begin, middle = start[at], start[at + 1]
            return self.unions(piece[at], piece[at + 1], begin, end[middle], key[begin])

        pieces, starts = [], []
        made = np.full(len(piece), -1, np.int32)
        inner = np.flatnonzero(~closes[end[start]])
        made[inner] = candidates(inner)
        while len(piece):
            order = np.where(made >= 0, self.rank[made] << 32, NEVER) | np.arange(len(piece))
            best = np.minimum.reduceat(order, first)
            done = best >= NEVER
            sizes = np.diff(np.append(first, len(piece)))
            keep = np.repeat(~done, sizes)
            if done.any():
                over = ~keep
                pieces.append(piece[over]), starts.append(start[over])
            at = best[~done] & 0xFFFFFFFF
            piece[at], made[at] = made[at], -1
            end[start[at]] = end[start[at + 1]]
            keep[at + 1] = False
            left = sizes[~done] - 1
            moved = at - first[~done]  # place within the word
            piece, start, made = piece[keep], start[keep], made[keep]
            first = np.cumsum(left) - left
            at = first + moved
            pairs = np.concatenate([at[moved > 0] - 1, at[moved < left - 1]])
            made[pairs] = candidates(pairs)
        return np.concatenate(pieces), np.concatenate(starts)

    def merge_by_heap(self, piece, start, end, key) -> tuple[np.ndarray, np.ndarray]:
        """Merge one long word; returns pieces and their first characters."""
        n = len(piece)
        before, after, alive = list(range(-1, n - 1)), list(range(1, n + 1)), [True] * n
        piece, ends = piece.copy(), end.copy()
        made = self.unions(piece[:-1], piece[1:], start[:-1], ends[1:], key[:-1])
        agenda = [(int(self.rank[m]), i, i + 1, int(m), int(ends[i + 1])) for i, m in enumerate(made) if m >= 0]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, union, stop = heapq.heappop(agenda)
            if not alive[i] or after[i] != j or j >= n or ends[j] != stop or start[j] != ends[i]:
                continue  # one side has been merged since
            piece[i], ends[i], alive[j], after[i] = union, stop, False, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    m = int(self.unions(piece[[a]], piece[[b]], start[[a]], ends[[b]], key[[a]])[0])
                    if m >= 0:
                        heapq.heappush(agenda, (int(self.rank[m]), a, b, m, int(ends[b])))
        left = np.array(alive)
        return piece[left], start[left]

    def encode(self, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts one after another, and the offsets between them."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begin = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[bounds]
        full = np.flatnonzero(np.diff(begin))
        codes = np.insert(codes, begin[full], 0x20)  # every text starts with a blank
        begin += np.searchsorted(full, np.arange(len(begin)))
        n = len(codes)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        piece = self.of_character[codes]
        blank, unknown = codes == 0x20, piece < 0
        opens = blank | unknown
        opens[1:] = blank[1:] & ~blank[:-1] | unknown[1:] | unknown[:-1]
        opens[begin[:-1][full]] = True
        first = np.flatnonzero(opens)
        sizes = np.diff(np.append(first, n))
        # draws depend on places within the text, not within this slice
        key = np.repeat(keys + self.seed - begin[:-1].astype(U64) * (_START + _END), np.diff(begin))
        place = np.arange(n)
        merged = np.full(n, -2, np.int32)  # -2: inside a piece, -1: a character without a piece
        long = sizes > LONGEST_IN_STEP
        at, within = np.flatnonzero(np.repeat(~long, sizes)), sizes[~long]
        if len(at):
            closes = np.append(opens, True)
            ids, starts = self.merge_in_step(piece[at], at, np.cumsum(within) - within, place + 1, closes, key)
            merged[starts] = ids
        for a, b in zip(first[long], first[long] + sizes[long]):
            ids, starts = self.merge_by_heap(piece[a:b], place[a:b], place[a:b] + 1, key[a:b])
            merged[starts] = ids
        missing = merged == -1
        counts = (merged != -2).astype(np.int64)
        counts[missing] += (codes[missing] > 0x7F).astype(int) + (codes[missing] > 0x7FF) + (codes[missing] > 0xFFFF)
        ids = np.repeat(merged, counts)
        ids[np.repeat(missing, counts)] = self.first_byte + np.frombuffer(codes[missing].tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32)
        return ids, np.concatenate([[0], np.cumsum(counts)])[begin]


def encode(text: Column | str, key: Column | str, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """Column of piece ids; ``key`` (a long, such as a document id) varies the dropout between equal texts."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        merger = Merger(vocabulary, dropout, seed)
        for texts, keys in batches:
            data, bounds = text_bytes(texts)
            keys = mixed(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).astype(U64))
            ids, offsets = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for a, b in slices(bounds, SLICE_BYTES):
                found, cuts = merger.encode(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], keys[a:b])
                ids.append(found), offsets.append(cuts[1:] + offsets[-1][-1])
            yield pa.ListArray.from_arrays(np.concatenate(offsets).astype(np.int32), np.concatenate(ids))

    return ids_of(text, F.coalesce(key, F.lit(0)).cast("long"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece ids."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        content = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        content[vocabulary.first_byte:vocabulary.first_byte + 256] = [bytes([b]) for b in range(256)]
        letters = np.frombuffer(b"".join(content), np.uint8)
        ends = np.cumsum([len(c) for c in content])
        begins = np.append(0, ends[:-1])
        for batch in batches:
            bounds, values, texts = batch.offsets.to_numpy(), batch.values.to_numpy(), [pa.array([], pa.string())]
            for a, b in slices(bounds, SLICE_BYTES):
                pieces, cuts = values[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                begin = begins[pieces]
                begin[cuts[:-1][np.diff(cuts) > 0]] += 1  # the blank that every text starts with
                found, offsets = gathered(letters, begin, ends[pieces])
                texts.append(pa.Array.from_buffers(pa.string(), b - a, [
                    None, pa.py_buffer(offsets[cuts].astype(np.int32).tobytes()), pa.py_buffer(found.tobytes())]))
            yield pa.concat_arrays(texts)

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))
