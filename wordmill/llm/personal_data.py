"""Personal data in texts: e-mail and IP addresses, card numbers and phone numbers.

Patterns with checks (ranges, digit counts, the Luhn sum) find the regular
cases.  A character tagger (bidirectional LSTM with CRF transitions) learns
from labelled spans and adds what the patterns miss, such as numbers written in
an unusual way.  It reads overlapping windows; each is decoded on its own, and
every character takes its tag from the window in which it stands nearest the
middle, so spans come out whole and in the text's own offsets.

All kinds hold a digit or an ``@``, so only windows with one of these are
tagged; no other window can hold a span.  A tagged span must have the digits or
signs of its kind, and never replaces or overlaps a pattern's span.

A null or empty text has no spans.  Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm import span_tagger
from wordmill.llm.spans import SPANS, in_order

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_TEXTS = 1500
LONGEST_TRAINING_TEXT = 20_000
WINDOW, STRIDE = 64, 32
MARGIN = (WINDOW - STRIDE) // 2
WINDOWS_AT_ONCE = 4096

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# possessive repeats and the look-behind keep long runs of digits linear; the matches are those of the plain patterns
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MAY_HOLD = re.compile("[0-9@]")

SIGNS = "@.+-()_%:/,;=\"'|"
CLASSES = {"pad": 0, "lower": 1, "upper": 2, "digit": 3, "space": 4, "other": 5, **{s: 6 + i for i, s in enumerate(SIGNS)}}
_CLASS_OF = np.full(128, CLASSES["other"], np.int64)
for _code in range(128):
    _c = chr(_code)
    _CLASS_OF[_code] = CLASSES.get(_c) or CLASSES[
        "digit" if _c.isdigit() else "space" if _c.isspace() else "lower" if _c.islower() else "upper" if _c.isupper() else "other"]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans found by the patterns; those of one kind never overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            done = match.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return in_order(spans, KINDS)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of the windows that hold a digit or ``@``, and the first middle character of each."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], CLASSES["other"])
    n = -(-len(classes) // STRIDE)
    padded = np.zeros(n * STRIDE + 2 * MARGIN, np.int64)
    padded[MARGIN:MARGIN + len(classes)] = classes
    held = np.concatenate([[0], np.cumsum((padded == CLASSES["digit"]) | (padded == CLASSES["@"]))])
    starts = np.arange(n) * STRIDE
    starts = starts[held[starts + WINDOW] > held[starts]]
    return padded[starts[:, None] + np.arange(WINDOW)], starts


def train(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> span_tagger.Weights:
    """Fit the tagger on ``(text, spans)`` rows, ``spans`` as this module returns them.

    At most ``max_texts`` texts with spans are used, none longer than
    ``LONGEST_TRAINING_TEXT`` characters: those with the smallest hashes, so
    the choice does not depend on how the table is stored.
    """
    usable = labelled.where((F.length("text") <= LONGEST_TRAINING_TEXT) & (F.size("spans") > 0))
    hashed = usable.select("text", "spans", F.xxhash64("text").alias("hash"))
    # hashes first: sorting whole texts would send every task's candidates to the driver
    last = hashed.select("hash").distinct().orderBy("hash").limit(max_texts).agg(F.max("hash")).head()[0]
    rows = sorted(hashed.where(F.col("hash") <= last).dropDuplicates(["hash"]).collect(), key=lambda r: r["hash"]) if last is not None else []
    classes, tags = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for row in rows:
        found, starts = _windows(row.text)
        truth = np.zeros(len(row.text) + 2 * WINDOW, np.int64)
        for s in row.spans:
            truth[MARGIN + s["start"]:MARGIN + s["end"]] = 1 + KINDS.index(s["kind"])
        classes.append(found), tags.append(truth[starts[:, None] + np.arange(WINDOW)])
    return span_tagger.train(np.concatenate(classes), np.concatenate(tags), len(CLASSES), 1 + len(KINDS))


def _plausible(kind: str, found: str) -> bool:
    """Whether a tagged span passes its kind's checks; a card number that fails the Luhn sum is none."""
    digits = _digits(found)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.strip().isdigit() and len(p.strip()) <= 3 and int(p) <= 255 for p in parts)
    name, _, domain = found.partition("@")
    return bool(name.strip()) and "." in domain.strip(" .")


def _tagged_spans(texts: list[str], weights: span_tagger.Weights) -> list[list[tuple[str, int, int]]]:
    """Spans of the tagger in each text."""
    spans: list[list] = [[] for _ in texts]
    chosen = [i for i, t in enumerate(texts) if MAY_HOLD.search(t)]
    cut = [_windows(texts[i]) for i in chosen]
    if not cut:
        return spans
    windows = np.concatenate([c for c, _ in cut])
    tags = np.concatenate([span_tagger.tag(windows[i:i + WINDOWS_AT_ONCE], weights)[:, MARGIN:MARGIN + STRIDE]
                           for i in range(0, len(windows), WINDOWS_AT_ONCE)])
    at = 0
    for i, (_, starts) in zip(chosen, cut):
        text, own = texts[i], tags[at:at + len(starts)]
        at += len(starts)
        if not own.any():
            continue
        line = np.zeros(len(text) + STRIDE + 1, np.int64)
        line[starts[:, None] + np.arange(STRIDE)] = own
        line = np.concatenate([[0], line[:len(text)], [0]])
        edges = np.flatnonzero(np.diff(line))
        for a, b in zip(edges, edges[1:]):
            if line[a + 1]:
                kind, found = KINDS[line[a + 1] - 1], text[a:b]
                a, b = a + len(found) - len(found.lstrip()), b - len(found) + len(found.rstrip())
                if _plausible(kind, text[a:b]):
                    spans[i].append((kind, int(a), int(b)))
    return spans


def find_personal_data(texts: list[str | None], weights: span_tagger.Weights | None) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: the patterns' and, with ``weights``, the tagger's besides them."""
    texts = [t or "" for t in texts]
    found = [pattern_spans(t) if MAY_HOLD.search(t) else [] for t in texts]
    if weights is None:
        return found
    for spans, more in zip(found, _tagged_spans(texts, weights)):
        known = list(spans)
        spans += [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in known)]
    return [in_order(spans, KINDS) for spans in found]


def personal_spans(text: Column | str, weights: span_tagger.Weights | None = None) -> Column:
    """Column of ``array<struct<kind, start, end>>``; without ``weights`` only the patterns are used."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = find_personal_data(batch.tolist(), weights)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in found])

    return spans(text)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind, such as ``<EMAIL>``; of overlapping spans the first counts."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def masked(text: Column | str, weights: span_tagger.Weights | None = None) -> Column:
    """Each text with its personal data masked; a null text stays null."""

    @F.pandas_udf("string")
    def mask_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([t if t is None else mask(t, own) for t, own in zip(texts, find_personal_data(texts, weights))], dtype=object)

    return mask_all(text)
