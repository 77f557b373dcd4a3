"""Credentials in texts: keyword prefilter, anchored patterns near hits, checksum validation.

One Aho-Corasick pass over a text finds every keyword that can open a
credential; each pattern is then tried only at the keyword's own position, so
text without keywords costs one pass.  Tokens that embed a checksum are
reported only when it is right, which leaves out placeholders and look-alikes.

Kinds:

* ``assign``: a password, secret, token or API key given a value of 8 or more characters
* ``access``: ``AKIA`` access-key ids of 16 or more characters
* ``hex``: runs of 32 or more lower-case hexadecimal digits (no keyword opens these; they are found by their run)
* ``github``, ``npm``: tokens whose last six characters are the base-62 CRC-32 of the thirty before

A null or empty text has no spans.  Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordmill.llm.spans import SPANS, in_order

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

# what may open a credential, in lower case
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return match[1][30:] == checksum(match[1][:30])


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of one text; matches of a kind never overlap."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals grow when lowered
        lowered = text.translate(ASCII_LOWER)
    spans = [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    done = dict.fromkeys(KEYWORDS, 0)
    hits = [(last + 1 - length, kind) for last, (kind, length) in _keywords().iter(lowered)]
    for start, kind in sorted(hits):
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if _valid(kind, match):
                spans.append((kind, start, match.end()))
    return in_order(spans, KINDS)


def secret_spans(text: Column | str) -> Column:
    """Column of ``array<struct<kind, start, end>>``: the credentials of each text."""

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch])

    return spans(text)

