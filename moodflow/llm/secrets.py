"""Secrets in text: known shapes, and strings whose characters look random.

Known shapes are assignments (``token = ...``), access keys and long hexadecimal runs.
Any other candidate string is read with a sliding window whose Shannon entropy is kept up
to date from character counts; windows above the limit of the string's character class
merge into one span.  An allow-list keeps identifiers that only look random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Character classes from narrow to wide, and the bits per character from which a window looks random.
CLASSES = ((re.compile(r"[0-9]+"), 2.8), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.7), (_CANDIDATE, 3.8))
# Words of up to 15 letters, also several joined by capitals; a longer run of letters has to pass the entropy test.
_WORDS = r"(?:[a-z]{1,15}(?:[A-Z][a-z]{2,14})*|(?:[A-Z][a-z]{2,14})+|[A-Z]{1,15}|[0-9]{1,4})"
#: Not secrets: UUIDs, and names made of words and short numbers.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    rf"[/_=+-]*{_WORDS}([/_=+-]+{_WORDS})*[/_=+-]*",
)
WINDOW = 20


def random_spans(text: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal unions of the windows of ``text`` with at least ``limit`` bits per character."""
    cost = [0.0, 0.0] + [c * float(np.log2(c)) for c in range(2, window + 2)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += cost[n + 1] - cost[n]
        if end > window:
            n = counts[text[end - window - 1]]
            counts[text[end - window - 1]] = n - 1
            total += cost[n - 1] - cost[n]
        if end >= window and cost[window] - total >= limit * window - 1e-9:
            if spans and end - window <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((end - window, end))
    return spans


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start, then kind; positions are code points."""
    folded = text.lower()
    found = []
    if any(name in folded for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((a, b) for _, a, b in found)
    at, reach = 0, 0
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        limit = next(bits for shape, bits in CLASSES if shape.fullmatch(m[0]))
        for a, b in random_spans(m[0], limit):
            a, b = a + m.start(), b + m.start()
            while at < len(known) and known[at][0] <= a:
                reach, at = max(reach, known[at][1]), at + 1
            if reach < b:
                found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The secrets of each text as ``array<struct<kind, start, end>>``.

    ``allowed`` are patterns of whole candidate strings that the entropy search skips; known
    shapes are always reported.  NULL and empty texts have no secrets.
    """
    allow = "|".join(f"(?:{p})" for p in allowed) or "(?!)"

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        skip = re.compile(allow)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            rows = [find_secrets(text.as_py() or "", skip) for text in texts]
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows], kind)

    return spans(text)
