"""Word and window hashes of whole Arrow text columns, computed on the byte buffers.

No Python string is made per word: a batch of texts is one run of UTF-8 bytes, word
edges are found by table look-up, and every word gets a 64-bit polynomial hash from
one running sum.  Windows of consecutive words are hashed the same way over the word
hashes (a Rabin-Karp rolling hash).  Two different words or windows share a hash
with a chance of about 2**-60; the operators treat equal hashes as equal words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    held = np.zeros(256, dtype=bool)
    for first, last in ranges:
        held[first : last + 1] = True
    return held


#: Bytes that are part of a word.  ALNUM: digits, lower-case ASCII letters and every
#: non-ASCII character.  SPACED: everything but a space and the controls 9 to 13.
ALNUM = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))


def _letters() -> np.ndarray:
    """One fixed random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _CHUNK + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """The words of a batch of texts, in order; ``offsets[i]:offsets[i+1]`` are those of text i.

    ``starts`` and ``ends`` are byte positions in ``data``, the batch's UTF-8 bytes.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the byte offset of each text; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, at: int, word_byte: np.ndarray) -> int:
    """The first position from ``at`` on where no word of ``data`` is split."""
    while at < len(data):
        piece = word_byte[data[at : at + _CHUNK]]
        if not piece.all():
            return at + int(np.argmin(piece))
        at += len(piece)
    return len(data)


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` folds A-Z first."""
    data, text_offsets = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[0x41:0x5B] += 32
    is_word = word_bytes[fold]
    letters = np.where(is_word, _letters()[fold], np.uint64(0))
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    a = 0
    while a < len(data):
        b = _cut(data, min(a + _CHUNK, len(data)), is_word)
        piece = data[a:b]
        inside = is_word[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = text_offsets[np.searchsorted(text_offsets, a) : np.searchsorted(text_offsets, b)] - a
        first[edges] = inside[edges]
        last = np.empty_like(inside)
        last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
        last[-1:] = inside[-1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = power_tables(len(piece))
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(letters[piece] * up, out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        parts.append((hashes, starts + a, ends + a))
        a = b
    if parts:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets), data)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words that lie in one text, and their first words."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up, out=total[1:])
    left = np.repeat(words.offsets[1:], words.counts())[: n - size + 1] - np.arange(n - size + 1)
    firsts = np.flatnonzero(left >= size)
    return mix((total[firsts + size] - total[firsts]) * down[firsts]), firsts


def list_offsets(owner: np.ndarray, n: int) -> np.ndarray:
    """Offsets of a list column of ``n`` rows whose sorted entries belong to ``owner``."""
    return np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)


def slices(texts: pa.Array, limit: int = 12_000_000) -> list[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, so that work arrays stay small.

    A single text above the limit is a range of its own.
    """
    _, offsets = text_bytes(texts)
    ranges, a = [], 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        ranges.append((a, min(b, len(texts))))
        a = ranges[-1][1]
    return ranges
