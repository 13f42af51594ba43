"""Token counts of whole texts under a byte-level merge vocabulary.

A text is first split into words; the merges of the vocabulary never cross a word.  The
words of a few million characters are found at once, as spans of one array of code points.
All distinct words that a task has not met yet are then held together as one ragged array of
symbols, at first one symbol a byte.  In each step every word finds its pair of neighbours of
lowest rank, and all occurrences of these pairs merge at once, for all words together.  Words
without a pair left drop out; the symbols they have then are their tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import mix, power_tables

#: Characters of text split at a time, and words whose counts a task remembers.
PORTION, REMEMBERED = 4_000_000, 2_000_000
#: Endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_PAIR = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 characters
    for themselves, the other bytes for the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeVocabulary:
    """The merges of a byte-level vocabulary file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        self.width = max(ids.values()) + 1
        self.of_byte = np.array([ids[letter] for letter in _byte_letters()], np.int64)
        keys = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        special = [re.escape(token["content"]) for token in content.get("added_tokens", [])]
        self.special = re.compile("|".join(special)) if special else None

    def pair_ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its right neighbour."""
        pairs = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.append(np.where(self.keys[at] == pairs, self.ranks[at], _NO_PAIR), _NO_PAIR)

    def count(self, words: list[str]) -> np.ndarray:
        """The tokens of each word; no word is empty."""
        encoded = [word.encode() for word in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)]
        tokens, word = lengths.copy(), np.arange(len(encoded))
        while len(word):
            starts = np.cumsum(lengths) - lengths
            ranks = self.pair_ranks(symbols)
            ranks[starts + lengths - 1] = _NO_PAIR  # the last symbol has no right neighbour in its word
            lowest = np.minimum.reduceat(ranks, starts)
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks < _NO_PAIR)
            # In a run such as "aaaa" every symbol starts a pair; the first, the third ... merge.
            place = np.arange(len(merge))
            begins = merge & ~np.append(False, merge[:-1])
            merge &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbols[merge] = self.merged[ranks[merge]]
            lengths = lengths - np.add.reduceat(merge.astype(np.int64), starts)
            tokens[word] = lengths
            kept = ~np.append(False, merge[:-1])
            goes_on = lowest < _NO_PAIR
            symbols = symbols[kept]
            symbols = symbols[np.repeat(goes_on, lengths)]
            word, lengths = word[goes_on], lengths[goes_on]
        return tokens


@functools.cache
def _vocabulary(path: str) -> MergeVocabulary:
    return MergeVocabulary(path)


@functools.cache
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    majors = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((majors.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = _SPACE
    return kinds


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of some texts start, for their code points in one array.

    A word is a run of letters, of numbers or of other characters, with one space before it if
    there is one.  Other white space forms runs, which leave their last character to itself if
    a word follows.  An ending such as "'s" right after a letter or number is a word.
    """
    kinds = _kinds()[points]
    first = np.ones(len(points) + 1, bool)
    first[1:-1] = kinds[1:] != kinds[:-1]
    first[text_starts] = True
    text = np.zeros(len(points) + 1, bool)
    text[text_starts] = text[-1] = True
    last_space = np.flatnonzero((kinds == _SPACE) & first[1:] & ~text[1:])
    first[last_space] = True
    first[last_space[points[last_space] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == 0x27) & first[:-1])
    padded = np.append(points, [0, 0])
    for ending in ENDINGS:
        found = quotes
        for k, letter in enumerate(ending, 1):
            found = found[(padded[found + k] == ord(letter)) & ~text[np.minimum(found + k, len(points))]]
        first[found + 1] = False
        first[found + 1 + len(ending)] = True
    return np.flatnonzero(first[:-1])


def _word_keys(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = power_tables(len(points))
    total = np.append(np.uint64(0), np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * up))
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class _Counter:
    """The tokens of texts, with the counts of the words met so far."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.keys, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, parts: list[str]) -> np.ndarray:
        """The tokens of each part; no part is empty."""
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        part_starts = np.cumsum(lengths) - lengths
        starts = word_starts(points, part_starts)
        ends = np.append(starts[1:], len(points))
        keys, at, word = np.unique(_word_keys(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.keys, self.tokens = self.keys[:0], self.tokens[:0]
        new = ~np.isin(keys, self.keys, assume_unique=True)
        found = self.vocabulary.count([joined[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        known = np.append(self.keys, keys[new])
        order = np.argsort(known, kind="stable")
        self.keys, self.tokens = known[order], np.append(self.tokens, found)[order]
        tokens = self.tokens[np.searchsorted(self.keys, keys)][word]
        return np.add.reduceat(tokens, np.searchsorted(starts, part_starts))


_WORD_END = re.compile(r"(?<=\S)\s")


def _portions(texts: pa.Array, special: re.Pattern | None) -> Iterator[tuple[list[int], list[str], list[tuple[int, int]]]]:
    """Rows, parts of their texts without special tokens, and (row, special tokens) pairs; each portion has about ``PORTION`` characters.

    A long text is cut where white space follows a word, which no word or token crosses.
    """
    rows, parts, extra, size = [], [], [], 0
    for row, text in enumerate(texts):
        text, start = text.as_py() or "", 0
        while start < len(text):
            cut = _WORD_END.search(text, start + PORTION) if len(text) - start > PORTION else None
            end = cut.start() if cut else len(text)
            plain = special.split(text[start:end]) if special else [text[start:end]]
            extra += [(row, len(plain) - 1)] if len(plain) > 1 else []
            for part in filter(None, plain):
                rows.append(row)
                parts.append(part)
            size, start = size + end - start, end
            if size >= PORTION:
                yield rows, parts, extra
                rows, parts, extra, size = [], [], [], 0
    yield rows, parts, extra


def token_count(text: Column, path: str | None = None) -> Column:
    """The number of tokens of each text; NULL and empty texts have none.

    ``path`` is a vocabulary file that every executor can read (default: ``byte_bpe_50k.json``
    in ``$TOKENIZER_DIR``).  No begin or end token is added.  A special token that is spelled
    out in a text is one token.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        counter = _Counter(vocabulary)
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for rows, parts, extra in _portions(texts, vocabulary.special):
                if parts:
                    np.add.at(totals, rows, counter.count(parts))
                for row, special in extra:
                    totals[row] += special
            yield pa.array(totals)

    return count(text)


def count_tokens(docs: DataFrame, text: str = "text", limit: int = 512, path: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    All rows stay, repeated ones too.  Columns of these names are replaced.
    """
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    counted = docs.withColumns({"n_tokens": token_count(F.col(text), path), "n_bytes": size})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
