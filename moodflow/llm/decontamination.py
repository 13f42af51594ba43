"""Benchmark decontamination with suffix arrays over the training text.

Every run of a few megabytes of training documents is one shard.  Its suffix array holds the
word positions from which a benchmark window could start; all benchmark suffixes are
binary-searched in it at once.  A match of ``window`` words (or of a whole shorter
item) marks the document words it covers; matches on the same alignment join into
the longest verbatim match of a document and an item.

The benchmark is a query set: it is read in blocks of at most ``block_chars``
characters, each broadcast on its own, so no broadcast grows with its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import ALNUM, Words, list_offsets, slices, split_words

BLOCK_CHARS = 16_000_000
#: Bytes of training text in a shard.
SHARD = 3_000_000

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_MATCH = pa.struct([("item_id", pa.string()), ("length", pa.int32()), ("doc_start", pa.int32()), ("item_start", pa.int32())])
RESULT = (
    "n_words int, hits array<struct<start: int, end: int>>, "
    "matches array<struct<item_id: string, length: int, doc_start: int, item_start: int>>"
)


class Benchmark:
    """A block of benchmark items, as word numbers and the distinct windows to look for."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = split_words(pa.array(texts, pa.string()), ALNUM, lower=True)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        numbers = numbers.astype(np.int32) + 1
        same: dict[bytes, list[str]] = {}
        for i, item_id in enumerate(item_ids):
            own = numbers[words.offsets[i] : words.offsets[i + 1]]
            if len(own):
                same.setdefault(own.tobytes(), []).append(item_id)
        self.item_ids = [sorted(set(ids)) for ids in same.values()]
        self.sizes: dict[int, tuple[np.ndarray, ...]] = {}
        found: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for k, raw in enumerate(same):
            own = np.frombuffer(raw, np.int32)
            size = min(window, len(own))
            for p in range(len(own) - size + 1):
                found.setdefault(size, []).append((k, p, own[p : p + size]))
        for size, rows in found.items():
            patterns, which = np.unique(np.stack([r[2] for r in rows]), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            items, places = np.array([r[0] for r in rows])[order], np.array([r[1] for r in rows])[order]
            self.sizes[size] = patterns, np.searchsorted(which.ravel()[order], np.arange(len(patterns) + 1)), items, places


def suffix_array(seq: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``seq`` they begin, compared over ``depth`` words."""
    rank, step = seq.astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1]
        step *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def _bound(seq: np.ndarray, order: np.ndarray, patterns: np.ndarray, right: bool) -> np.ndarray:
    """For each pattern, the first place in the suffix array beyond all smaller (or equal) suffixes."""
    low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order))
    ahead, rows = np.arange(patterns.shape[1]), np.arange(len(patterns))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        there = seq[order[middle][:, None] + ahead]
        unlike = there != patterns
        at = unlike.argmax(axis=1)
        before = np.where(unlike[rows, at], there[rows, at] < patterns[rows, at], right)
        on = low < high
        low, high = np.where(on & before, middle + 1, low), np.where(on & ~before, middle, high)
    return low


def search(bench: Benchmark, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the benchmark's windows: hit word numbers, then one row for each
    document and item with their longest match (document, item, length, both starts)."""
    none = np.zeros(0, np.int64)
    if not bench.sizes or not len(words.hashes):
        return (none,) * 6
    near = np.minimum(np.searchsorted(bench.vocabulary, words.hashes), len(bench.vocabulary) - 1)
    known = np.where(bench.vocabulary[near] == words.hashes, near + 1, 0).astype(np.int32)
    # A suffix can only match while its words are benchmark words of the same document.
    stop = known == 0
    ends = np.flatnonzero(stop)
    n = len(known)
    run_end = np.append(ends, n)[np.searchsorted(ends, np.arange(n))]
    owner = words.owner()
    left = np.minimum(run_end, words.offsets[owner + 1]) - np.arange(n)
    deepest = max(bench.sizes)
    starts = np.flatnonzero(left >= min(bench.sizes))
    if not len(starts):
        return (none,) * 6
    kept = np.zeros(n + 1, bool)
    reach = np.zeros(n + deepest + 1, np.int32)
    np.add.at(reach, starts, 1)
    np.add.at(reach, starts + np.minimum(left[starts], deepest), -1)
    kept[:n] = np.cumsum(reach)[:n] > 0
    # The shard's text without the words that no match can cover; 0 ends each document and run.
    places = np.flatnonzero(kept[:n])
    gap = np.ones(len(places), bool)
    gap[1:] = (np.diff(places) > 1) | (owner[places[1:]] != owner[places[:-1]])
    slots = np.arange(len(places)) + np.cumsum(gap)
    seq = np.zeros(slots[-1] + deepest + 2, np.int32)
    seq[slots] = known[places]
    back = np.zeros(len(seq), np.int64)
    back[slots] = places
    order = suffix_array(seq, slots[np.searchsorted(places, starts)], deepest)
    hit = np.zeros(n + 1, np.int64)
    rows = []
    for size, (patterns, offsets, items, item_places) in bench.sizes.items():
        low, high = _bound(seq, order, patterns, False), _bound(seq, order, patterns, True)
        many = high - low
        pattern = np.repeat(np.arange(len(patterns)), many)
        at = back[order[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + size, -1)
        shared = (offsets[1:] - offsets[:-1])[pattern]
        entry = np.arange(shared.sum()) + np.repeat(offsets[pattern] - np.cumsum(shared) + shared, shared)
        at = np.repeat(at, shared)
        item, place = items[entry], item_places[entry]
        by = np.lexsort((at, at - place, item, owner[at]))
        at, item, place = at[by], item[by], place[by]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(item) != 0) | (np.diff(owner[at]) != 0)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(at))) + size - 1
        rows.append((owner[at[first]], item[first], length, at[first] - words.offsets[owner[at[first]]], place[first]))
    doc, item, length, start, place = (np.concatenate(x) for x in zip(*rows))
    by = np.lexsort((start, -length, item, doc))
    doc, item, length, start, place = (x[by] for x in (doc, item, length, start, place))
    best = np.ones(len(doc), bool)
    best[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0)
    return np.flatnonzero(np.cumsum(hit)[:n] > 0), doc[best], item[best], length[best], start[best], place[best]


_ROW = [("n_words", pa.int32()), ("hits", pa.list_(_SPAN)), ("matches", pa.list_(_MATCH))]


def _annotate(bench: Benchmark, texts: pa.Array, before: pa.Array) -> pa.Array:
    words = split_words(texts, ALNUM, lower=True)
    n, owner = len(texts), words.owner()
    hit, doc, item, length, start, place = search(bench, words)
    old = before.field("hits") if before.null_count < n else None
    if old is not None:  # words that earlier blocks of the benchmark have hit
        marks = np.zeros(len(owner) + 1, np.int64)
        spans = old.flatten()
        base = words.offsets[np.repeat(np.arange(n), np.diff(old.offsets.to_numpy()))]
        np.add.at(marks, base + spans.field("start").to_numpy(), 1)
        np.add.at(marks, base + spans.field("end").to_numpy(), -1)
        hit = np.union1d(hit, np.flatnonzero(np.cumsum(marks)[: len(owner)] > 0))
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first, len(hit))[1:] - 1
    span_doc = owner[hit[first]]
    inside = words.offsets[span_doc]
    spans = pa.StructArray.from_arrays(
        [pa.array(hit[first] - inside, pa.int32()), pa.array(hit[last] + 1 - inside, pa.int32())], fields=list(_SPAN)
    )
    ids = [bench.item_ids[k] for k in item]
    many = np.array([len(x) for x in ids], np.int64)
    columns = [pa.array([x for own in ids for x in own], pa.string())]
    columns += [pa.array(np.repeat(x, many), pa.int32()) for x in (length, start, place)]
    matches = pa.ListArray.from_arrays(
        pa.array(list_offsets(np.repeat(doc, many), n)), pa.StructArray.from_arrays(columns, fields=list(_MATCH))
    )
    if old is not None:
        joined = [(a or []) + (b or []) for a, b in zip(before.field("matches").to_pylist(), matches.to_pylist())]
        matches = pa.array(joined, pa.list_(_MATCH))
    hits = pa.ListArray.from_arrays(pa.array(list_offsets(span_doc, n)), spans)
    return pa.StructArray.from_arrays([pa.array(words.counts(), pa.int32()), hits, matches], names=[name for name, _ in _ROW])


def _annotator(shared: Broadcast):
    @F.arrow_udf(RESULT)
    def annotate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            parts = [_annotate(shared.value, texts[a:b], before[a:b]) for a, b in slices(texts, SHARD)]
            yield pa.concat_arrays(parts) if parts else _annotate(shared.value, texts, before)

    return annotate


def contamination(text: Column, benchmark: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> Column:
    """What each text shares with ``benchmark(item_id, text)``, as a struct.

    ``n_words``; ``hits``: the maximal word ranges that occurrences of benchmark windows
    cover; ``matches``: for each item found, the longest verbatim match and where it
    starts.  NULL and empty texts have no words; items without words are never found; an
    ``item_id`` on several rows is one item, and rows without one are left out.  An empty benchmark hits nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).head()[0] or 0
    blocks = size // block_chars + 1
    found = F.from_json(F.lit(None).cast("string"), RESULT)
    for b in range(blocks):
        rows = items.where((F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) & F.col("item_id").isNotNull()).collect()
        shared = spark.sparkContext.broadcast(Benchmark([r[0] for r in rows], [r[1] for r in rows], window))
        found = _annotator(shared)(text, found)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns and clean rows stay."""
    mark = "__contamination"
    marked = docs.withColumn(mark, contamination(F.col(text), benchmark, window))
    return marked.where(F.size(f"{mark}.hits") == 0).drop(mark)
