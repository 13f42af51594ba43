"""Removal of passages that already occur earlier in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  Equal windows meet
in one group of the first shuffle, where all but the earliest occurrence are marked;
the marks travel back to their documents, where overlapping windows merge into maximal
removal intervals.

Windows move packed: one row holds all windows that a few megabytes of text have in one
hash range.  Occurrences beyond the first inside such a run of text are settled before
the shuffle, so a passage that a third of all documents share sends one entry for each
run and not one for each document.  The numbers of hash ranges and of document groups
follow the size of the corpus, so a group stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import SPACED, Words, slices, split_words, text_bytes, window_hashes

#: Characters of text whose windows share a hash range, and characters of a document group.
RANGE_CHARS, GROUP_CHARS = 12_000_000, 12_000_000

_PRIME = (1 << 31) - 1

_PACKED = pa.schema(
    [
        ("hash_range", pa.int32()),
        ("doc_group", pa.int32()),
        ("ids", pa.list_(pa.int64())),
        ("tags", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("starts", pa.binary()),
        ("hashes", pa.binary()),
    ]
)
_PACKED_SQL = "hash_range int, doc_group int, ids array<long>, tags array<long>, counts array<int>, starts binary, hashes binary"


def _pack(ids: np.ndarray, tags: np.ndarray, doc: np.ndarray, start: np.ndarray) -> dict:
    """Occurrences (sorted by document, then start) as one row; the byte planes of the
    steps between starts compress well in the shuffle."""
    used, first, counts = np.unique(doc, return_index=True, return_counts=True)
    step = np.diff(start, prepend=0)
    step[first] = start[first]
    planes = step.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return {"ids": ids[used], "tags": tags[used], "counts": counts, "starts": planes}


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, tags, document of each occurrence, start of each occurrence) of packed rows."""
    ids, tags, counts, starts = [], [], [], []
    for row in range(rows.num_rows):
        n = rows["counts"][row].values.to_numpy()
        step = np.frombuffer(rows["starts"][row].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
        total, first = np.cumsum(step, dtype=np.int64), np.cumsum(n) - n
        starts.append(total - np.repeat(total[first] - step[first], n))
        ids.append(rows["ids"][row].values.to_numpy())
        tags.append(rows["tags"][row].values.to_numpy())
        counts.append(n)
    ids, tags, counts, starts = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, tags, counts, starts))
    return ids, tags, np.repeat(np.arange(len(ids)), counts), starts


def _ranks(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """The place of each document in corpus order; equal rows share one."""
    order = np.lexsort((tags, ids))
    new = np.zeros(len(ids), np.int64)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(tags[order]) != 0)
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _later(hashes: np.ndarray, rank: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the same window also starts earlier."""
    order = np.argsort(hashes)
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = np.diff(hashes[order]) == 0
    shared = order[same[1:] | same[:-1]]
    shared = shared[np.lexsort((start[shared], rank[shared], hashes[shared]))]
    first = np.ones(len(shared), bool)
    first[1:] = np.diff(hashes[shared]) != 0
    head = shared[first][np.cumsum(first) - 1]
    later = np.zeros(len(hashes), bool)
    later[shared] = (rank[shared] != rank[head]) | (start[shared] != start[head])
    return later


def _group_of(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document id; ``_group_column`` is the same rule in SQL."""
    return np.mod(ids, _PRIME) * 48271 % _PRIME % groups


def _group_column(ids: Column, groups: int) -> Column:
    return (F.pmod(ids, F.lit(_PRIME)) * 48271 % _PRIME % groups).cast("int")


def _marks(ids: np.ndarray, tags: np.ndarray, doc: np.ndarray, start: np.ndarray, groups: int, ranges: int) -> list[dict]:
    """Removed windows as one packed row for each document group."""
    group = _group_of(ids, groups)[doc]
    order = np.lexsort((start, doc, group))
    edges = np.searchsorted(group[order], np.arange(groups + 1))
    found = np.flatnonzero(np.diff(edges))
    return [
        {"hash_range": int(g % ranges), "doc_group": int(g)} | _pack(ids, tags, doc[own], start[own])
        for g in found
        for own in [order[edges[g] : edges[g + 1]]]
    ]


def _collect_windows(size: int, bits: int, groups: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                ids, tags = part["id"].to_numpy(), part["tag"].to_numpy()
                words = split_words(part["text"], SPACED)
                hashes, firsts = window_hashes(words, size)
                doc = words.owner()[firsts]
                start, rank = firsts - words.offsets[doc], _ranks(ids, tags)
                later = _later(hashes, rank[doc], start)
                rows = _marks(ids, tags, doc[later], start[later], groups, 1 << bits)
                keep = np.flatnonzero(~later)
                in_range = (hashes[keep] >> np.uint64(64 - bits)).astype(np.uint16)
                keep = keep[np.argsort(in_range, kind="stable")]
                edges = np.append(0, np.cumsum(np.bincount(in_range, minlength=1 << bits)))
                for r in np.flatnonzero(np.diff(edges)):
                    own = keep[edges[r] : edges[r + 1]]
                    low = hashes[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
                    rows.append({"hash_range": int(r), "hashes": low} | _pack(ids, tags, doc[own], start[own]))
                yield pa.RecordBatch.from_pylist(rows, schema=_PACKED)

    return windows


def _settle(groups: int, ranges: int):
    def settle(key: tuple, rows: pa.Table) -> pa.Table:
        """Marks the later occurrences of each window of one hash range; passes earlier marks on."""
        settled = rows.filter(pc.is_valid(rows["doc_group"]))
        rows = rows.filter(pc.is_null(rows["doc_group"]))
        ids, tags, doc, start = _unpack(rows)
        low = b"".join(x.as_py() for x in rows["hashes"])
        hashes = np.zeros((len(doc), 8), np.uint8)
        hashes[:, :7] = np.frombuffer(low, np.uint8).reshape(-1, 7)
        later = _later(hashes.view("<u8").ravel(), _ranks(ids, tags)[doc], start)
        marks = _marks(ids, tags, doc[later], start[later], groups, ranges)
        return pa.concat_tables([settled.cast(_PACKED), pa.Table.from_pylist(marks, schema=_PACKED)])

    return settle


def _without(words: Words, texts: int, removed: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    doc = words.owner()[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = np.diff(doc) != 0
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[words.starts[kept]] += 1
    np.add.at(marks, words.ends[kept] + ~last, -1)  # with the white space after it, if another word follows
    inside = np.cumsum(marks[: len(words.data)], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends[kept[~last]]] = 0x20
    offsets = np.append(0, np.cumsum(inside, dtype=np.int64))[text_offsets]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def _remove(size: int):
    def remove(key: tuple, docs: pa.Table, marks: pa.Table) -> pa.Table:
        """The documents of one group without the words that marked windows cover."""
        ids, tags, doc, start = _unpack(marks)
        docs = docs.combine_chunks()
        own_ids, own_tags = docs["id"].to_numpy(), docs["tag"].to_numpy()
        ranks = _ranks(np.concatenate([own_ids, ids]), np.concatenate([own_tags, tags]))
        mark_rank = ranks[len(own_ids) :][doc]
        order = np.argsort(mark_rank, kind="stable")
        mark_rank, start = mark_rank[order], start[order]
        parts = []
        for a, b in slices(docs["text"]):
            texts = docs["text"][a:b]
            words = split_words(texts, SPACED)
            _, text_offsets = text_bytes(texts)
            low, high = (np.searchsorted(mark_rank, ranks[a:b], side=s) for s in ("left", "right"))
            many = high - low
            at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            first = start[at] + np.repeat(words.offsets[:-1], many)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + size, -1)
            removed = np.cumsum(cover)[:-1] > 0
            total = np.append(0, np.cumsum(removed))
            edge = np.diff(removed.astype(np.int8), prepend=0) != 0
            edge[words.offsets[:-1][words.counts() > 0]] = removed[words.offsets[:-1][words.counts() > 0]]
            begins = np.flatnonzero(edge & removed)
            owner = words.owner()
            stops = np.ones(len(removed), bool)
            stops[:-1] = ~removed[1:] | (np.diff(owner) != 0)
            ends = np.flatnonzero(stops & removed) + 1
            base = words.offsets[owner[begins]]
            spans = pa.StructArray.from_arrays(
                [pa.array(begins - base, pa.int32()), pa.array(ends - base, pa.int32())], names=["start", "end"]
            )
            lists = np.searchsorted(owner[begins], np.arange(b - a + 1)).astype(np.int32)
            parts.append(
                pa.table(
                    {
                        "id": docs["id"][a:b],
                        "n_words": pa.array(words.counts(), pa.int64()),
                        "n_removed": pa.array(np.diff(total[words.offsets]), pa.int64()),
                        "removed": pa.ListArray.from_arrays(pa.array(lists), spans),
                        "kept": _without(words, b - a, removed, text_offsets),
                    }
                )
            )
        return pa.concat_tables(parts) if parts else _RESULT.empty_table()

    return remove


_RESULT = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("kept", pa.string()),
    ]
)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Each document without the words that repeat a passage from earlier in the corpus.

    A word goes if a window of ``size`` words that covers it also starts earlier: in a
    document with a smaller id, or further up in the same one.  Windows are judged on the
    input, so copies do not protect each other.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (maximal word intervals) and ``kept`` (the remaining words
    joined by single spaces).

    NULL and empty texts have no words.  Rows without an id come last in the order.  Rows
    that share an id and a text are one document, which does not repeat itself.
    """
    own = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64(F.col(text)).alias("tag"),
        F.col(text).alias("text"),
    )
    chars = own.agg(F.sum(F.length("text"))).head()[0] or 0
    bits = min(16, max(4, int(chars // RANGE_CHARS).bit_length()))
    groups = int(chars // GROUP_CHARS) + 8
    packed = own.mapInArrow(_collect_windows(size, bits, groups), _PACKED_SQL)
    marks = packed.groupBy("hash_range").applyInArrow(_settle(groups, 1 << bits), _PACKED_SQL)
    result = (
        own.withColumn("doc_group", _group_column(F.col("id"), groups))
        .groupBy("doc_group")
        .cogroup(marks.groupBy("doc_group"))
        .applyInArrow(_remove(size), "id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept string")
    )
    return result.withColumnRenamed("id", doc_id)
