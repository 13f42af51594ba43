"""Exact Jaccard self-join of documents over word shingles: a grouped prefix join.

Every document is the set of its hashed shingles, in one global order that puts shingles
frequent in the corpus last.  Two sets can only be similar if their first few shingles,
the prefixes, meet.  Documents with the same prefix and size form one group; groups that
share a prefix shingle are paired and filtered by size, then expanded into their members,
which a bit signature filters and the full sets verify.

Large groups of copies cost no pairs: equal sets are one class from the start, and classes
are first verified against the most copied class with the same min-hash, so that the
join only has to look for links between components that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.words import SPACED, list_offsets, mix, slices, split_words, window_hashes
from moodflow.sources.storage import fresh_location

#: Counters of the frequency sketch that orders shingles, as a power of two, and those added up together.
COUNTER_BITS, COUNTERS_TOGETHER = 20, 1024
#: Remainders of ids told apart when full sets are fetched, as a power of two.
FILTER_BITS = 22
#: Bits of a signature, min-hashes of a set, and characters of text whose prefixes share a range.
SIGNATURE, MIN_HASHES, RANGE_CHARS = 256, 4, 48_000_000
#: Bytes of text that a task turns into shingles at a time.
SLICE = 1_000_000
#: Pairs, and entries of a hash range, that are compared at a time, and classes that are packed together.
_PAIRS_AT_ONCE, _ENTRIES_AT_ONCE, _CLASSES_AT_ONCE = 500_000, 250_000, 4_000
#: Stands for a missing id, after all others.
_NO_ID = (1 << 63) - 1

_PROFILE = pa.schema(
    [
        ("id", pa.int64()),
        ("tag", pa.int64()),
        ("n", pa.int32()),
        ("prefix", pa.binary()),
        ("signature", pa.binary()),
        ("mins", pa.list_(pa.int64())),
    ]
)
_PROFILE_SQL = "id long, tag long, n int, prefix binary, signature binary, mins array<long>"


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every shingle; a document of fewer words is one shingle."""
    words = split_words(texts, SPACED, lower=True)
    hashes, first = window_hashes(words, size)
    owner, counts = words.owner(), words.counts()
    found = [(owner[first], hashes)]
    for fewer in range(1, size):
        if (counts == fewer).any():
            hashes, first = window_hashes(words, fewer)
            short = counts[owner[first]] == fewer
            found.append((owner[first][short], hashes[short]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _packed(rows: np.ndarray) -> bytes:
    """The first byte of every row, then the second, and so on: like bytes lie together and compress."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all packed arrays of a column, and how many each array has."""
    many = np.array([len(x.as_buffer()) // kind.itemsize for x in column], np.int64)
    rows, a = np.empty(many.sum(), kind), 0
    into = rows.view(np.uint8).reshape(-1, kind.itemsize)
    for x, n in zip(column, many):
        into[a : a + n] = np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, n).T
        a += n
    return rows, many


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for a, b in slices(batch["text"], SLICE):
                total += np.bincount(_slot(_shingles(batch["text"][a:b], size)[1]), minlength=len(total)).astype(np.uint32)
        parts = total.reshape(-1, COUNTERS_TOGETHER)
        yield pa.record_batch({"part": np.arange(len(parts)), "counts": pa.array([_packed(x) for x in parts], pa.binary())})

    return count


def _add_counters(key: tuple, rows: pa.Table) -> pa.Table:
    counts, _ = _unpacked(rows["counts"], np.dtype(np.uint32))
    total = counts.reshape(-1, COUNTERS_TOGETHER).sum(axis=0, dtype=np.uint32)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})


def frequency_sketch(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each hash slot occur in the corpus; its size is fixed."""
    counted = texts.mapInArrow(_count_shingles(size), "part long, counts binary")
    total = np.zeros(1 << COUNTER_BITS, np.uint32).reshape(-1, COUNTERS_TOGETHER)
    for part, counts in counted.groupBy("part").applyInArrow(_add_counters, "part long, counts binary").collect():
        total[part] = np.frombuffer(counts, np.uint32)
    return total.ravel()


def _ordered_sets(texts: pa.Array, size: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in the global order, and their offsets."""
    doc, hashes = _shingles(texts, size)
    order = np.lexsort((hashes, (doc << 32) | counts[_slot(hashes)].astype(np.int64)))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (hashes[1:] != hashes[:-1])
    return hashes[new], list_offsets(doc[new], len(texts)).astype(np.int64)


def _tags(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set that does not depend on its order."""
    total = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019))))
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _profile(size: int, percent: int, shared: Broadcast):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE):
                hashes, offsets = _ordered_sets(batch["text"][a:b], size, shared.value)
                n = np.diff(offsets)
                full = n > 0
                bits = np.repeat(np.arange(b - a), n) * SIGNATURE + (hashes % np.uint64(SIGNATURE)).astype(np.int64)
                bits = np.bincount(bits, minlength=(b - a) * SIGNATURE).reshape(b - a, SIGNATURE) & 1
                signature = np.packbits(bits.astype(np.uint8), axis=1)
                mins = np.zeros((b - a, MIN_HASHES), np.int64)
                for k in range(MIN_HASHES if len(hashes) else 0):
                    mins[full, k] = np.minimum.reduceat(mix(hashes + np.uint64(k + 1)), offsets[:-1][full]).view(np.int64)
                length = np.where(full, n - (percent * n + 99) // 100 + 1, 0)
                rows = {
                    "id": batch["id"][a:b],
                    "tag": pa.array(_tags(hashes, offsets), mask=~full),
                    "n": pa.array(n, pa.int32()),
                    "prefix": pa.array([hashes[i : i + k].tobytes() for i, k in zip(offsets[:-1], length)], pa.binary()),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
                    "mins": pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * MIN_HASHES, mins.ravel()),
                }
                yield pa.RecordBatch.from_pydict(rows, schema=_PROFILE)

    return profile


_RANGE = pa.schema([("hash_range", pa.int32()), ("sets", pa.binary()), ("entries", pa.binary())])
_SET = np.dtype([("tag", "<i8"), ("component", "<i8"), ("group", "<i8"), ("n", "<i4"), ("signature", "<u8", SIGNATURE // 64)])
_ENTRY = np.dtype([("token", "<u8"), ("set", "<i4"), ("early", "?")])


def _deal(bits: int, percent: int):
    """Packs the prefix shingles of a batch of classes by hash range."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(a, _CLASSES_AT_ONCE) for batch in batches for a in range(0, batch.num_rows, _CLASSES_AT_ONCE)):
            sets = np.zeros(batch.num_rows, _SET)
            for name in ("tag", "component", "n"):
                sets[name] = batch[name].to_numpy()
            sets["signature"] = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u8").reshape(-1, SIGNATURE // 64)
            prefixes = batch["prefix"].to_pylist()
            lengths = np.array([len(p) // 8 for p in prefixes])
            entries = np.zeros(lengths.sum(), _ENTRY)
            entries["token"] = np.frombuffer(b"".join(prefixes), "<u8")
            entries["set"] = np.repeat(np.arange(len(sets)), lengths)
            offsets = np.append(0, np.cumsum(lengths))
            sets["group"] = mix(_tags(entries["token"], offsets).view(np.uint64) + sets["n"].astype(np.uint64)).view(np.int64)
            # The smaller set of a similar pair meets the larger one in a shorter prefix.
            short = sets["n"] - -(-2 * percent * sets["n"].astype(np.int64) // (100 + percent)) + 1
            entries["early"] = np.arange(len(entries)) - offsets[entries["set"]] < short[entries["set"]]
            sets["component"] ^= sets["tag"]  # 0 for a class that is not connected yet
            where = (entries["token"] >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(where, kind="stable")
            edges = np.searchsorted(where[order], np.arange((1 << bits) + 1))
            rows = []
            for r in np.flatnonzero(np.diff(edges)):
                own = entries[order[edges[r] : edges[r + 1]]]
                used, own["set"] = np.unique(own["set"], return_inverse=True)
                own["set"] = np.diff(own["set"], prepend=0)
                rows.append({"hash_range": int(r), "sets": _packed(sets[used]), "entries": _packed(own)})
            yield pa.RecordBatch.from_pylist(rows, schema=_RANGE)

    return deal


def _ranges(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) for every i and every j from low[i] to high[i] - 1, in parts of bounded size."""
    many = high - low
    total, a = np.append(0, np.cumsum(many)), 0
    while a < len(low):
        b = max(a + 1, int(np.searchsorted(total, total[a] + _PAIRS_AT_ONCE, side="right")) - 1)
        own = many[a:b]
        yield np.repeat(np.arange(a, b), own), np.arange(own.sum()) + np.repeat(low[a:b] - (total[a:b] - total[a]), own)
        a = b


def _together(token: np.ndarray) -> Iterator[np.ndarray]:
    """The entries of some tokens after the other, all of a token at once."""
    order = np.argsort(token)
    token = token[order]
    edges = np.unique(np.searchsorted(token, token[::_ENTRIES_AT_ONCE]))
    for a, b in zip(edges, np.append(edges[1:], len(token))):
        yield order[a:b]


def _meeting(token: np.ndarray, own: np.ndarray, early: np.ndarray, component: np.ndarray, n: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of groups (the smaller one times their number, plus the larger one) that share a token."""
    order = np.lexsort((own, component[own], token))
    token, own, early = token[order], own[order], early[order]
    new = np.ones(len(own), bool)
    new[1:] = (token[1:] != token[:-1]) | (own[1:] != own[:-1])
    token, own, early = token[new], own[new], early[new]
    last = np.append(np.flatnonzero((token[1:] != token[:-1]) | (component[own[1:]] != component[own[:-1]])), len(own) - 1) + 1
    low = last[np.searchsorted(last, np.arange(len(own)), side="right")]
    for i, j in _ranges(low, np.searchsorted(token, token, side="right")):
        x, y = n[own[i]], n[own[j]]
        near = (100 * np.minimum(x, y) >= percent * np.maximum(x, y)) & (early[i] | (x > y)) & (early[j] | (y > x))
        a, b = own[i[near]], own[j[near]]
        yield np.unique(np.minimum(a, b) * len(n) + np.maximum(a, b))


def similar_candidates(sets: np.ndarray, entries: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that share a prefix shingle and may be similar, but are not connected yet."""
    _, group, size = np.unique(sets["group"], return_inverse=True, return_counts=True)
    members, starts = np.argsort(group, kind="stable"), np.append(0, np.cumsum(size))
    head = members[starts[:-1]]
    mixed = np.zeros(len(size), bool)
    mixed[group[sets["component"] != sets["component"][head[group]]]] = True
    _, component = np.unique(sets["component"][head], return_inverse=True)
    component = np.where(mixed, len(size) + np.arange(len(size)), component)
    n = sets["n"][head].astype(np.int64)
    pairs = [np.flatnonzero(mixed) * (len(size) + 1)]
    for some in _together(entries["token"]):
        held = entries[some]
        pairs += _meeting(held["token"], group[held["set"]], held["early"], component, n, percent)
    pairs = np.stack(np.divmod(np.unique(np.concatenate(pairs)), max(1, len(size))), axis=1)
    left, right = pairs[:, 0], pairs[:, 1]
    found = []
    for p, a in _ranges(starts[left], starts[left + 1]):
        for q, b in _ranges(starts[right[p]], starts[right[p] + 1]):
            x, y = members[a[q]], members[b]
            keep = (sets["component"][x] != sets["component"][y]) & ((left[p[q]] != right[p[q]]) | (x < y))
            x, y = x[keep], y[keep]
            apart = np.bitwise_count(sets["signature"][x] ^ sets["signature"][y]).sum(axis=1, dtype=np.int64)
            close = (100 + percent) * apart <= (100 - percent) * (sets["n"][x].astype(np.int64) + sets["n"][y])
            found.append(np.stack([x[close], y[close]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _pair(percent: int):
    def pair(key: tuple, rows: pa.Table) -> pa.Table:
        (sets, many), (entries, lengths) = _unpacked(rows["sets"], _SET), _unpacked(rows["entries"], _ENTRY)
        sets["component"] ^= sets["tag"]
        # Steps from entry to entry; the last set of a batch lies one before the first of the next.
        entries["set"][np.cumsum(lengths)[:-1]] += 1
        entries["set"] = np.cumsum(entries["set"])
        pairs = sets["tag"][similar_candidates(sets, entries, percent)]
        return pa.table({"a": pairs.min(axis=1, initial=2**63 - 1), "b": pairs.max(axis=1, initial=-(2**63))})

    return pair


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each remainder of the given ids; its size is fixed, and other ids may pass too."""
    slot = F.pmod("id", F.lit(1 << FILTER_BITS))
    words = ids.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(id, 64) as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()
    held = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    held[[r[0] for r in rows]] = [r[1] for r in rows]
    return np.unpackbits(held.view(np.uint8), bitorder="little").view(bool)


def _set_bytes(hashes: np.ndarray) -> bytes:
    """Sorted hashes in fewer bytes: their first bytes as steps in a row of bits, then the other seven of each."""
    steps = np.zeros(len(hashes) + 256, np.uint8)
    steps[(hashes >> np.uint64(56)).astype(np.int64) + np.arange(len(hashes))] = 1
    return np.packbits(steps).tobytes() + (hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]).tobytes()


def _set_hashes(data: pa.Buffer) -> np.ndarray:
    """The hashes that ``_set_bytes`` has packed."""
    raw = np.frombuffer(data, np.uint8)
    n = 8 * (len(raw) - 32) // 57  # 32 bytes, and 7 bytes and a bit for each hash
    steps, rest = np.split(raw, [len(raw) - 7 * n])
    found = np.empty((n, 8), np.uint8)
    found[:, :7], found[:, 7] = rest.reshape(n, 7), np.flatnonzero(np.unpackbits(steps)) - np.arange(n)
    return found.view("<u8").ravel()


def _full_sets(size: int, wanted: Broadcast):
    """The sorted shingle hashes of each text whose id may be wanted."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = wanted.value[batch["id"].to_numpy() & ((1 << FILTER_BITS) - 1)]
            for a, b in slices(batch["text"], SLICE):
                texts = batch["text"][a:b].filter(pa.array(held[a:b]))
                hashes, offsets = _ordered_sets(texts, size, np.zeros(1 << COUNTER_BITS, np.uint32))
                rows = [_set_bytes(hashes[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch({"tag": pa.array(_tags(hashes, offsets)), "hashes": pa.array(rows, pa.binary())})

    return full


def _verified(percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = _set_hashes(a.as_buffer()), _set_hashes(b.as_buffer())
            common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return similar


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes whose full sets are similar."""
    tags = pairs.select(F.explode(F.array("a", "b")).alias("tag")).distinct()
    wanted = texts.sparkSession.sparkContext.broadcast(_id_filter(classes.select("tag", "id").join(tags, "tag")))
    held = texts.mapInArrow(_full_sets(size, wanted), "tag long, hashes binary").join(tags, "tag", "left_semi").dropDuplicates(["tag"])
    both = pairs.join(held.toDF("b", "right"), "b").join(held.toDF("a", "left"), "a")
    return both.where(_verified(percent)("left", "right")).select("a", "b")


def _stored(spark, frame: DataFrame, name: str) -> DataFrame:
    where = fresh_location(spark, name)
    frame.write.parquet(where)
    return spark.read.schema(frame.schema).parquet(where)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """The component of similar documents that each document belongs to.

    Words are split at ASCII white space and A-Z lower-cased; a document is the set of its
    distinct shingles of ``size`` words, or its whole word sequence if that is shorter.  Two
    documents link when their sets' Jaccard similarity is at least ``percent`` / 100.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links, for each row.

    NULL, empty and blank texts have no shingles and link with nothing.  Rows that share an
    id are documents of their own; rows without an id take part, and their component is NULL
    if no linked row has an id.
    """
    spark = docs.sparkSession
    own = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    chars = own.agg(F.sum(F.length("text"))).head()[0] or 0
    sketch = spark.sparkContext.broadcast(frequency_sketch(own.select("text"), size))
    profiles = _stored(spark, own.mapInArrow(_profile(size, percent, sketch), _PROFILE_SQL), "profiles")
    same = profiles.where("n > 0").groupBy("tag")
    parts = [F.first(c).alias(c) for c in ("n", "prefix", "signature", "mins")]
    classes = _stored(spark, same.agg(F.min("id").alias("id"), F.count("*").alias("copies"), *parts), "classes")

    keys = classes.select("tag", "copies", F.posexplode("mins").alias("k", "least"))
    centres = keys.groupBy("k", "least").agg(F.max(F.struct("copies", "tag"))["tag"].alias("centre"), F.count("*").alias("held")).where("held > 1")
    stars = keys.join(centres, ["k", "least"]).where("tag != centre")
    stars = stars.select(F.least("tag", "centre").alias("a"), F.greatest("tag", "centre").alias("b")).distinct()
    near = _stored(spark, _links(stars, classes, own, size, percent), "near")

    bits = min(20, max(4, int(chars // RANGE_CHARS).bit_length()))
    known = classes.join(components(near).toDF("tag", "component"), "tag", "left").withColumn("component", F.coalesce("component", "tag"))
    dealt = known.select("tag", "component", "n", "prefix", "signature").mapInArrow(_deal(bits, percent), "hash_range int, sets binary, entries binary")
    rest = dealt.groupBy("hash_range").applyInArrow(_pair(percent), "a long, b long").distinct()
    far = _links(_stored(spark, rest, "candidates"), classes, own, size, percent)

    joined = classes.select("tag", "id").join(components(near.unionByName(far)).toDF("tag", "component"), "tag", "left")
    joined = joined.withColumn("component", F.coalesce("component", "tag"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    found = joined.join(least, "component").select("tag", "component_id")
    result = profiles.select("id", "tag", "n").join(found, "tag", "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.nullif("id", F.lit(_NO_ID)).alias(doc_id), F.col("n").cast("long").alias("n_shingles"), F.nullif(component, F.lit(_NO_ID)).alias("component_id")
    )
