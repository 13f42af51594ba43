"""Phrases whose words occur together more often than apart.

Every word of the corpus starts a suffix: itself and the words after it in the same piece of
text, up to the longest phrase.  Suffixes are routed by their two leading words, so that equal
phrases meet in one task, and sorted there by a three-way quicksort that looks at one word
after the other.  A partition of suffixes that are equal so far is a phrase, and its size is
the phrase's count; a partition too small to hold a frequent phrase is abandoned unsorted.

Suffixes move packed, many in one row, and equal ones of the same run of text are one entry
with a count, so a passage that many documents share costs little.  The numbers of ranges
follow the size of the corpus.  A range made large by very frequent leading words is split by
the words that follow; its parts report all they count, and the sums decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.words import mix, slices, split_words
from moodflow.sources.storage import fresh_location

#: Words of the longest phrase.
LONGEST = 4
#: Characters of text whose suffixes share a range, and suffixes from which on a range is split.
RANGE_CHARS, SPLIT_SUFFIXES = 4_000_000, 3_000_000
#: Bytes of text whose suffixes are combined, and whose words are counted, at a time.
SLICE, COUNT_SLICE = 8_000_000, 2_000_000
#: Suffixes that are sent on, and that are sorted, at a time.
SENT_SUFFIXES, SORTED_SUFFIXES = 100_000, 500_000
#: Characters that end a piece of text; phrases do not cross them.
STOPS = ".,;:!?\n\x0b\x0c\r"

_SLOT_BITS = 21
_STOP_BYTES = np.isin(np.arange(256), list(STOPS.encode()))
_WORD_BYTES = ~(_STOP_BYTES | np.isin(np.arange(256), [0x20, 0x09]))

_COUNTED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])
_PACKED = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_FOUND = "keys array<long>, n long"


def _combined(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash for each row of columns of word keys."""
    total = np.uint64(0)
    for column in columns:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands in sorted order, and how often it occurs."""
    order = np.argsort(keys)
    edges = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order[edges], np.diff(edges, append=len(keys))


def _word_keys(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
    """A key for each word in its language, the number of words from it to the end of its piece (at most
    ``LONGEST``), and the words themselves."""
    words = split_words(texts, _WORD_BYTES, lower=True)
    codes = langs.dictionary_encode()
    seeds = split_words(codes.dictionary, np.ones(256, bool))
    seed = np.zeros(len(codes.dictionary), np.uint64)
    seed[seeds.owner()] = seeds.hashes
    # Mixed once more, a language differs from the word that is its name ("de" in "de").
    seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
    piece = words.owner()
    lang = codes.indices.to_numpy()[piece]
    key = mix(words.hashes ^ seed[lang]) | np.uint64(1)
    piece += np.searchsorted(np.flatnonzero(_STOP_BYTES[words.data]), words.starts)
    left = np.ones(len(key), np.uint8)
    for k in range(1, min(LONGEST, len(key))):
        left[:-k] += piece[k:] == piece[:-k]
    return key, left, (words, lang, codes.dictionary)


def _columns(key: np.ndarray, left: np.ndarray, at: np.ndarray, which: range) -> Iterator[np.ndarray]:
    """The words ``which`` of the suffixes that start ``at`` some words; 0 after the end of the piece."""
    return (key.take(at + k, mode="clip") * (left[at] > k) for k in which)


def _range_of(key: np.ndarray, left: np.ndarray, at: np.ndarray, ranges: int) -> np.ndarray:
    return (_combined(_columns(key, left, at, range(2))) % np.uint64(ranges)).astype(np.int64)


def _count_words(ranges: int):
    """How often each word occurs, and (with no word) how many suffixes lead to each range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], COUNT_SLICE):
                key, left, (words, lang, names) = _word_keys(batch["text"][a:b], batch["lang"][a:b])
                first, counts = _distinct(key)
                lower = words.data + ((words.data >= 0x41) & (words.data <= 0x5A)) * np.uint8(32)
                text = lower.tobytes()
                spelled = [text[i:j].decode() for i, j in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.record_batch([names.take(pa.array(lang[first])), pa.array(spelled, pa.string()), key[first].view(np.int64), counts], schema=_COUNTED)
                sizes = np.bincount(_range_of(key, left, np.arange(len(key)), ranges), minlength=ranges)
                used = np.flatnonzero(sizes)
                none = pa.nulls(len(used), pa.string())
                yield pa.record_batch([none, none, used, sizes[used]], schema=_COUNTED)

    return count


def _route(ranges: int, parts: dict[int, int]):
    """The suffixes of each run of text, one row for each range or part of a range."""
    split = np.ones(ranges, np.int64)
    split[list(parts)] = list(parts.values())
    first = np.cumsum(split) - split

    def pack(texts: pa.Array, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        key, left = _word_keys(texts, langs)[:2]
        if not len(key):
            return
        # A suffix is known by the word it starts at, and spelled out when its row is made.
        at, counts = _distinct(_combined(_columns(key, left, np.arange(len(key)), range(LONGEST))))
        part = _range_of(key, left, at, ranges)
        part = first[part] + (_combined(_columns(key, left, at, range(2, LONGEST))) % split[part].astype(np.uint64)).astype(np.int64)
        # In a range, equal leading words lie side by side, which compresses well.
        order = np.argsort((part.astype(np.uint64) << np.uint64(40)) | (key[at] >> np.uint64(24)))
        at, counts, part = at[order], counts[order].astype("<u4"), part[order]
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        cuts = np.unique(np.append(np.searchsorted(edges, np.arange(0, len(at), SENT_SUFFIXES)), len(edges) - 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = list(zip(edges[a:b], edges[a + 1 : b + 1]))
            keys = [b"".join(x.tobytes() for x in _columns(key, left, at[i:j], range(LONGEST))) for i, j in rows]
            yield pa.record_batch([part[edges[a:b]], keys, [counts[i:j].tobytes() for i, j in rows]], schema=_PACKED)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE):
                yield from pack(batch["text"][a:b], batch["lang"][a:b])

    return route


def partition_suffixes(keys: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) for each phrase length from 2, of all phrases that occur ``least`` times.

    ``keys`` holds one suffix a row.  All open partitions take one step together: each picks a
    pivot and falls into the suffixes whose current word is smaller, equal or larger.
    """
    order = np.arange(len(keys))
    sizes, depth = np.array([len(order)] * (len(order) > 0)), np.zeros(1, np.int64)
    found: list[list] = [[] for _ in range(LONGEST + 1)]
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        enough = np.add.reduceat(counts[order], starts) >= least
        order = order[np.repeat(enough, sizes)]
        sizes, depth = sizes[enough], depth[enough]
        if not len(sizes):
            break
        starts = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(sizes)), sizes)
        current = keys[order, depth[own]]
        pivot = current[starts + sizes // 2][own]
        side = 3 * own + (current >= pivot) + (current > pivot)
        sizes = np.bincount(side, minlength=3 * len(depth))
        place = np.empty(len(order), np.int64)
        for way in range(3):
            chosen = np.flatnonzero(side % 3 == way)
            offset = np.cumsum(sizes) - sizes
            before = np.cumsum(sizes[way::3]) - sizes[way::3]
            place[chosen] = offset[side[chosen]] + np.arange(len(chosen)) - before[own[chosen]]
        moved = np.empty_like(order)
        moved[place] = order
        order, depth = moved, np.repeat(depth, 3)
        depth[1::3] += 1
        starts = np.cumsum(sizes) - sizes
        equal = np.flatnonzero((sizes > 0) & (np.arange(len(sizes)) % 3 == 1))
        total = np.append(0, np.cumsum(counts[order]))
        weight = total[starts[equal] + sizes[equal]] - total[starts[equal]]
        real = keys[order[starts[equal]], depth[equal] - 1] > 0  # not the end of a piece
        for length in range(2, LONGEST + 1):
            chosen = real & (depth[equal] == length) & (weight >= least)
            found[length].append((keys[order[starts[equal[chosen]]], :length], weight[chosen]))
        goes_on = sizes > 0
        goes_on[equal] = real & (depth[equal] < LONGEST)
        order = order[np.repeat(goes_on, sizes)]
        sizes, depth = sizes[goes_on], depth[goes_on]
    return [(np.concatenate([k for k, _ in f]), np.concatenate([n for _, n in f])) for f in found[2:] if f]


def _frequent_suffixes(rows: pa.Table, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The suffixes whose leading pair may occur ``least`` times, and their counts, some pairs at a time."""
    keys = [np.frombuffer(r.as_buffer(), np.uint64).reshape(LONGEST, -1) for r in rows["keys"]]
    counts = [np.frombuffer(r.as_buffer(), "<u4") for r in rows["counts"]]
    # Most leading pairs are rare, and a table of hashed pairs shows that for nearly all of them.
    slots = [(_combined(k[:2]) >> np.uint64(64 - _SLOT_BITS)).astype(np.uint32) for k in keys]
    total = np.zeros(1 << _SLOT_BITS)
    for slot, n in zip(slots, counts):
        total += np.bincount(slot, n, len(total))
    enough = total >= least
    groups = sum(int(np.count_nonzero(enough[slot])) for slot in slots) // SORTED_SUFFIXES + 1
    group = np.where(enough, np.arange(len(total), dtype=np.int32) % groups, -1)
    for g in range(groups):
        chosen = [np.flatnonzero(group[slot] == g) for slot in slots]
        yield np.concatenate([k[:, c].T for k, c in zip(keys, chosen)]), np.concatenate([n[c] for n, c in zip(counts, chosen)]).astype(np.int64)


def _sort_range(least: int, split_parts: frozenset[int]):
    def sort(key: tuple, rows: pa.Table) -> pa.Table:
        enough = 1 if key[0].as_py() in split_parts else least
        tables = [pa.table({"keys": pa.array([], pa.list_(pa.int64())), "n": pa.array([], pa.int64())})]
        for phrases, n in (found for some in _frequent_suffixes(rows, enough) for found in partition_suffixes(*some, enough)):
            if phrases.shape[1] == LONGEST:  # never spread over the parts of a range
                phrases, n = phrases[n >= least], n[n >= least]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * phrases.shape[1], pa.int32()), pa.array(phrases.ravel().view(np.int64)))
            tables.append(pa.table({"keys": lists, "n": n}))
        return pa.concat_tables(tables)

    return sort


def count_phrases(docs: DataFrame, text: str, lang: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Words (``lang``, ``word``, ``key``, ``n``) and phrases (``keys``, ``n``) with their exact counts.

    All words are listed, and the phrases of 2 to 4 words that occur ``least`` times.
    """
    spark = docs.sparkSession
    own = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    ranges = int(own.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0) // RANGE_CHARS + 1
    where = fresh_location(spark, "words")
    counted = own.mapInArrow(_count_words(ranges), "lang string, word string, key long, n long")
    counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).write.parquet(where)
    counted = spark.read.parquet(where)
    large = counted.where(F.col("word").isNull() & (F.col("n") > SPLIT_SUFFIXES)).collect()  # at most one row a range
    parts = {row["key"]: -(-row["n"] * 2 // SPLIT_SUFFIXES) for row in large}
    split = np.ones(ranges, np.int64)
    split[list(parts)] = list(parts.values())
    first = np.cumsum(split) - split
    split_parts = frozenset(int(first[r] + i) for r, k in parts.items() for i in range(k))
    packed = own.mapInArrow(_route(ranges, parts), "part long, keys binary, counts binary")
    found = packed.groupBy("part").applyInArrow(_sort_range(least, split_parts), _FOUND)
    phrases = found.groupBy("keys").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counted.where(F.col("word").isNotNull()), phrases


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, inside_percent: int = 80
) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    A phrase of 2 to 4 words that occurs ``a >= least`` times is cut in two where
    ``floor(2000000 * a / (l + r))`` is smallest, ``l`` and ``r`` being the counts of the two
    sides; that is its ``score``.  A phrase goes if a longer one that occurs at least
    ``inside_percent`` percent as often contains it.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Words are separated by spaces and tabs; A-Z count as a-z; phrases do not cross punctuation or
    line ends.  NULL and empty texts have no words, a NULL language is ``und``, repeated rows
    count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    words, phrases = count_phrases(docs, text, lang, least)
    where = fresh_location(spark, "phrases")
    phrases.write.parquet(where)
    phrases = spark.read.parquet(where)
    frequent = words.where(F.col("n") >= least)
    grams = phrases.unionByName(frequent.select(F.array("key").alias("keys"), "n"))

    size = F.size("keys")
    cuts = phrases.select("keys", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"l_keys": F.slice("keys", F.lit(1), F.col("k")), "r_keys": F.slice("keys", F.col("k") + 1, size - F.col("k"))})
    for name in ("l", "r"):
        cuts = cuts.join(grams.select(F.col("keys").alias(f"{name}_keys"), F.col("n").alias(name)), f"{name}_keys")
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    best = cuts.groupBy("keys", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(keys) - 1), m -> transform(sequence(1, size(keys) - m + 1), i -> slice(keys, i, m))))")
    inside = phrases.where(size > 2).select(F.explode(inner).alias("keys"), "n").groupBy("keys").agg(F.max("n").alias("longer"))
    alone = F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * inside_percent
    kept = best.join(inside, "keys", "left").where(alone).select("keys", "a", "cut.*")

    spelled = kept.select("*", F.posexplode("keys").alias("at", "key")).join(frequent.select("key", "lang", "word"), "key")
    spelled = spelled.groupBy("keys", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
