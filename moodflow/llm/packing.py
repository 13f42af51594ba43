"""Packing of tokenised documents into fixed-length training sequences.

Packing is a cutting-stock problem: pieces of documents are cut from sequences of
``size`` tokens.  A document gives pieces of the full size, one piece that is a multiple
of ``STEP`` and one shorter tail, so every corpus has at most a few hundred distinct piece
lengths and its length histogram is all that the linear program needs, whatever the corpus
holds.  Columns (patterns of lengths that fit a sequence) are priced by a knapsack dynamic
program, the solution is rounded, and what rounding leaves is filled by subset sums.

Pieces are ranked within their length on Spark, in salted groups, and each rank falls into
one place of one pattern.  Token ids never leave the task that made them.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.sources.storage import fresh_location

SIZE, STEP = 2048, 16
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces ranked in one task.
GROUP_PIECES = 200_000

_PIECE = [("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]


def load_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k"):
    """The byte-level tokenizer ``name`` of ``folder`` (default: ``$TOKENIZER_DIR``), from its rank file."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def piece_lengths(tokens: int, size: int = SIZE, step: int = STEP) -> list[int]:
    """How a document of ``tokens`` ids is cut: full sequences, a multiple of ``step``, a tail."""
    full, rest = divmod(tokens, size)
    return [size] * full + [x for x in (rest - rest % step, rest % step) if x]


def document_pieces(text: Column, size: int = SIZE, end_id: int = 1, folder: str | None = None) -> Column:
    """The pieces of each text: start, length and CRC-32 of the little-endian 32-bit ids.

    NULL is an empty text, which is the end id alone.
    """

    @F.arrow_udf("array<struct<start: long, length: int, ids_crc32: long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(folder)
        for texts in batches:
            offsets, rows = [0], []
            for text in texts:
                ids = np.append(tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                at = 0
                for length in piece_lengths(len(ids), size):
                    rows.append((at, length, zlib.crc32(ids[at : at + length].tobytes())))
                    at += length
                offsets.append(len(rows))
            columns = zip(*rows) if rows else ([], [], [])
            entries = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _PIECE)], names=[n for n, _ in _PIECE])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)

    return pieces(text)


def _price(values: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The pattern of most value that fits ``size``: an unbounded knapsack."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = lengths <= room
        gain = np.where(fits, best[np.where(fits, room - lengths, 0)] + values, 0)
        top = int(gain.argmax())
        if gain[top] > best[room - 1] + 1e-12:
            best[room], choice[room] = gain[top], top
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return pattern


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, size: int = SIZE) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each length in one sequence) and how often to use each, so that
    together they hold every piece exactly once."""
    if not len(lengths):
        return []
    columns = np.diag(size // lengths).astype(float)
    while True:  # column generation: the basis is always a feasible solution of the linear program
        inverse = np.linalg.inv(columns)
        uses = inverse @ demand
        pattern = _price(np.maximum(inverse.sum(axis=0), 0), lengths, size)
        if inverse.sum(axis=0) @ pattern <= 1 + 1e-7:
            break
        along = inverse @ pattern
        ratio = np.where(along > 1e-9, np.maximum(uses, 0) / np.where(along > 1e-9, along, 1), np.inf)
        out = int(ratio.argmin())
        if ratio[out] <= 1e-9 and np.array_equal(columns[:, out], pattern):
            break
        columns[:, out] = pattern
    left, plan = demand.astype(np.int64).copy(), []

    def use(pattern: np.ndarray, most: int) -> None:
        held = pattern > 0
        times = min(most, int((left[held] // pattern[held]).min()))
        if times > 0:
            left[:] -= times * pattern
            plan.append((pattern, times))

    for k in np.argsort(-uses):
        use(columns[:, k].astype(np.int64), int(uses[k] + 1e-6))
    while left.any():  # what rounding down has left: the longest piece, and the best fill of its sequence
        first = int(np.flatnonzero(left)[lengths[left > 0].argmax()])
        pattern = np.zeros(len(lengths), np.int64)
        pattern[first] = 1
        reached: list[int] = [1]
        room = size - int(lengths[first])
        steps = []
        for k in np.flatnonzero(left)[np.argsort(-lengths[left > 0])]:
            for _ in range(min(int(left[k]) - (k == first), room // int(lengths[k]))):
                reached.append(reached[-1] | (reached[-1] << int(lengths[k])) & ((1 << (room + 1)) - 1))
                steps.append(int(k))
        total = reached[-1].bit_length() - 1
        for k, before in zip(reversed(steps), reversed(reached[:-1])):
            if not before >> total & 1:
                pattern[k] += 1
                total -= int(lengths[k])
        use(pattern, int(left.max()))
    return plan


def _places(lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, pieces in a sequence, first sequence, offset) in rank order."""
    places: dict[int, list[tuple[int, int, int, int]]] = {int(x): [] for x in lengths}
    taken, sequence = dict.fromkeys(places, 0), 0
    for pattern, times in plan:
        offset = 0
        for k in np.flatnonzero(pattern):
            length, many = int(lengths[k]), int(pattern[k])
            places[length].append((taken[length], many, sequence, offset))
            taken[length] += many * times
            offset += many * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def _place_column(length: Column, rank: Column, places: dict[int, np.ndarray]) -> Column:
    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        found = np.zeros((2, len(ranks)), np.int64)
        for size in np.unique(lengths):
            own = np.flatnonzero(lengths == size)
            rows = places[int(size)]
            first, many, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1].T
            turn, slot = np.divmod(ranks[own] - first, many)
            found[:, own] = sequence + turn, offset + slot * size
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    return place(length, rank)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE, folder: str | None = None) -> DataFrame:
    """One row for each piece of a document, with its sequence and its offset there.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``; offsets of a sequence have
    no gaps.  NULL and empty texts are packed as their end id.  Rows that share an id, or have
    none, are packed each on their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    where = fresh_location(spark, "pieces")
    cut = docs.select(F.col(doc_id).alias("doc_id"), document_pieces(F.col(text), size, folder=folder).alias("pieces"))
    total = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("doc_tokens")
    cut.select("doc_id", total, F.explode("pieces").alias("piece")).select("doc_id", "doc_tokens", "piece.*").write.parquet(where)
    pieces = spark.read.parquet(where)
    counts = sorted(pieces.groupBy("length").count().collect())
    lengths, demand = (np.array([r[k] for r in counts], np.int64) for k in (0, 1))
    places = _places(lengths, cutting_patterns(lengths, demand, size))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(int(demand.sum()) // GROUP_PIECES + 16)))
    own = Window.partitionBy("length", "salt")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "salt").count()
    firsts = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = salted.withColumn("rank", F.row_number().over(own.orderBy("doc_id", "start", "ids_crc32")) - 1)
    placed = ranked.join(firsts, ["length", "salt"]).withColumn("place", _place_column(F.col("length"), F.col("first") + F.col("rank"), places))
    return placed.select(
        F.col("doc_id").alias(doc_id), "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"
    )
