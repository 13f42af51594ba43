"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are projected on random lines and each line is kept as a sorted array.  A query
looks only at the lines that point most nearly its way.  Stretching a query changes none of
its ranks, so it is taken to lie at the far end of each of these lines, and a window opens
there.  A vector collides once for every window that holds it, so collisions measure the inner
product.  Windows widen in steps (virtual rehashing: no second index) until enough vectors
pass the collision threshold, and exactly those are verified with the true inner product.

The index is split into blocks of vectors of similar length.  Queries meet the longest
vectors first.  No inner product exceeds the product of the lengths, so a query then skips the
blocks that are too short to beat what it has found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.sources.storage import fresh_location

#: Vectors of an index block, and queries that meet a block in one task.
BLOCK, CHUNK = 16_384, 8_192
#: Random lines (each has two ends), and the ends that a query looks at.
LINES, USED = 256, 32
#: Share of its windows in which a vector must lie, and vectors of a block that must pass for each neighbour asked.
COLLISIONS, SPARE = 0.5, 32

_FOUND = "query_id long, query_key long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


class CollisionIndex:
    """Sorted projections of one block of vectors, read from both ends."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 5):
        self.size = len(vectors)
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], lines))
        rising = np.argsort(vectors @ self.lines, axis=0, kind="stable").T.astype(np.int32)
        self.ends = np.concatenate([rising[:, ::-1], rising])

    def candidates(self, query: np.ndarray, wanted: int, used: int = USED, collisions: float = COLLISIONS) -> np.ndarray:
        """At least ``wanted`` vectors, or all, that lie in enough of the windows of ``query``."""
        along = query @ self.lines
        ends = np.argpartition(-np.concatenate([along, -along]), used)[:used]
        counts, start, stop = np.zeros(self.size, np.int64), 0, self.size // 8 + 1
        while True:
            counts += np.bincount(self.ends[ends, start:stop].ravel(), minlength=self.size)
            passed = np.flatnonzero(counts >= collisions * used)
            if len(passed) >= wanted or stop >= self.size:
                return passed
            start, stop = stop, stop + stop // 4 + 1


def _search(k: int):
    def search(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, float)]
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            # Lengths near the limits of a double would overflow or vanish in the projections.
            index = CollisionIndex(vectors / np.abs(vectors).max())
            for own, own_key, query in zip(queries["vec_id"].to_numpy(), queries["key"].to_numpy(), _matrix(queries["vector"])):
                near = index.candidates(query / np.abs(query).max(), SPARE * k + 1)
                near = near[ids[near] != own]
                score = vectors[near] @ query
                if len(near) > k:  # with everything that rounding may have put just below the k-th
                    keep = score >= np.partition(score, -k)[-k] - 1e-9
                    near = near[keep]
                score = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                for column, values in zip(found, (np.full(len(best), own), np.full(len(best), own_key), ids[near][best], score[best])):
                    column.append(values)
        names = ("query_id", "query_key", "vec_id", "score")
        return pa.table({name: np.concatenate(column) for name, column in zip(names, found)})

    return search


def _band(length: Column) -> Column:
    """Lengths that differ by less than a fifth share a band; lengths around 1 lie in the middle of one."""
    return F.floor(F.log2(length) * 4 + 0.5).cast("int")


def _met(rows: DataFrame, queries: DataFrame, chunks: int, bands: list[tuple[int, int, float]], k: int) -> DataFrame:
    """The best of each block of ``bands`` for the queries that it may still improve."""
    if not bands:
        return rows.sparkSession.createDataFrame([], _FOUND)
    table = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(parts).alias("parts"), F.lit(longest).alias("longest")) for b, parts, longest in bands])
    spot, chunk = F.xxhash64("vec_id", "key"), F.sequence(F.lit(0), F.lit(chunks - 1))
    parts = F.element_at(F.map_from_entries(F.transform(table, lambda b: F.struct(b["band"], b["parts"]))), F.col("band"))
    index = rows.where(F.col("band").isin([b for b, _, _ in bands])).withColumn("part", F.pmod(spot, parts).cast("int"))
    index = index.withColumn("chunk", F.explode(chunk)).select("vec_id", "key", "vector", "band", "part", "chunk")
    worth = F.filter(table, lambda b: F.col("bound").isNull() | (b["longest"] * F.col("length") * (1 + 1e-9) >= F.col("bound")))
    asked = queries.withColumn("chunk", F.pmod(spot, F.lit(chunks)).cast("int")).withColumn("to", F.explode(worth))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("to.parts") - 1)))
    own = [F.col(name).alias(name) for name in ("vec_id", "key", "vector")]  # new names: both sides come from one table
    asked = asked.select(*own, F.col("to.band").alias("band"), "part", F.col("chunk").alias("chunk"))
    place = ("band", "part", "chunk")
    return index.groupBy(*place).cogroup(asked.groupBy(*place)).applyInArrow(_search(k), _FOUND)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for each row that meets the SQL condition ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id, and a row is never its own neighbour.  A query has fewer than ``k`` only if there are
    no more rows.  Rows without an id, and vectors that are NULL, zero, or hold NULL or
    non-finite numbers, take no part; neither do vectors of another length than the most
    frequent one.  Identical rows count once; rows that share an id but not the vector are
    queries and neighbours of their own.
    """
    double = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.withColumn("__query", F.coalesce(F.expr(is_query), F.lit(False)))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), double.alias("vector"), F.col("__query").alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & sound)
    # Dividing by the largest component first keeps the squares within a double.
    top = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate(F.transform("vector", lambda x: x / F.col("top")), F.lit(0.0), lambda a, x: a + x * x)
    rows = rows.withColumn("top", top).withColumn("length", F.least(F.col("top") * F.sqrt(squares), F.lit(1e308))).withColumn("band", _band(F.col("length")))
    # One row for each vector size and band: a double has some 8,000 bands at most.
    sizes = rows.groupBy(F.size("vector").alias("size"), "band").agg(
        F.count("*").alias("n"), F.sum(F.col("is_query").cast("long")).alias("queries"), F.max("length").alias("longest")
    )
    every = Window.partitionBy("size")
    sizes = sizes.withColumn("all", F.sum("n").over(every)).orderBy(F.desc("all"), "size", F.desc("band")).collect()
    usual = [s for s in sizes if s["size"] == sizes[0]["size"]]
    chunks = sum(s["queries"] for s in usual) // CHUNK + 1
    bands = [(s["band"], s["n"] // BLOCK + 1, s["longest"]) for s in usual]
    first, held = 0, 0
    while first < len(usual) and held < SPARE * k:
        held, first = held + usual[first]["n"], first + 1
    size = usual[0]["size"] if usual else 0
    rows = rows.where(F.size("vector") == size).withColumn("key", F.xxhash64("vector")).dropDuplicates(["vec_id", "key"])
    queries = rows.where("is_query")
    found = _met(rows, queries.withColumn("bound", F.lit(None).cast("double")), chunks, bands[:first], k)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    if first < len(bands):
        where = fresh_location(rows.sparkSession, "neighbours")
        ranked.write.parquet(where)
        ranked = rows.sparkSession.read.schema(ranked.schema).parquet(where)
        bounds = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("query_key").alias("key"), F.col("score").alias("bound"))
        more = _met(rows, queries.join(bounds, ["vec_id", "key"], "left"), chunks, bands[first:], k)
        ranked = ranked.drop("rank").union(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
