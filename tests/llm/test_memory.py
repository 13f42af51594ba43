"""Tasks hold little besides their input; texts and hashes are made up."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodflow.llm.decontamination import Benchmark, _annotator
from moodflow.llm.phrases import _route
from moodflow.llm.similarity import _ENTRY, _SET, COUNTER_BITS, SIGNATURE, _deal, _set_bytes, _set_hashes, _shingles, _slot, frequency_sketch, similar_candidates


@pytest.fixture
def peak():
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()


def test_suffixes_are_sent_in_small_batches(peak):
    words = np.random.default_rng(1).integers(0, 50_000, (100, 10_000))
    batch = pa.record_batch({"text": [" ".join(map(str, row)) for row in words.tolist()], "lang": ["en"] * len(words)})
    sent = [(x.nbytes, sum(len(c.as_buffer()) // 4 for c in x["counts"])) for x in _route(64, {})(iter([batch]))]
    assert sum(n for _, n in sent) == words.size
    assert max(size for size, _ in sent) < 8_000_000
    assert peak() < 110_000_000


def test_prefixes_are_compared_in_parts(peak):
    draw, n = np.random.default_rng(2), 20_000
    sets, entries = np.zeros(n, _SET), np.zeros(100 * n, _ENTRY)
    sets["tag"] = sets["component"] = sets["group"] = np.arange(n)
    sets["n"] = 600
    entries["token"], entries["set"], entries["early"] = draw.integers(0, 1 << 60, len(entries)), np.repeat(np.arange(n), 100), True
    entries["token"][100:200] = entries["token"][:100]
    assert np.sort(similar_candidates(sets, entries, 80)).tolist() == [[0, 1]]
    assert peak() < 100_000_000


def test_frequency_sketch_counts_every_shingle(spark):
    texts = [f"a b c d{i % 7} e f" for i in range(50)] + [None, "", "one"]
    found = frequency_sketch(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), 4)
    assert found.tolist() == np.bincount(_slot(_shingles(pa.array(texts), 4)[1]), minlength=1 << COUNTER_BITS).tolist()
    assert frequency_sketch(spark.range(0).select(F.lit("a").alias("text")), 4).sum() == 0


def test_benchmark_passages_are_sought_in_small_shards(spark, peak):
    item = " ".join(f"item{i}" for i in range(12))
    texts = pa.array([f"{'some words of a text ' * 100}{item if i % 1000 == 7 else ''}" for i in range(10_000)])
    shared = SimpleNamespace(value=Benchmark(["a"], [item], 10))
    before = pa.nulls(len(texts), pa.struct([("hits", pa.null())]))
    (found,) = _annotator(shared).func(iter([(texts, before)]))
    assert [i for i, x in enumerate(found.field("matches").to_pylist()) if x] == list(range(7, 10_000, 1000))
    assert peak() < 150_000_000
    # Another block of the benchmark adds to what the first has found.
    other = SimpleNamespace(value=Benchmark(["b"], ["item0 item1 item2"], 10))
    (both,) = _annotator(other).func(iter([(texts, found)]))
    assert both.field("hits").equals(found.field("hits"))
    assert [[m["item_id"] for m in x] for x in both.field("matches").to_pylist() if x] == [["a", "b"]] * 10


def test_prefixes_are_sent_compactly():
    draw, n, length = np.random.default_rng(4), 2_000, 64
    tags = draw.integers(0, 1 << 62, n)
    rows = {"tag": tags, "component": tags, "n": np.full(n, 400, np.int32)}
    rows |= {name: pa.array([draw.bytes(size) for _ in range(n)], pa.binary()) for name, size in (("signature", SIGNATURE // 8), ("prefix", 8 * length))}
    (sent,) = _deal(4, 85)(iter([pa.record_batch(rows)]))
    size = sum(len(pa.compress(x.as_buffer(), codec="lz4")) for name in ("sets", "entries") for x in sent[name])
    assert size < n * (length * 10 + 16 * 52)


def test_full_sets_are_sent_in_fewer_bytes():
    draw = np.random.default_rng(5)
    for n in (0, 1, 7, 8, 9, 400, 3_000):
        hashes = np.unique(np.append(draw.integers(0, 1 << 64, n, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)[:n]))
        packed = _set_bytes(hashes)
        assert _set_hashes(pa.py_buffer(packed)).tolist() == hashes.tolist()
        assert len(packed) <= 33 + 7.125 * len(hashes)
