"""The toxicity model on pairs of words, and nearest vectors against all products; inputs are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from moodflow.llm.neighbours import nearest
from moodflow.llm.toxicity import fit_toxicity, toxicity


def test_word_pairs_are_learned(spark):
    """Neither word alone says anything: a text is labelled when it has both or none of them."""
    draw, rows = random.Random(1), []
    for i in range(1_500):
        a, b = draw.random() < 0.5, draw.random() < 0.5
        words = [f"w{draw.randrange(30)}" for _ in range(4)] + ["insult"] * a + ["group"] * b
        rows.append((i, " ".join(draw.sample(words, len(words))), int(a == b)))
    docs = spark.createDataFrame(rows + [(None, None, None), (2_000, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    found = docs.where("toxic is not null and doc_id % 3 = 0").select("toxic", toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] > 0.5) == bool(r["toxic"]) for r in found]) > 0.9
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity(F.col("text"), model)).collect())
    unlabelled = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert docs.limit(3).select(toxicity(F.col("text"), unlabelled).alias("s")).where("s = 0.5").count() == 3


def _found(spark, vectors, odd=()):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + list(odd)
    own = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), "vec_id % 20 = 0", k=20).collect():
        own.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return own


def _recall(vectors, own):
    """The share of the true neighbours found; ranks and scores must be exact."""
    hits = 0
    assert set(own) == set(range(0, len(vectors), 20))
    for query, near in own.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        near.sort()
        assert [r for r, _, _ in near] == list(range(1, 21))
        assert np.allclose([s for _, _, s in near], scores[[v for _, v, _ in near]], rtol=1e-12)
        hits += len({v for _, v, _ in near} & set(np.argsort(-scores)[:20].tolist()))
    return hits / (20 * len(own))


def test_recall_against_all_products(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 32))
    vectors = centres[draw.integers(0, 20, 3_000)] + 0.4 * draw.normal(size=(3_000, 32))
    odd = [(5_000, None), (5_020, [0.0] * 32), (5_040, [float("nan")] * 32), (5_060, [None] * 32), (None, [1.0] * 32), (5_080, [1.0])]
    assert _recall(vectors, _found(spark, vectors, odd)) >= 0.9


def test_recall_with_unequal_lengths(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(4_000, 64)) * np.exp(1.5 * draw.normal(size=(4_000, 1)))
    assert _recall(vectors, _found(spark, vectors)) >= 0.9


def test_small_tables_give_every_other_row(spark):
    own = _found(spark, np.random.default_rng(4).normal(size=(15, 8)))
    assert {query: len(near) for query, near in own.items()} == {0: 14}
    assert all(len(near) == 20 for near in _found(spark, np.random.default_rng(5).normal(size=(25, 8))).values())
    assert _found(spark, [], [(0, None)]) == {}
