"""The recurrent model's gradients and scores, and word counts against plain Python; texts are made up."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodflow.llm.language_model import BATCH, END, HIDDEN, WINDOW, RecurrentModel, _softmax, _windows, fit_language_model, score_documents, tokens


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_gradients_equal_differences():
    model, draw = RecurrentModel(), np.random.default_rng(1)
    model.weights = {k: w.astype(float) * 5 for k, w in model.weights.items()}
    windows = draw.integers(0, 1024, (5, 6))
    windows[1, 4:] = -1
    grad, _ = model.gradients(windows, np.zeros((5, HIDDEN)))
    for name, weights in model.weights.items():
        for at in np.argsort(-np.abs(grad[name]).ravel())[:6]:
            at, losses = np.unravel_index(at, weights.shape), []
            for step in (1e-5, -2e-5):
                weights[at] += step
                losses.append(model.gradients(windows, np.zeros((5, HIDDEN)))[1])
            weights[at] += 1e-5
            assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_training_windows_cover_whole_documents():
    draw = np.random.default_rng(5)
    documents = [draw.integers(0, 1024, n) for n in [1, WINDOW, WINDOW + 1, 2_000, *draw.integers(1, 300, 2 * BATCH)]]
    open_ones, read = [], []
    for windows, lanes in _windows(iter(documents)):
        held = [open_ones.pop(i) for i in reversed(lanes)][::-1]
        read += open_ones
        held += [[] for _ in range(len(windows) - len(held))]
        open_ones = [[*words, *row[row >= 0]] for words, row in zip(held, windows)]
    assert sorted(read + open_ones) == sorted(x.tolist() for x in documents)
    assert RecurrentModel().fit(iter(documents)) == sum(map(len, documents))


def test_training_carries_state_as_scoring_does():
    model, words = RecurrentModel(), np.random.default_rng(6).integers(0, 1024, 3 * WINDOW)
    model.weights = {k: w * 5 for k, w in model.weights.items()}
    state, before, loss = np.zeros((1, HIDDEN), np.float32), np.array([END]), 0.0
    for window in words.reshape(3, 1, WINDOW):
        loss += model.gradients(window, state, before)[1] * WINDOW
        before = window[:, -1]
    assert model.score(words, np.array([0, len(words)]))[0] == pytest.approx(-loss / math.log(10), rel=1e-4)


def test_training_steps_use_their_memory_again():
    model, windows = RecurrentModel(), np.random.default_rng(8).integers(0, 1024, (BATCH, WINDOW))
    state = np.zeros((BATCH, HIDDEN), np.float32)
    model.gradients(windows, state)
    tracemalloc.start()
    model.gradients(windows, state)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000


def test_probabilities_of_extreme_values():
    found = _softmax(np.array([[900, 0, 0], [-900, -900, -900], [1, 1, 1]], np.float32))
    assert found == pytest.approx(np.array([[1, 0, 0], [1 / 3] * 3, [1 / 3] * 3]))


def test_small_tables_are_read_once_a_turn(spark):
    text = " ".join(random.Random(7).choices(["a", "b", "c", "d"], k=2_000))
    model, vocabulary = fit_language_model(spark.createDataFrame([(text,)], "text string"), turns=1)
    words = vocabulary.number(tokens(pa.array([text]))[0])
    expected = RecurrentModel()
    expected.expect(np.bincount(words, minlength=1024))
    expected.fit(iter([words]))
    for name, weights in expected.weights.items():
        assert model.weights[name] == pytest.approx(weights, abs=1e-4)


def test_vocabulary_counts_words_that_are_rare_in_each_part(spark):
    rows = [("shared shared " + " ".join(f"part{part}word{i}" for i in range(4_200) for _ in range(3)),) for part in range(3)]
    _, vocabulary = fit_language_model(spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "text string"), turns=0)
    assert vocabulary.number(tokens(pa.array(["shared"]))[0][:1]) == 2


def test_counts_are_exact_and_word_order_helps(spark):
    draw = random.Random(2)
    follow = {w: draw.sample(range(40), 2) for w in range(40)}
    rows = []
    for i in range(300):
        word, text = draw.randrange(40), []
        for _ in range(draw.choice([5, 30, 200])):
            word = draw.choice(follow[word])
            text.append(f"Word{word}" if draw.random() < 0.98 else f"rare{draw.randrange(10**6)}")
        rows.append((i, " ".join(text)))
    rows += [(300, None), (301, ""), (302, "only"), (302, "only"), (None, "Word1 word2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = score_documents(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(found) == len(rows)
    train = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in _words(t))
    total, distinct = sum(train.values()), len(train)
    expected = sorted(
        ((i, i is not None and i % 7 == 2, len(_words(t)), sum(train[w] > 0 for w in _words(t)), total) for i, t in rows), key=str
    )
    assert sorted((tuple(r)[:5] for r in found), key=str) == expected
    texts = dict(rows)
    for r in found:
        base = sum(math.log10((train[w] + 1) / (total + distinct + 1)) for w in _words(texts[r["doc_id"]]))
        assert r["base_score"] == pytest.approx(base, abs=1e-6)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, F.lit(False)).count() == 0
