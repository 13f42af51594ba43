"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short factor vector; the product of two terms' vectors is
the weight of their pair, so a word that is harmless alone can count together with
another.  The model is fitted on the driver from a bounded sample of labelled documents,
held as term numbers, and scores every document inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from moodflow.llm.words import ALNUM, slices, split_words

#: Labelled documents that a model is fitted on at most.
SAMPLE = 20_000
BITS, FACTORS = 20, 4
#: Bytes of text that are turned into terms at a time.
SLICE = 3_000_000


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and their offsets."""
    words = split_words(texts, ALNUM, lower=True)
    key = (words.owner().astype(np.int64) << BITS) | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)
    key.sort()
    new = np.ones(len(key), bool)
    new[1:] = np.diff(key) != 0
    key = key[new]
    return (key & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(key >> BITS, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; empty runs are 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out


class FactorizationMachine:
    """Second-order factorization machine with logistic loss, fitted by Adagrad."""

    def __init__(self, seed: int = 7):
        self.seed = seed
        self.bias = 0.0
        self.terms = np.zeros(0, np.int32)
        self.weights = np.zeros((1, 1 + FACTORS), np.float32)

    def _rows(self, terms: np.ndarray) -> np.ndarray:
        """Rows of the weight table; the last is that of terms unknown to the model."""
        near = np.searchsorted(self.terms, terms)
        near[near == len(self.terms)] = 0
        return np.where(self.terms[near] == terms, near, len(self.terms)) if len(self.terms) else np.zeros(len(terms), np.int64)

    def _raw(self, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.weights[rows]
        total = _sums(own, offsets)
        squares = _sums((own[:, 1:] ** 2).sum(axis=1), offsets)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total[:, 1:]

    def fit(self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 2e-4, least: int = 4):
        """``least``: documents a term must be in to get weights of its own."""
        if not len(labels):
            return self
        known, counts = np.unique(terms, return_counts=True)
        self.terms = known[counts >= least]
        draw = np.random.default_rng(self.seed)
        self.weights = np.zeros((len(self.terms) + 1, 1 + FACTORS), np.float32)
        self.weights[:-1, 1:] = draw.normal(0, 0.01, (len(self.terms), FACTORS))
        mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(mean / (1 - mean)))
        rows, speed = self._rows(terms), np.full(self.weights.shape, 1e-2, np.float32)
        lengths, bias_speed = np.diff(offsets), 1e-2
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for batch in np.array_split(order, max(1, len(order) // 64)):
                many = lengths[batch]
                inner = np.append(0, np.cumsum(many))
                own = rows[np.arange(inner[-1]) + np.repeat(offsets[batch] - inner[:-1], many)]
                raw, total = self._raw(own, inner)
                slope = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
                each = np.repeat(slope, many)[:, None].astype(np.float32)
                steps = np.hstack([each, each * (np.repeat(total, many, axis=0).astype(np.float32) - self.weights[own, 1:])])
                by = np.argsort(own, kind="stable")
                used, first = np.unique(own[by], return_index=True)
                steps = np.add.reduceat(steps[by], first, axis=0) / len(batch) if len(used) else steps
                steps, used = steps[used < len(self.terms)], used[used < len(self.terms)]
                steps += decay * self.weights[used]
                speed[used] += steps**2
                self.weights[used] -= rate * steps / np.sqrt(speed[used])
                bias_speed += slope.mean() ** 2
                self.bias -= rate * slope.mean() / np.sqrt(bias_speed)
        return self

    def predict(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(self._rows(terms), offsets)[0], -30, 30)))


@F.arrow_udf(BinaryType())
def _term_bytes(texts: pa.Array) -> pa.Array:
    found = []
    for a, b in slices(texts, SLICE):
        terms, offsets = text_terms(texts[a:b])
        found += [terms[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:])]
    return pa.array(found, pa.binary())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """A model of ``labels(doc_id, toxic)`` over ``docs(doc_id, text)``.

    Learns from at most ``sample`` labelled documents, those whose hashed ids are smallest.
    Rows without an id or a label are left out; without any label, every score is 0.5.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))  # at most `sample` short rows
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", _term_bytes("text").alias("terms")).toPandas()
    terms = [np.frombuffer(x, np.int32) for x in rows["terms"]]
    offsets = np.append(0, np.cumsum([len(x) for x in terms])).astype(np.int64)
    return FactorizationMachine().fit(np.concatenate([np.zeros(0, np.int32), *terms]), offsets, rows["toxic"].to_numpy(float))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The probability that each text is toxic; NULL and empty texts score as having no terms."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.predict(*text_terms(texts[a:b])) for a, b in slices(texts, SLICE)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
