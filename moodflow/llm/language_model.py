"""Document log-likelihoods from a gated recurrent language model.

Frequent words of the training documents form the model's vocabulary, in classes of equal
size: a word's probability is that of its class times that within the class, so a step
costs two short softmaxes.  A word outside the vocabulary is the unknown word times its
share of all unknown words in the training corpus.  These shares, and a plain word-count
score to compare with, come from counts of every word, gathered by hash range on Spark.

Training is truncated back-propagation in numpy over whole documents: consecutive windows
cover all their words, and the state is carried from window to window, as in scoring.  Every
task fits a copy of the model on its documents, and the copies are averaged after each turn.
Every turn reads each document once, whatever the size of the corpus.  Training starts from how
often each word of the vocabulary occurs, so it has only the influence of context to learn.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import SPACED, Words, slices, split_words
from moodflow.sources.storage import fresh_location

#: Words of the vocabulary as classes times words of a class, and the size of the state.
CLASSES, MEMBERS, HIDDEN = 32, 32, 24
#: Steps of a training window, and of a scoring window.
WINDOW, STRETCH = 24, 64
#: Words whose probabilities are worked out at once, to stay in a core's cache.
PART = 4096
#: Turns of training, windows of a step, and the step size.
TURNS, BATCH, RATE = 4, 64, 0.02
#: Characters of text whose words share a hash range.
RANGE_CHARS = 32_000_000

END, UNKNOWN = 0, 1
_END_HASH = np.uint64(0x5E9D)


@dataclass
class Vocabulary:
    """The hashes of known words, sorted, and the number of each."""

    hashes: np.ndarray
    numbers: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[near] == hashes, self.numbers[near], UNKNOWN)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text and one end mark, and their offsets."""
    words: Words = split_words(texts, SPACED, lower=True)
    offsets = words.offsets + np.arange(len(texts) + 1)
    hashes = np.full(offsets[-1], _END_HASH)
    hashes[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return hashes, offsets


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along each row, in place."""
    if max(x.max(initial=0), -x.min(initial=0)) > 60:  # smaller values need no shift to stay in range
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


class RecurrentModel:
    """A gated recurrent unit with a class-factored softmax; ``weights`` are plain arrays."""

    def __init__(self, seed: int = 3):
        draw, size = np.random.default_rng(seed), CLASSES * MEMBERS
        shapes = {"inputs": (size, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "state": (HIDDEN, HIDDEN)}
        shapes |= {"classes": (HIDDEN + 1, CLASSES), "members": (CLASSES, HIDDEN + 1, MEMBERS)}
        self.weights = {k: draw.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
        self._memory: dict[str, np.ndarray] = {}

    def _held(self, name: str, *shape: int) -> np.ndarray:
        """An array to fill, in memory that the next call with this name uses again: fresh memory costs more than the sums."""
        size, kind = math.prod(shape), self.weights["state"].dtype
        held = self._memory.get(name)
        if held is None or held.size < size or held.dtype != kind:
            held = self._memory[name] = np.empty(size, kind)
        return held[:size].reshape(shape)

    def expect(self, counts: np.ndarray) -> None:
        """Let words be as likely as their ``counts`` make them, before any context."""
        n = (counts + 1.0).reshape(CLASSES, MEMBERS)
        self.weights["classes"][-1] = np.log(n.sum(axis=1) / n.sum())
        self.weights["members"][:, -1] = np.log(n / n.sum(axis=1, keepdims=True))

    def run(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """States before the first and after each step (a row of ``words`` each), and what their gradient needs.

        The next run overwrites them.  Every gate has its own block of memory, as the time goes into many small operations.
        """
        steps, lanes = words.shape
        rows = self.weights["inputs"].take(words.ravel(), axis=0, out=self._held("rows", words.size, 3 * HIDDEN), mode="clip")
        inputs = self._held("inputs", steps, 3, lanes, HIDDEN)
        inputs[:] = rows.reshape(steps, lanes, 3, HIDDEN).transpose(0, 2, 1, 3)
        inputs[:, :2] *= 0.5  # a gate is (1 + tanh(x / 2)) / 2
        from_gates, from_state = 0.5 * _blocks(self.weights["gates"]), self.weights["state"]
        states, gates = self._held("states", steps + 1, lanes, HIDDEN), self._held("gates", steps, 2, lanes, HIDDEN)
        freshs, moves = self._held("freshs", 2, steps, lanes, HIDDEN)
        states[0] = state
        for old, new, gate, fresh, move, given in zip(states, states[1:], gates, freshs, moves, inputs):
            np.matmul(old, from_gates, out=gate)
            gate += given[:2]
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            np.multiply(gate[0], old, out=move)
            np.dot(move, from_state, out=fresh)
            fresh += given[2]
            np.tanh(fresh, out=fresh)
            np.subtract(old, fresh, out=move)
            np.multiply(move, gate[1], out=new)
            new += fresh
        return states, gates, freshs, moves

    def _outputs(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each of the sorted ``words``, probabilities of all classes and of all words of its own; and where classes start."""
        edges = np.searchsorted(words, np.arange(0, CLASSES * MEMBERS + 1, MEMBERS))
        classes, members = self._held("classes", len(words), CLASSES), self._held("members", len(words), MEMBERS)
        np.dot(states, self.weights["classes"], out=classes)
        for c in np.flatnonzero(np.diff(edges)):
            np.dot(states[edges[c] : edges[c + 1]], self.weights["members"][c], out=members[edges[c] : edges[c + 1]])
        return _softmax(classes), _softmax(members), edges

    def log_probability(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word after the state beside it."""
        found = np.empty(len(words), states.dtype)
        for a in range(0, len(words), PART):
            own = words[a : a + PART]
            order = np.argsort(own.astype(np.int16), kind="stable")
            own, each = own[order], np.arange(len(own))
            classes, members, _ = self._outputs(_with_one(states[a : a + PART], order), own)
            found[a + order] = np.log10(classes[each, own // MEMBERS] + 1e-30) + np.log10(members[each, own % MEMBERS] + 1e-30)
        return found

    def gradients(
        self, windows: np.ndarray, state: np.ndarray, before: np.ndarray | None = None, grad: dict[str, np.ndarray] | None = None
    ) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the loss over windows of words (a row each; -1: none), and the loss in nats a word.

        ``before`` has the word in front of each window, if it is not an end mark.  ``state``
        is that in front of the windows, and is then set to that behind them.  ``grad`` has
        arrays to fill, if there are any.
        """
        first = np.full(len(windows), END) if before is None else before
        inputs = np.vstack([first, np.maximum(windows.T[:-1], 0)])
        states, gates, freshs, moves = self.run(state, inputs)
        state[:] = states[-1]
        grad = {k: np.empty_like(w) for k, w in self.weights.items()} if grad is None else grad
        for k in ("inputs", "members"):
            grad[k][:] = 0

        words = windows.T.ravel()
        order = np.argsort(words.astype(np.int16), kind="stable")
        order = order[np.searchsorted(words[order], 0) :]
        words, each, many = words[order], np.arange(len(order)), max(1, len(order))
        wide = _with_one(states[1:].reshape(-1, HIDDEN), order)
        classes, members, edges = self._outputs(wide, words)
        kind, member = words // MEMBERS, words % MEMBERS
        loss = -np.log(classes[each, kind] + 1e-30).sum() - np.log(members[each, member] + 1e-30).sum()
        classes[each, kind] -= 1
        members[each, member] -= 1
        np.dot(wide.T, classes, out=grad["classes"])
        own, to_states = np.empty((len(order), HIDDEN), wide.dtype), np.ascontiguousarray(self.weights["members"][:, :HIDDEN].swapaxes(1, 2))
        for c in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[c], edges[c + 1])
            np.dot(wide[rows].T, members[rows], out=grad["members"][c])
            np.dot(members[rows], to_states[c], out=own[rows])
        own += classes @ self.weights["classes"][:HIDDEN].T
        back = np.zeros((inputs.size, HIDDEN), wide.dtype)
        back[order] = own

        # What does not depend on later steps is computed for all steps at once: the factors of
        # the change of a state that reach, in this order, the state before it through the reset
        # gate, the reset gate, the keep gate, the fresh state, and the state before it as it is.
        olds, factors = states[:-1], self._held("factors", len(inputs), 5, *state.shape)
        factors[:, 0], factors[:, 4] = gates[:, 0], gates[:, 1]
        np.subtract(1, gates, out=factors[:, 1:3])
        freshs *= freshs
        np.subtract(1, freshs, out=freshs)
        np.multiply(factors[:, 2], freshs, out=factors[:, 3])
        factors[:, 1:3] *= gates
        factors[:, 1] *= olds
        factors[:, 2] *= moves
        from_state, from_gates = self.weights["state"].T.copy(), _blocks(self.weights["gates"]).swapaxes(1, 2).copy()
        later, held, more = np.zeros_like(state), np.empty_like(state), np.empty((2, *state.shape), wide.dtype)
        for change, after in zip(factors[::-1], back.reshape(olds.shape)[::-1]):
            later += after
            change[2:] *= later
            np.dot(change[3], from_state, out=held)
            change[:2] *= held
            np.matmul(change[1:3], from_gates, out=more)
            np.add(change[0], change[4], out=later)
            later += more[0]
            later += more[1]

        order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
        changes = self._held("rows", *inputs.shape, 3, HIDDEN)
        changes[:] = factors[:, 1:4].transpose(0, 2, 1, 3)
        changes = changes.reshape(-1, 3 * HIDDEN)
        np.dot(np.multiply(gates[:, 0], olds, out=freshs).reshape(-1, HIDDEN).T, changes[:, 2 * HIDDEN :], out=grad["state"])
        np.dot(olds.reshape(-1, HIDDEN).T, changes[:, : 2 * HIDDEN], out=grad["gates"])
        # Sums over equal words, as products with a column for each word of a class.
        words, changes = inputs.ravel()[order], changes.take(order, axis=0, out=self._held("inputs", *changes.shape), mode="clip")
        which = np.zeros((len(words), MEMBERS), wide.dtype)
        which[np.arange(len(words)), words % MEMBERS] = 1
        edges = np.searchsorted(words, np.arange(0, CLASSES * MEMBERS + 1, MEMBERS))
        for c in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[c], edges[c + 1])
            np.dot(which[rows].T, changes[rows], out=grad["inputs"][c * MEMBERS : (c + 1) * MEMBERS])
        for g in grad.values():
            g /= many
        return grad, float(loss / many)

    def fit(self, documents: Iterator[np.ndarray], rate: float = RATE) -> int:
        """One pass of Adam over all words of the documents; returns how many there were."""
        weights = np.concatenate([w.ravel() for w in self.weights.values()])
        slopes, means, squares = np.empty_like(weights), np.zeros_like(weights), np.zeros_like(weights)
        parts = list(zip(*(np.array_split(x, 6) for x in (weights, slopes, means, squares))))  # each fits in a core's cache
        edges = np.cumsum([w.size for w in self.weights.values()])[:-1]
        grad = {k: x.reshape(w.shape) for (k, w), x in zip(self.weights.items(), np.split(slopes, edges))}
        self.weights = {k: x.reshape(w.shape) for (k, w), x in zip(self.weights.items(), np.split(weights, edges))}
        state, last, total = np.zeros((0, HIDDEN), np.float32), np.zeros(0, int), 0
        for n, (windows, lanes) in enumerate(_windows(documents), 1):
            fresh = len(windows) - len(lanes)
            state = np.vstack([state[lanes], np.zeros((fresh, HIDDEN), np.float32)])
            self.gradients(windows, state, np.append(last[lanes], np.full(fresh, END)), grad)
            last = windows[:, -1]
            total += int((windows >= 0).sum())
            pace = rate * math.sqrt(1 - 0.99**n) / (1 - 0.9**n)
            for own, slope, first, second in parts:
                first *= 0.9  # the running means are held as sums, 10 and 100 times as large
                first += slope
                slope *= slope
                second *= 0.99
                second += slope
                np.sqrt(second, out=slope)
                slope += 1e-5
                np.divide(first, slope, out=slope)
                slope *= pace
                own -= slope
        return total

    def score(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 probability of each whole document; longer ones keep their state between stretches."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        total, state, before = np.zeros(len(lengths)), np.zeros((len(lengths), HIDDEN), np.float32), np.full(len(lengths), END)
        for a in range(0, int(lengths.max(initial=0)), STRETCH):
            states, targets, lanes = [], [], []
            for t in range(a, a + STRETCH):
                active = int(np.searchsorted(-lengths[order], -t, side="left"))
                if not active:
                    break
                state = self.run(state[:active], before[None, :active])[0][1].copy()
                before = words[offsets[order[:active]] + t]
                states.append(state)
                targets.append(before)
                lanes.append(np.arange(active))
            log = self.log_probability(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(lanes), log, minlength=len(total))
        found = np.empty_like(total)
        found[order] = total
        return found


def _blocks(gates: np.ndarray) -> np.ndarray:
    """The weights of each gate as a matrix of its own."""
    return np.ascontiguousarray(gates.reshape(HIDDEN, 2, HIDDEN).swapaxes(0, 1))


def _with_one(states: np.ndarray, order: np.ndarray) -> np.ndarray:
    """States in another order, with a column of ones for the constant terms."""
    wide = np.ones((len(order), HIDDEN + 1), states.dtype)
    wide[:, :HIDDEN] = states.take(order, axis=0)
    return wide


def _average(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {k: a[k] + b[k] for k in a}


def _windows(documents: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive windows that cover every document, up to ``BATCH`` documents side by side.

    With the windows (a row each; -1: none) come the rows of the windows before that the first
    of them go on from; the others start a document.
    """
    documents, held = iter(documents), []
    while True:
        lanes = [i for i, (words, at) in enumerate(held) if at + WINDOW < len(words)]
        held = [(held[i][0], held[i][1] + WINDOW) for i in lanes]
        held += [(words, 0) for words in islice(documents, BATCH - len(held))]
        if not held:
            return
        parts = [words[at : at + WINDOW] for words, at in held]
        windows = np.full((len(held), WINDOW), -1)
        windows[np.arange(WINDOW) < np.array([len(x) for x in parts])[:, None]] = np.concatenate(parts)
        yield windows, np.array(lanes, int)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each batch of documents."""
    for batch in batches:
        for a, b in slices(batch["text"]):
            words, counts = np.unique(tokens(batch["text"][a:b])[0], return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _number_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each vocabulary number occurs in the numbered documents of a task."""
    total = np.zeros(CLASSES * MEMBERS, np.int64)
    for batch in batches:
        for words in batch["words"]:
            total += np.bincount(np.frombuffer(words.as_buffer(), "<u2"), minlength=len(total))
    yield pa.record_batch({"number": np.arange(len(total)), "n": total})


def _numbered(vocabulary: Vocabulary):
    """Each document as the vocabulary numbers of all its words."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                hashes, offsets = tokens(batch["text"][a:b])
                numbers = vocabulary.number(hashes).astype("<u2")
                yield pa.record_batch({"words": pa.array([numbers[i:j].tobytes() for i, j in zip(offsets, offsets[1:])], pa.binary())})

    return number


def fit_language_model(texts: DataFrame, turns: int = TURNS) -> tuple[RecurrentModel, Vocabulary]:
    """A model of the column ``text``, trained on every word of every document."""
    spark = texts.sparkSession
    size = CLASSES * MEMBERS - 2
    counts = texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("word") != int(_END_HASH))
    top = np.array([r[0] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()], np.int64).view(np.uint64)
    hashes, numbers = np.append(top, _END_HASH), np.append(np.arange(len(top)) + 2, END)
    order = np.argsort(hashes)
    vocabulary, model = Vocabulary(hashes[order], numbers[order]), RecurrentModel()
    where = fresh_location(spark, "word-numbers")
    texts.select("text").mapInArrow(_numbered(vocabulary), "words binary").write.parquet(where)
    documents = spark.read.schema("words binary").parquet(where)
    numbered = documents.mapInArrow(_number_counts, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).collect()  # a row for each word of the vocabulary
    occurring = np.zeros(CLASSES * MEMBERS)
    for number, n in numbered:
        occurring[number] = n
    model.expect(occurring)

    def fit(turn: int, weights: dict[str, np.ndarray]):
        def on_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = [np.frombuffer(x.as_buffer(), "<u2") for batch in batches for x in batch["words"]]
            if documents:
                own = RecurrentModel()
                own.weights = {k: w.copy() for k, w in weights.items()}
                order = np.random.default_rng(turn).permutation(len(documents))
                n = own.fit((documents[i] for i in order), RATE / 2**turn)  # the average weighs each task by its words
                out = io.BytesIO()
                np.savez(out, n=np.float64(n), **{k: w * np.float64(n) for k, w in own.weights.items()})
                yield pa.record_batch({"weights": pa.array([out.getvalue()], pa.binary())})

        return on_task

    for turn in range(turns):
        copies = documents.mapInArrow(fit(turn, model.weights), "weights binary").rdd
        copies = copies.map(lambda row: dict(np.load(io.BytesIO(row[0])))).map(lambda w: (True, w))
        nothing = (False, None)
        held, total = copies.treeAggregate(
            nothing, lambda a, b: b if not a[0] else (True, _average(a[1], b[1])), lambda a, b: (b if not a[0] else a if not b[0] else (True, _average(a[1], b[1]))), 3
        )
        if held:
            n = total.pop("n")
            model.weights = {k: (w / n).astype(np.float32) for k, w in total.items()}
    return model, vocabulary


_COUNTS = pa.schema([("hash_range", pa.int32()), ("run", pa.int64()), ("words", pa.binary()), ("entries", pa.binary()), ("docs", pa.int32())])
_COUNTS_SQL = "hash_range int, run long, words binary, entries binary, docs int"
_DOC = np.dtype([("id", "<i8"), ("null", "?"), ("held", "?"), ("tokens", "<i4"), ("unknown", "<i4"), ("log", "<f8")])
_SUMS = np.dtype([("known", "<i4"), ("log", "<f8"), ("unknown_log", "<f8")])
_WORD = np.dtype([("hash", "<u8"), ("train", "<i4")])
_ENTRY = np.dtype([("word", "<i4"), ("doc", "<i4"), ("n", "<i4")])


def _score(shared: Broadcast, ranges: int):
    """Scores whole documents with the model, and deals their word counts out by hash range."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = shared.value
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch["text"]):
                hashes, offsets = tokens(batch["text"][a:b])
                numbers, owner = vocabulary.number(hashes), np.repeat(np.arange(b - a), np.diff(offsets))
                ids = batch["id"][a:b]
                docs = np.zeros(b - a, _DOC)
                docs["id"], docs["null"] = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
                docs["held"], docs["tokens"] = batch["held_out"][a:b].to_numpy(zero_copy_only=False), np.diff(offsets)
                docs["unknown"] = np.bincount(owner[numbers == UNKNOWN], minlength=b - a)
                docs["log"] = model.score(numbers, offsets)
                rows = [{"hash_range": run % ranges, "run": run, "entries": docs.tobytes()}]
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = hashes[1:] != hashes[:-1]
                new = fresh.copy()
                new[1:] |= owner[1:] != owner[:-1]
                first = np.flatnonzero(new)
                entries = np.zeros(len(first), _ENTRY)
                entries["doc"], entries["n"] = owner[first], np.diff(np.append(first, len(hashes)))
                entries["word"] = np.cumsum(fresh)[first] - 1
                words = np.zeros(fresh.sum(), _WORD)
                words["hash"] = hashes[fresh]
                words["train"] = np.bincount(entries["word"], entries["n"] * ~docs["held"][entries["doc"]], minlength=len(words))
                where = ((words["hash"] >> np.uint64(32)).astype(np.int64) * ranges) >> 32
                edges = np.searchsorted(where, np.arange(ranges + 1))
                starts = np.searchsorted(entries["word"], edges)
                for r in np.flatnonzero(np.diff(edges)):
                    own = entries[starts[r] : starts[r + 1]].copy()
                    own["word"] -= edges[r]
                    columns = b"".join(np.ascontiguousarray(own[c]).view(np.uint8).reshape(-1, 4).T.tobytes() for c in ("word", "doc", "n"))
                    rows.append({"hash_range": int(r), "run": run, "words": words[edges[r] : edges[r + 1]].tobytes(), "entries": columns, "docs": b - a})
                yield pa.RecordBatch.from_pylist(rows, schema=_COUNTS)
                run += 1

    return score


_TOTALS = ("n", "v", "unknown_n", "unknown_v")
_RESULT_SQL = "run long, docs binary, sums binary, n long, v long, unknown_n long, unknown_v long"
_RESULT = pa.schema([("run", pa.int64()), ("docs", pa.binary()), ("sums", pa.binary()), *((k, pa.int64()) for k in _TOTALS)])


def _count(shared: Broadcast):
    """Counts the training words of one hash range, and sums log10(count + 1) over each document's words."""

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        heads = rows.filter(pc.is_null(rows["words"]))
        out = [{"run": run, "docs": docs} for run, docs in zip(heads["run"].to_pylist(), heads["entries"].to_pylist())]
        rows = rows.filter(pc.is_valid(rows["words"]))
        words = [np.zeros(0, _WORD), *[np.frombuffer(x, _WORD) for x in rows["words"].to_pylist()]]
        every = np.concatenate(words)
        hashes, which = np.unique(every["hash"], return_inverse=True)
        counts = np.bincount(which, every["train"], minlength=len(hashes)).astype(np.int64)
        unknown = shared.value[1].number(hashes) == UNKNOWN
        logs, at = np.log10(counts + 1), 0
        for own, packed, run, docs in zip(words[1:], rows["entries"], rows["run"].to_pylist(), rows["docs"].to_pylist()):
            planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(3, 4, -1)
            word, doc, n = (np.ascontiguousarray(x.T).view("<i4").ravel() for x in planes)
            word = which[at : at + len(own)][word]
            at += len(own)
            sums = np.zeros(docs, _SUMS)
            sums["known"] = np.bincount(doc, n * (counts[word] > 0), minlength=docs)
            sums["log"] = np.bincount(doc, n * logs[word], minlength=docs)
            sums["unknown_log"] = np.bincount(doc, n * logs[word] * unknown[word], minlength=docs)
            used = np.flatnonzero(np.bincount(doc, minlength=docs))
            out.append({"run": run, "sums": used.astype("<i4").tobytes() + sums[used].tobytes()})
        seen = counts > 0
        totals = (counts.sum(), seen.sum(), counts[unknown].sum(), (seen & unknown).sum())
        return pa.Table.from_pylist([*out, {k: int(v) for k, v in zip(_TOTALS, totals)}], schema=_RESULT)

    return count


_OUT = [("id", pa.int64()), ("held_out", pa.bool_()), *((k, pa.int64()) for k in ("n_tokens", "n_known", "n_unknown")), *((k, pa.float64()) for k in ("log", "unknown_log", "model_log"))]
_OUT_SQL = "id long, held_out boolean, n_tokens long, n_known long, n_unknown long, log double, unknown_log double, model_log double"


def _gather(key: tuple, rows: pa.Table) -> pa.Table:
    """The documents of one run, with their sums over all hash ranges."""
    own = np.concatenate([np.zeros(0, _DOC), *[np.frombuffer(x, _DOC) for x in rows["docs"].to_pylist() if x is not None]])
    total = {k: np.zeros(len(own)) for k in _SUMS.names}
    for x in (x for x in rows["sums"].to_pylist() if x is not None):
        many = len(x) // (4 + _SUMS.itemsize)
        used, part = np.frombuffer(x[: 4 * many], "<i4"), np.frombuffer(x[4 * many :], _SUMS)
        for k in total:
            total[k][used] += part[k]
    columns = [pa.array(own["id"], mask=own["null"]), own["held"], own["tokens"], total["known"].astype(np.int64), own["unknown"], total["log"], total["unknown_log"], own["log"]]
    return pa.table([pa.array(c).cast(t) for c, (_, t) in zip(columns, _OUT)], names=[n for n, _ in _OUT])


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each whole document is under a model of the documents that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end mark), ``n_known`` (those
    that training documents hold), ``train_tokens``, ``base_score`` (log10 probability from
    add-one word counts) and ``score`` (log10 probability from the recurrent model).

    NULL and empty texts are an end mark alone.  Repeated ids are scored row by row.  Without
    training documents, scores come from untrained weights.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    model = spark.sparkContext.broadcast(fit_language_model(own.where(~F.col("held_out"))))
    ranges = int((own.agg(F.sum(F.length("text"))).head()[0] or 0) // RANGE_CHARS) + 8
    where = fresh_location(spark, "word-counts")
    own.mapInArrow(_score(model, ranges), _COUNTS_SQL).groupBy("hash_range").applyInArrow(_count(model), _RESULT_SQL).write.parquet(where)
    sums = spark.read.schema(_RESULT_SQL).parquet(where)
    n, v, unknown_n, unknown_v = (x or 0 for x in sums.agg(*[F.sum(k) for k in _TOTALS]).head())
    found = sums.where("run is not null").select("run", "docs", "sums").groupBy("run").applyInArrow(_gather, _OUT_SQL)
    # With one more word, counts of one more add up to 1.
    base = F.col("log") - F.col("n_tokens") * math.log10(n + v + 1)
    score = F.col("model_log") + F.col("unknown_log") - F.col("n_unknown") * math.log10(unknown_n + unknown_v + 1)
    return found.select(
        F.col("id").alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score")
    )
