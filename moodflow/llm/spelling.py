"""Spelling variants: words that differ by one letter, led back to their most frequent form.

The vocabulary is composed with a transducer that makes exactly one edit, and with itself.
Two words that are one edit apart agree in everything before and after the edit, so the pairs
are enumerated for one initial state at a time: words that agree outside a part of the word,
at first one of its halves, share a group, and only what they hold in that part is read.  A
group's parts form a minimised acceptor.  Up to the edit, both readings are in the same state
of it; after the edit, two states go on together as long as both accept.

A group with more than ``GROUP_WORDS`` words, such as the words that share a very common half,
is divided by halving the part again, down to one letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import slices, text_bytes
from moodflow.sources.storage import fresh_location

#: Words of a group that is not divided further.
GROUP_WORDS = 5_000

_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 256))
_COUNTED = pa.schema([("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def _count_words(shortest: int, every: int | None):
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                total: defaultdict[str, int] = defaultdict(int)
                data, offsets = text_bytes(batch["text"][a:b])
                lower = data.tobytes().translate(_LOWER)
                for doc_id, i, j in zip(batch["id"][a:b].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    seed = zlib.crc32(f"{doc_id}:".encode())
                    for word, n in Counter(run.findall(lower[i:j].decode())).items():
                        if every is not None and (h := zlib.crc32(word.encode(), seed)) % every == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1 :]
                        total[word] += n
                kept = [(word, n) for word, n in total.items() if len(word) >= shortest]
                yield pa.record_batch([[w for w, _ in kept], [n for _, n in kept]], schema=_COUNTED)

    return count


def vocabulary(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 5, least: int = 3, drop_letter_every: int | None = None
) -> DataFrame:
    """``word`` and ``n`` of all words of ``shortest`` letters or more that occur ``least`` times.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.  With
    ``drop_letter_every``, about one in so many (document, word) pairs first loses a letter, which
    gives a corpus with known misspellings: the CRC-32 of ``<id>:<word>`` decides whether and which.
    """
    own = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text"))
    counted = own.mapInArrow(_count_words(shortest, drop_letter_every), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """The minimal deterministic automaton of a sorted list of distinct strings.

    ``arcs[state]`` leads from a letter to the next state; ``final`` holds accepting states.
    """

    def __init__(self, strings: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        letters: list[str] = []
        for string in strings:
            same = 0
            while same < min(len(letters), len(string)) and letters[same] == string[same]:
                same += 1
            self._close(path, letters, same)
            for letter in string[same:]:
                letters.append(letter)
                path.append(({}, [False]))
            path[-1][1][0] = True
        self._close(path, letters, 0)
        self.start = self._state(*path[0])

    def _state(self, arcs: dict[str, int], accepts: list[bool]) -> int:
        key = (accepts[0], *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            if accepts[0]:
                self.final.add(self._known[key])
        return self._known[key]

    def _close(self, path: list, letters: list[str], depth: int) -> None:
        """No further string passes the states below ``depth``: equal ones become one."""
        while len(letters) > depth:
            state = self._state(*path.pop())
            path[-1][0][letters.pop()] = state


def one_edit_pairs(strings: list[str], at_end: bool = True) -> Iterator[tuple[str, str]]:
    """Each pair of the sorted, distinct ``strings`` that is one inserted or replaced letter apart, once.

    An inserted letter counts where the strings begin to differ; without ``at_end``, not after the last letter.
    """
    acceptor = Acceptor(strings)
    arcs, final = acceptor.arcs, acceptor.final

    def apart(a: int, b: int) -> bool:
        return arcs[a].keys().isdisjoint(arcs[b]) and not (a in final and b in final)

    def endings(a: int, b: int, barred: str = "") -> Iterator[str]:
        """What both states accept, but for strings that start with the letter ``barred``."""
        reached = [("", a, b)]
        while reached:
            before, a, b = reached.pop()
            if a in final and b in final:
                yield before
            for letter in arcs[a].keys() & arcs[b].keys():
                if before or letter != barred:
                    reached.append((before + letter, arcs[a][letter], arcs[b][letter]))

    reached = [("", acceptor.start)]
    while reached:
        before, state = reached.pop()
        for letter, after in arcs[state].items():
            reached.append((before + letter, after))
            for rest in () if apart(after, state) else endings(after, state, letter):
                if rest or at_end:
                    yield before + letter + rest, before + rest
        for (a, after_a), (b, after_b) in combinations(arcs[state].items(), 2):
            for rest in () if apart(after_a, after_b) else endings(after_a, after_b):
                yield before + a + rest, before + b + rest


_KEY = ["m", "low", "high", "head", "tail"]


def _groups(words: DataFrame) -> DataFrame:
    """Groups of words that agree but for a part of them, as ``m, low, high, head, tail, members``.

    ``m`` is the length of the shorter words of a group; others have one letter more.  The part
    that differs starts at letter ``low`` and ends before letter ``high`` of the shorter words.
    """
    spark, done = words.sparkSession, []
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    open_parts = words.select("word", "n", lengths).select("*", F.lit(0).alias("from"), F.col("m").alias("to"))
    while not done or not open_parts.isEmpty():
        middle = F.expr("(`from` + `to`) DIV 2")
        halves = F.inline(F.array(*[F.struct(a.alias("low"), b.alias("high")) for a, b in ((F.col("from"), middle), (middle, F.col("to")))]))
        parts = open_parts.select("word", "n", "m", halves)
        parts = parts.withColumns({"head": F.expr("left(word, low)"), "tail": F.expr("right(word, m - high)")})
        sizes = parts.groupBy(*_KEY).agg(F.count("*").alias("size")).where("size > 1")
        where = fresh_location(spark, "spelling")
        large = (F.col("size") > GROUP_WORDS) & (F.col("high") - F.col("low") > 1)
        parts.join(sizes, _KEY).withColumn("large", large).write.parquet(where)
        stored = spark.read.parquet(where)
        part = F.expr("substring(word, low + 1, length(word) - m + high - low)")
        done.append(stored.where("NOT large").groupBy(*_KEY).agg(F.collect_list(F.struct(part.alias("part"), "n")).alias("members")))
        open_parts = stored.where("large").select("word", "n", "m", F.col("low").alias("from"), F.col("high").alias("to"))
    groups = done[0]
    for more in done[1:]:
        groups = groups.unionByName(more)
    return groups


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group, its near words there: how many, and the most frequent one."""
    for batch in batches:
        rows = []
        for group in batch.to_pylist():
            counts = {member["part"]: member["n"] for member in group["members"]}
            near: Counter[str] = Counter()
            best: dict[str, tuple[int, str]] = {}
            for pair in one_edit_pairs(sorted(counts), at_end=group["high"] == group["m"]):
                if min(map(len, pair)) > group["high"] - group["low"]:
                    continue  # both have the additional letter: they meet among the words of their own length
                for one, other in (pair, pair[::-1]):
                    near[one] += 1
                    best[one] = min(best.get(one, (0, "")), (-counts[other], other))
            for part, n in near.items():
                spell = lambda middle: group["head"] + middle + group["tail"]
                rows.append({"word": spell(part), "n_near": n, "form": spell(best[part][1]), "form_n": -best[part][0]})
        yield pa.RecordBatch.from_pylist(rows, schema=_NEAR)


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word that has a form.

    Each round doubles the length of the chains followed.  A form is at least twice as frequent
    as its word, so there are no more than six or seven rounds.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        where = fresh_location(spark, "roots")
        roots.write.parquet(where)
        roots = spark.read.parquet(where)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Leads each word of a vocabulary (``word``, ``n``) back to the word it is a variant of.

    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of it.  Its
    ``form`` is the most frequent of them (ties: the smallest), with count ``form_n``, if it is at
    least ``times`` as frequent as the word; else both are NULL.  ``root`` is where following the
    forms ends: the word itself if it has none.  An empty vocabulary gives no rows.
    """
    spark = words.sparkSession
    where = fresh_location(spark, "vocabulary")
    words.select("word", "n").write.parquet(where)
    words = spark.read.parquet(where)
    near = _groups(words).mapInArrow(_near_words, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    follows = -F.col("best.less") >= F.col("n") * times
    where = fresh_location(spark, "forms")
    words.join(near, "word", "left").select(
        "word",
        F.when(follows, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    ).write.parquet(where)
    found = spark.read.parquet(where)
    roots = _last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
