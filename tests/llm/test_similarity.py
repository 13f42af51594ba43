"""The similarity join against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random
import re

from moodflow.llm.similarity import similar_documents


def _sets(texts):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    return found


def _expected(rows):
    """Component ids by union-find over every pair."""
    sets, root = _sets([t for _, t in rows]), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def _corpus(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "Mixed", "mixed"]
    shared = " ".join(draw.choices(words, k=60))
    rows = []
    for family in range(12):
        base = draw.choices(words, k=draw.choice([3, 8, 40, 150, 400]))
        for _ in range(draw.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(draw.randrange(0, 2 + len(base) // 30)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy) + (" " + shared if family % 3 == 0 else ""))
    rows += ["", None, " \t\n", "one", "ONE", "one two three", "one two three four", "one two three", "x y z"]
    draw.shuffle(rows)
    return [(i * 3, text) for i, text in enumerate(rows)]


def test_components_equal_those_of_all_pairs(spark):
    for seed in (1, 2):
        rows = _corpus(seed) + [(3, "one two three"), (6, None), (None, "one"), (None, "only here without an id"), (9, "one"), (9, "one")]
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
        assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_empty_table_and_other_column_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "x")], "tag long, body string, n string")
    assert similar_documents(docs, "tag", "body").collect() == [(1, 2, 1)]
    assert similar_documents(docs.limit(0), "tag", "body").count() == 0
