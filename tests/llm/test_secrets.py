"""Secret search against plain patterns and entropies computed anew for every window.  All secrets are made up."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from moodflow.llm.secrets import ALLOWED, CLASSES, WINDOW, random_spans, secret_spans


def _bits(window: str) -> float:
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def _covered(text: str, limit: float) -> set[int]:
    starts = [i for i in range(len(text) - WINDOW + 1) if _bits(text[i : i + WINDOW]) >= limit - 1e-9]
    return {i for start in starts for i in range(start, start + WINDOW)}


def test_running_entropy_equals_that_of_each_window():
    draw = random.Random(1)
    for _ in range(300):
        letters = draw.choice(["0123456789", "0123456789abcdef", string.ascii_letters, "ab"])
        text = "".join(draw.choices(letters, k=draw.randrange(0, 70)))
        limit = draw.choice([limit for _, limit in CLASSES])
        spans = random_spans(text, limit)
        assert {i for a, b in spans for i in range(a, b)} == _covered(text, limit)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_random_strings_of_every_class_are_found_and_names_are_not(spark):
    draw = random.Random(2)
    pick = lambda letters, n: "".join(draw.choices(letters, k=n))
    classes = [string.digits, "0123456789ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters, string.ascii_letters + string.digits]
    secrets = [pick(letters, 40) for letters in classes for _ in range(20)]
    names = ["getUserAccountInformationFromDatabase", "knightsbridge-hotel-london-2024", "/home/readers/project_files/summary", "=" * 60]
    names += ["123e4567-e89b-12d3-a456-426614174000", "Donaudampfschifffahrtsgesellschaft", "Z" * 40, "", None]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(secrets + names)], "id long, text string")
    found = {r["id"]: r["found"] for r in texts.select("id", secret_spans(F.concat(F.lit("see "), "text", F.lit(" now"))).alias("found")).collect()}
    assert sum(bool(found[i]) for i in range(len(secrets))) >= 0.95 * len(secrets)
    assert [names[i - len(secrets)] for i in range(len(secrets), len(found)) if found[i]] == []


def test_known_shapes_equal_plain_patterns(spark):
    draw = random.Random(3)
    parts = ["password", "API_KEY", "apikey", "token", '"', "'", " ", ":", "=", "abc123", "hunter-2.x", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "𝒳", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(500)] + ["", None]
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in rows.select("text", secret_spans(F.col("text")).alias("found")).collect():
        text = r["text"] or ""
        expected = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted((s["kind"], s["start"], s["end"]) for s in r["found"] if s["kind"] != "entropy") == sorted(expected)


def test_an_empty_allow_list_allows_nothing(spark):
    row = spark.createDataFrame([("123e4567-e89b-12d3-a456-426614174000",)], "text string")
    assert row.select(F.size(secret_spans(F.col("text"), ())), F.size(secret_spans(F.col("text"), ALLOWED))).head()[1] == 0
