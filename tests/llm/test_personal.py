"""Personal data search against Python's regular expressions; all people and numbers are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from moodflow.llm import personal
from moodflow.llm.personal import learn_contexts, redacted, with_personal_data

_SHAPES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _sound(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, shape) in enumerate(_SHAPES.items()) for m in re.finditer(shape, text or "") if _sound(kind, m[0])]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def _found(docs, contexts):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal"]] for r in with_personal_data(docs, contexts).collect()}


def test_known_shapes_equal_those_of_plain_search(spark):
    draw = random.Random(4)
    parts = ["ann@mail.example.com", "a@b.c_d@e.f", "x@y", "é@a.b", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "300.1.2.3.4", "1.2.3.4.5.6.7.8"]
    parts += ["+1 (555) 010-9999", "+49 30 1234567 8", "+1", "0005.1.1.1", " ", "\n", "日本𝒳", "42", ".", "-", "@", "+", "7" * 30, "word"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "9" * 4_000, "a" * 5_000, "a@" * 2_000, "1.2.3.4 " * 2_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = spark.createDataFrame([], "context long, confidence double")
    found = _found(docs, none)
    for i, text in enumerate(texts):
        assert found[i] == _expected(text), text[:200]


def test_contexts_give_away_identifiers_of_other_shapes(spark):
    texts = [f"Please write. Member contact: user{i}@mail.example.com today" for i in range(12)]
    texts += ["the member contact: QX-99120-7 called", "the order number QX-99120-8 shipped", None, ""] + ["nothing to see in the text here 12345"] * 5
    texts += ["the member contact:QX-99120-7 called", "the order number:QX-99120-8 shipped"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _found(docs, learn_contexts(docs))
    assert found[12] == [("context", 20, 30)]
    assert found[21] == [("context", 19, 29)] and found[22] == []
    assert found[13] == found[14] == found[15] == found[16] == []


def test_any_number_of_contexts_is_used(spark, monkeypatch):
    texts = [f"Please write. Member contact: user{i}@mail.example.com today" for i in range(6)]
    texts += [f"{a} contact: user{i}@mail.example.com or {a} number {i}0{k}77" for k, a in enumerate(["guest", "staff", "owner"]) for i in range(9)]
    texts += ["the member contact: QX-99120-7 called, owner contact: QX-99120-9 too", "the order number QX-99120-8 shipped", None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    few, found = learn_contexts(docs), _found(docs, learn_contexts(docs))
    assert found[33] == [("context", 20, 30), ("context", 54, 64)]
    monkeypatch.setattr(personal, "HELD", 1)
    many = learn_contexts(docs)
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 4
    assert _found(docs, many) == found and with_personal_data(docs, many).count() == len(texts)


def test_redaction_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd, +1 555 010 9999!"), (2, None), (3, "plain")], "doc_id long, text string")
    learned = learn_contexts(docs)
    clean = with_personal_data(docs, learned).select("doc_id", redacted(F.col("text"), F.col("personal")).alias("text"))
    assert dict(map(tuple, clean.collect())) == {1: "é [EMAIL], [PHONE]!", 2: None, 3: "plain"}
    assert with_personal_data(docs.limit(0), learn_contexts(docs.limit(0))).count() == 0
