"""Phrases, spelling variants and token counts against plain Python; all texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import moodflow.llm.phrases as phrases
import moodflow.llm.spelling as spelling
from moodflow.llm.phrases import collocations
from moodflow.llm.spelling import one_edit_pairs, spelling_forms, vocabulary
from moodflow.llm.token_counts import count_tokens


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size]
            for p, n in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * n >= 80 * f[p[i : i + size]]
        }
        kept = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("split", [10**9, 40])
def test_phrases_equal_those_of_plain_counting(spark, monkeypatch, split):
    monkeypatch.setattr(phrases, "SPLIT_SUFFIXES", split)
    monkeypatch.setattr(phrases, "RANGE_CHARS", 8_000)
    draw = random.Random(4)
    words = ["new", "York", "city", "the", "THE", "a", "été", "x-y", "日本"]
    line = "terms of use apply"
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randrange(60))), draw.choice(["en", "fr", None, "und", ""])) for i in range(300)]
    rows += [(i, line + draw.choice([" ", "."]) + draw.choice(words), "en") for i in range(200)] + [(1, None, "en"), (1, "", None), (None, "new new new new new", "en")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = collocations(docs, least=6, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert set(map(tuple, found.collect())) == _expected_phrases(rows, 6, 25)
    assert collocations(docs.limit(0)).count() == 0


def test_words_that_are_names_of_languages_count_apart(spark):
    rows = [(i, text, lang) for i in range(4) for lang in ("de", "en", "es") for text in ("de en es", "en de", f"es {lang} {lang}")]
    found = collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least=3)
    assert set(map(tuple, found.collect())) == _expected_phrases(rows, 3, 2000)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_edit_pairs_of_an_acceptor():
    draw = random.Random(2)
    strings = sorted({"".join(draw.choices("ab", k=draw.randrange(7))) for _ in range(90)})
    pairs = [tuple(sorted(p)) for p in one_edit_pairs(strings)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for i, a in enumerate(strings) for b in strings[i + 1 :] if _near(a, b)}
    assert list(one_edit_pairs([])) == []
    assert len(list(one_edit_pairs(["a" * 20_000, "a" * 20_001]))) == 1


@pytest.mark.parametrize("group", [5_000, 3])
def test_spelling_forms_equal_those_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    draw = random.Random(9)
    known = ["".join(draw.choices("abé", k=draw.choice([5, 6, 7, 11]))) for _ in range(60)]
    weights = [1 / (i + 1) for i in range(len(known))]
    rows = [(i, draw.choice([" ", "-", "1"]).join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(known, weights, k=40))) for i in range(60)]
    rows += [(7, None), (7, ""), (None, "Straße STRASSE straße strasse " * 3), (8, "z" * 3_000 + " " + "z" * 3_001)] * 3
    rows += [(i, "qqqqq " + "qqqqr " * 3 + "qqqrr " * 9) for i in range(100, 112)]
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = _lower(run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            n[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 5 == 0 else word] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in n if _near(v, w)]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    expected = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = spelling_forms(vocabulary(docs, drop_letter_every=5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert any(r["root"] != r["form"] for r in rows if r["form"])
    assert spelling_forms(vocabulary(docs.limit(0))).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_token_counts_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    parts = ["the", "Über", "日本", " ", "  ", "\n\n", "'s", "'re", "'l", "don't", "1234", "½", "𝒳", "<|endoftext|>", "!!!", "\t", " ", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 1, 3, 30, 3_000]))) for _ in range(400)] + [None, "", "a" * 30_000, "ab" * 9_999, "ab" * 9_999]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)
    found = {r["doc_id"]: r for r in count_tokens(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["n_bytes"], found[i]["over_limit"]) == (n, len((text or "").encode()), n > 512)
    assert count_tokens(docs.limit(0)).count() == 0
