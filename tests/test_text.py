"""Text rules checked against Python's standard library on fuzzed and odd inputs.

Every input below is made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from moodflow.functions.lexicon import DEFAULT_LEXICON, Lexicon, label_expr, lowered_clean, term_count
from moodflow.functions.text import clean, decode_lenient, decode_strict, utc_timestamp_from_iso
from moodflow.operators.scoring import lexicon_counts, score_sentiment

PY_TAG = re.compile(r"<[^>\n]*>")
PY_WS = re.compile(r"\s+")


def py_clean(text):
    t = "" if text is None else text
    return PY_WS.sub(" ", PY_TAG.sub(" ", t)).strip()


def py_label(text, lexicon=DEFAULT_LEXICON):
    t = py_clean(text).lower()
    pos = sum(t.count(w) for w in lexicon.positive)
    neg = sum(t.count(w) for w in lexicon.negative)
    return "POSITIVE" if pos > neg else "NEGATIVE" if neg > pos else "NEUTRAL"


# Odd byte strings: invalid bytes, cut-off sequences, BOM, genuine U+FFFD, surrogates,
# overlong forms, code points beyond U+10FFFF, and the escape characters used inside.
ODD_BYTES = [
    b"lo\xffve",
    b"\xef\xbb\xbfsoft",
    "real � stays".encode(),
    b"cut \xe2\x82",
    b"lone \x80 byte",
    b"\xfe\xff",
    b"~0 ~1 ~~ \xff~",
    "~1�~0".encode() + b"\xc3",
    b"\xed\xa0\x80 surrogate",
    b"\xc0\x80 overlong",
    b"\xf4\x90\x80\x80 too big",
    "caf\xe9".encode("latin-1"),
    b"",
    "emoji \U0001f9f8 ok".encode(),
]


def _fuzz_bytes(n, seed=7):
    rng = random.Random(seed)
    pieces = [b"a", b"~", b"0", b"1", b"\xff", b"\x80", b"\xc3", b"\xa9", b"\xe2\x82", b"\xac",
              "�".encode(), b"\xf0\x9f", b"\x98\x80", b"\xed\xa0\x80", b" ", b"<", b">"]
    return [b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_lenient_decode_matches_python(spark):
    values = ODD_BYTES + _fuzz_bytes(2000) + [None]
    schema = StructType([StructField("i", StringType()), StructField("v", BinaryType())])
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], schema)
    got = {r.i: r.t for r in df.select("i", decode_lenient("v").alias("t")).collect()}
    for i, v in enumerate(values):
        want = None if v is None else v.decode("utf-8", "ignore")
        assert got[str(i)] == want, (v, got[str(i)], want)


def test_strict_decode_keeps_valid_text_and_fails_on_bad(spark):
    import pytest

    ok = spark.createDataFrame([("﻿soft �".encode(),), (b"",), (None,)], "v binary")
    got = [r.t for r in ok.select(decode_strict("v").alias("t")).collect()]
    assert got == ["﻿soft �", "", None]
    bad = spark.createDataFrame([(b"lo\xffve",)], "v binary")
    with pytest.raises(Exception, match="INVALID_UTF8"):
        bad.select(decode_strict("v")).collect()


# Texts with tags, unclosed tags, line feeds inside tags, every kind of white space.
ODD_TEXTS = [
    None,
    "",
    "a < love > b",
    "<love\n>",
    "<b>soft</b>\tcute\r\nbad",
    "x y　z\u0085w v\u001fu​t",
    "<<<<<" * 50 + " adorable",
    "unclosed <tag\nsoft",
    "   lead and trail \t",
    "cutexpensive",
    "delightful",
    "disappointing",
    "ＬＯＶＥ full width",
    "LOVE LOVE bad",
    "lovelove light",
    "� replacement",
]


def _fuzz_texts(n, seed=11):
    rng = random.Random(seed)
    pieces = ["love", "bad", "soft", "light", "<", ">", "<b>", "\n", "\r", "\t", " ", " ",
              "　", "\u0085", " ", "\u001c", "​", "x", "É", "ß", "cute", "fake"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 15))) for _ in range(n)]


def _texts_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")


def test_clean_matches_python(spark):
    texts = ODD_TEXTS + _fuzz_texts(1500)
    got = {r.i: r.c for r in _texts_df(spark, texts).select("i", clean("text").alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_clean(t), (t, got[i])


def test_clean_is_one_pass():
    # Documented behaviour: a line feed inside a tag survives the first pass.
    assert py_clean("<love\n>") == "<love >"
    assert py_clean(py_clean("<love\n>")) == ""


def test_labels_match_python(spark):
    texts = ODD_TEXTS + _fuzz_texts(1500, seed=5)
    df = _texts_df(spark, texts)
    got = {r.i: r.sentiment for r in score_sentiment(df, "text").collect()}
    inline = {r.i: r.l for r in df.select("i", label_expr("text").alias("l")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_label(t), (t, got[i])
        assert inline[i] == got[i]


def test_counts_are_substring_counts(spark):
    df = _texts_df(spark, ["cutexpensive", "delightful", "disappointing", "lovelove light", None])
    rows = {r.i: (r.pos, r.neg) for r in lexicon_counts(df, "text").collect()}
    assert rows[0] == (1, 1)  # 'cute' and 'expensive' overlap; both count
    assert rows[1] == (0, 1)  # 'light' inside 'delightful'
    assert rows[2] == (0, 0)  # 'disappointed' is not a substring
    assert rows[3] == (2, 1)
    assert rows[4] == (0, 0)


def test_term_count_is_non_overlapping(spark):
    df = spark.createDataFrame([("aaaa",), ("ééé",)], "t string")
    got = [r.n for r in df.select(term_count(F.col("t"), "aa").alias("n")).collect()]
    assert got[0] == 2
    got = [r.n for r in df.select(term_count(F.col("t"), "é").alias("n")).collect()]
    assert got[1] == 3


def test_custom_lexicon_rejects_empty_terms():
    import pytest

    with pytest.raises(ValueError):
        Lexicon(("good", ""), ("bad",))
    lex = Lexicon(("good", "good"), ("bad",))
    assert lex.positive == ("good",)


def test_lowered_clean(spark):
    df = _texts_df(spark, ["  <i>SOFT</i> Toy  "])
    assert df.select(lowered_clean("text").alias("t")).first().t == "soft toy"


def test_iso_timestamps(spark):
    import datetime as dt

    rows = [
        ("2026-03-01T10:00:00Z",),
        ("2026-03-01T12:00:00+02:00",),
        ("2026-03-01T10:00:00.5",),
        ("2026-03-01T10:00:00.123456Z",),
        ("yesterday",),
        ("2026-02-30T10:00:00Z",),
        ("1772359200000",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r.ts for r in df.select(utc_timestamp_from_iso("s").alias("ts")).collect()]
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    assert got[0] == base and got[1] == base
    assert got[2] == base.replace(microsecond=500000)
    assert got[3] == base.replace(microsecond=123456)
    assert got[4:] == [None, None, None, None]


def test_dropped_lexicon_entries(spark):
    from moodflow.operators.lexicons import dropped_lexicon_entries, lexicon_word_lists, load_lexicon

    # A made-up term table with the kinds of hand edits the real one has.
    rows = [
        (1, "care", " Positive", "Soft "),
        (2, "care", "neg", "bad"),
        (3, "care", "meh", "odd"),
        (4, "care", "positive", ""),
        (5, "care", "positive", None),
        (6, "care", "pos", "soft"),
        (6, "care", "pos", "soft"),
        (7, "care", "negative", "soft"),
    ]
    df = spark.createDataFrame(rows, "term_id long, lexicon string, polarity string, term string")
    dropped = {r.term_id: r.reason for r in dropped_lexicon_entries(df).collect()}
    assert dropped == {3: "unknown_polarity", 4: "empty_term", 5: "empty_term"}
    lists = {(r.polarity, r.term): r.n_entries for r in lexicon_word_lists(df).collect()}
    assert lists == {("positive", "soft"): 3, ("negative", "bad"): 1, ("negative", "soft"): 1}
    lex = load_lexicon(df, "care")
    assert lex.positive == ("soft",) and lex.negative == ("bad", "soft")


def test_unclosed_tags_clean_in_linear_time(spark):
    import time

    # A made-up body of 40,000 unclosed '<' (the simple tag pattern rescans the
    # rest of the text from every one of them).
    body = "<" * 40_000 + " soft\n<<x"
    df = _texts_df(spark, [body])
    t0 = time.perf_counter()
    got = df.select(clean("text").alias("c")).first().c
    assert time.perf_counter() - t0 < 10
    assert got == py_clean(body)


def test_sql_functions_match_column_expressions(spark):
    from moodflow.functions.sql import register_sql_functions

    names = register_sql_functions(spark, "lexicon", {"clean": "t_clean", "label": "t_label", "text": "t_text"})
    texts = ODD_TEXTS + _fuzz_texts(500, seed=21)
    df = _texts_df(spark, texts)
    df.createOrReplaceTempView("fuzzed_texts")
    got = spark.sql(f"SELECT i, {names['clean']}(text) AS c, {names['label']}(text) AS l FROM fuzzed_texts").collect()
    want = {r.i: (r.c, r.l) for r in df.select("i", clean("text").alias("c"), label_expr("text").alias("l")).collect()}
    assert {r.i: (r.c, r.l) for r in got} == want
    values = ODD_BYTES + _fuzz_bytes(300, seed=4)
    bdf = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    bdf.createOrReplaceTempView("fuzzed_bodies")
    sql = {r.i: r.t for r in spark.sql(f"SELECT i, {names['text']}(v) AS t FROM fuzzed_bodies").collect()}
    assert sql == {i: v.decode("utf-8", "ignore") for i, v in enumerate(values)}


def test_large_lexicon_path_counts_like_the_native_one(spark):
    from moodflow.functions.text import clean as clean_col
    from moodflow.operators.lexicons import table_lexicon_counts

    # A made-up term table: self-overlapping terms, a term on both sides, a term
    # inside another, non-ASCII terms and a repeated entry.
    terms = [
        (1, "big", "positive", "aa"),
        (2, "big", "positive", "soft"),
        (3, "big", "negative", "soft"),
        (4, "big", "negative", "light"),
        (5, "big", "negative", "delight"),
        (6, "big", "positive", "café"),
        (7, "big", "positive", "ß"),
        (8, "big", "negative", "aaa"),
        (8, "big", "negative", "aaa"),
        (9, "other", "positive", "bad"),
    ]
    table = spark.createDataFrame(terms, "term_id long, lexicon string, polarity string, term string")
    texts = [
        "aaaa", "aaaaa", "Soft SOFT soft", "delightful light", "CAFÉ café <b>aa</b>a",
        "ßß straße", "", None, "    ", "bad", "softsoft delightdelight",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    native = {r.id: (r.pos, r.neg) for r in table_lexicon_counts(df, "text", table, "big").collect()}
    shipped = {r.id: (r.pos, r.neg) for r in table_lexicon_counts(df, "text", table, "big", max_inline=0).collect()}
    lowered = {r.id: r.t for r in df.select("id", F.lower(clean_col("text")).alias("t")).collect()}
    pos_terms, neg_terms = ("aa", "soft", "café", "ß"), ("soft", "light", "delight", "aaa")
    brute = {i: (sum(t.count(w) for w in pos_terms), sum(t.count(w) for w in neg_terms)) for i, t in lowered.items()}
    assert native == brute
    assert shipped == brute


def test_large_lexicon_over_the_byte_bound_is_refused(spark):
    import pytest

    from moodflow.operators.lexicons import table_lexicon_counts

    table = spark.createDataFrame(
        [(1, "big", "positive", "soft"), (2, "big", "negative", "bad")],
        "term_id long, lexicon string, polarity string, term string",
    )
    df = spark.createDataFrame([(1, "soft")], "id int, text string")
    with pytest.raises(ValueError):
        table_lexicon_counts(df, "text", table, "big", max_inline=1, max_bytes=5)
