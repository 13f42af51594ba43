"""Property tests: decoding, cleaning and term counts agree with Python's standard
library on generated inputs (each example is a batch, scored in one Spark query)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions.lexicon import term_count
from moodflow.functions.text import clean, decode_lenient
from test_text import py_clean

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

TEXT_ALPHABET = st.sampled_from(
    list("abcdeloveLOVEsoft<>/ \t\r\n") + [" ", "　", "\u0085", "\u001f", "​", "é", "ß", "İ", "🧸", "�"]
)
texts = st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=40), min_size=1, max_size=60)


@SETTINGS
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=60))
def test_decode_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    got = dict(df.select("i", decode_lenient("v").alias("t")).collect())
    assert [got[i] for i in range(len(values))] == [v.decode("utf-8", "ignore") for v in values]


@SETTINGS
@given(texts)
def test_clean_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = dict(df.select("i", clean("t").alias("c")).collect())
    assert [got[i] for i in range(len(values))] == [py_clean(v) for v in values]


@SETTINGS
@given(texts, st.text(alphabet=st.sampled_from(list("abelovs<> ")), min_size=1, max_size=4))
def test_term_count_property(spark, values, term):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = dict(df.select("i", term_count(F.col("t"), term).alias("n")).collect())
    assert [got[i] for i in range(len(values))] == [v.count(term) for v in values]


TERMS = st.text(alphabet=st.sampled_from(list("abl") + ["é", "🧸"]), min_size=1, max_size=3)


@settings(max_examples=200, deadline=None)
@given(
    st.text(alphabet=st.sampled_from(list("abl ") + ["é", "🧸"]), max_size=60),
    st.lists(TERMS, max_size=6, unique=True),
    st.lists(TERMS, max_size=6, unique=True),
)
def test_automaton_counts_equal_str_count(text, positive, negative):
    from moodflow.operators.lexicons import _automaton, count_occurrences

    both = set(positive) & set(negative)
    words = [(t, 1, 1 if t in both else 0) for t in positive] + [(t, 0, 1) for t in negative if t not in both]
    if not words:
        return
    auto, n_terms = _automaton(words)
    expected = (sum(text.count(w) for w in positive), sum(text.count(w) for w in negative))
    assert count_occurrences(text, auto, n_terms) == expected
