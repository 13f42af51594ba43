"""The model path with a deterministic stand-in classifier, and the shape of the
physical plans (no Python worker or shuffle for word-list scoring)."""

from __future__ import annotations

import contextlib
import io
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from moodflow.operators.model import ModelScorer, predict_batches, resolve_device
from moodflow.operators.scoring import LexiconScorer, resolve_scorer, score_sentiment, score_text_arrays
from moodflow.plans import runs

@dataclass(frozen=True)
class LengthModel:
    """A made-up classifier: 'long' for texts over 20 characters, else 'short',
    with score len/100.  Labels are lower-case, as some models return them."""

    key: str = "length-model"

    def __call__(self):
        def predict(texts):
            for t in texts:
                assert t, "empty text must not reach the model"
            return [{"label": "long" if len(t) > 20 else "short", "score": len(t) / 100} for t in texts]

        return predict


@dataclass(frozen=True)
class PartialModel:
    """A made-up classifier whose predictions lack fields."""

    key: str = "partial-model"

    def __call__(self):
        return lambda texts: [{} if i % 2 else {"label": "x"} for i, _ in enumerate(texts)]


@dataclass(frozen=True)
class FailingModel:
    key: str = "failing-model"

    def __call__(self):
        raise RuntimeError("weights missing")


def test_predict_batches_defaults_and_order():
    import pandas as pd

    texts = pd.Series(["a" * 30, "", None, "b", "c" * 25], dtype=object)
    out = predict_batches(LengthModel(), 2, texts)
    assert list(out["label"]) == ["LONG", "NEUTRAL", "NEUTRAL", "SHORT", "LONG"]
    assert list(out["score"]) == [0.3, 0.0, 0.0, 0.01, 0.25]
    out = predict_batches(PartialModel(), 8, pd.Series(["p", "q"], dtype=object))
    assert list(out["label"]) == ["X", "NEUTRAL"] and list(out["score"]) == [0.0, 0.0]


def test_device_setting():
    for s in ("0", " CPU ", "false", "No"):
        assert resolve_device(s) == -1


def test_model_scoring_cleans_once_and_skips_empty(spark):
    rows = [(1, "<b>short</b>"), (2, "   "), (3, None), (4, "a long enough text\tfor the model")]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: (r.sentiment, r.sentiment_score) for r in score_sentiment(df, "text", ModelScorer(LengthModel())).collect()}
    assert got[1] == ("SHORT", 0.05)
    assert got[2] == ("NEUTRAL", 0.0) and got[3] == ("NEUTRAL", 0.0)
    assert got[4] == ("LONG", 0.32)


def test_model_errors_propagate(spark):
    df = spark.createDataFrame([(1, "text")], "id int, text string")
    with pytest.raises(Exception, match="weights missing"):
        score_sentiment(df, "text", ModelScorer(FailingModel())).collect()


def test_model_arrays_keep_order_and_length(spark):
    rows = [(1, ["a" * 30, None, "", "b"]), (2, None), (3, []), (4, ["x" * 21])]
    df = spark.createDataFrame(rows, "id int, texts array<string>")
    got = {r.id: [(p.label, p.score) for p in r.predictions] for r in score_text_arrays(df, "texts", ModelScorer(LengthModel(), batch_size=2)).collect()}
    assert got[1] == [("LONG", 0.3), ("NEUTRAL", 0.0), ("NEUTRAL", 0.0), ("SHORT", 0.01)]
    assert got[2] == [] and got[3] == []
    assert got[4] == [("LONG", 0.21)]


def test_model_jobs_over_tables(spark, sf0001):
    scorer = ModelScorer(LengthModel())
    posts = runs.model_score_posts(spark, sf0001, scorer)
    assert posts.count() == spark.read.parquet(f"{sf0001}/feed_posts.parquet").count()
    labels = {r.sentiment for r in posts.select("sentiment").distinct().collect()}
    assert labels <= {"LONG", "SHORT", "NEUTRAL"}
    msgs = runs.model_score_messages(spark, sf0001, scorer=scorer)
    assert msgs.count() == spark.read.parquet(f"{sf0001}/message_log.parquet").where(F.col("subject") == "reviews.plushtalk").count()


def test_auto_scorer_without_model_library_is_the_word_list():
    import importlib.util

    if importlib.util.find_spec("transformers") is None:
        assert isinstance(resolve_scorer("auto"), LexiconScorer)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_list_scoring_has_no_python_and_no_shuffle(spark, sf001):
    from moodflow.plans.jobs import score_messages
    from moodflow.sources.tables import read_table

    plan = _plan(score_messages(read_table(spark, sf001, "message_log")))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(subject), EqualTo(subject,reviews.plushtalk)]" in plan


def test_model_is_planned_once_under_a_filter(spark):
    df = spark.createDataFrame([(1, "some text")], "id int, text string")
    scored = score_sentiment(df, "text", ModelScorer(LengthModel())).where(F.col("sentiment") == "SHORT")
    assert _plan(scored).count("ArrowEvalPython") == 1


def test_filter_on_label_keeps_one_cleaning(spark):
    df = spark.createDataFrame([(1, "soft <b>toy</b>")], "id int, text string")
    scored = score_sentiment(df, "text").where(F.col("sentiment") == "POSITIVE")
    assert _plan(scored).count("regexp_replace") <= 4


def _brute_force_label(text):
    from test_text import py_clean

    t = py_clean(text)
    if not t:
        return ("NEUTRAL", 0.0)
    p = LengthModel()()([t])[0]
    return (p["label"].upper(), float(p["score"]))


def test_model_score_posts_equals_brute_force(spark, sf0001):
    got = runs.model_score_posts(spark, sf0001, ModelScorer(LengthModel()))
    want = [
        (r.post_id, r.text, *_brute_force_label(r.text))
        for r in spark.read.parquet(f"{sf0001}/feed_posts.parquet").select("post_id", "text").collect()
    ]
    key = lambda row: (row[0], row[1] or "", row[2])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_model_label_counts_equal_brute_force(spark, sf0001):
    from collections import Counter
    import datetime as dt

    got = runs.model_label_counts_by_channel(spark, sf0001, ModelScorer(LengthModel()))
    latest = {}
    for r in spark.read.parquet(f"{sf0001}/feed_posts.parquet").collect():
        if r.post_id not in latest or r.ingested_at > latest[r.post_id].ingested_at:
            latest[r.post_id] = r
    want = Counter()
    for r in latest.values():
        want[(r.feed, r.channel, dt.date(r.created_at.year, r.created_at.month, r.created_at.day), _brute_force_label(r.text)[0])] += 1
    assert {(r.feed, r.channel, r.day, r.label): r.n_posts for r in got.collect()} == dict(want)


def test_persisted_split_parses_each_line_once(spark):
    from moodflow.operators.reviews import parsed_of_split, quarantined_of_split, split_review_lines

    lines = spark.createDataFrame(
        [(1, "a.jsonl", 1, '{"id": 1, "text": "soft"}'), (2, "a.jsonl", 2, "{oops")],
        "line_id bigint, file_name string, line_no bigint, line string",
    )
    staged = split_review_lines(lines).persist()
    try:
        for out in (parsed_of_split(staged), quarantined_of_split(staged)):
            above_cache = _plan(out).split("InMemoryTableScan")[0]
            assert "parse_json" not in above_cache and "parseJson" not in above_cache
        assert [r.line_id for r in parsed_of_split(staged).collect()] == [1]
        assert [(r.line_id, r.reason) for r in quarantined_of_split(staged).collect()] == [(2, "malformed")]
    finally:
        staged.unpersist()
