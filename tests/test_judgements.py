"""Human labels, suggested words, mentions and the trained classifier on small made-up posts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, Lexicon
from moodflow.operators.classifier import SentimentClassifier, held_out_accuracy
from moodflow.operators.judgements import evaluate_word_lists, human_labels, suggest_lexicon_terms
from moodflow.operators.mentions import toy_mention_sentiment
from moodflow.operators.scoring import score_text_arrays
from moodflow.plans import runs

DAY = dt.datetime(2026, 3, 1)


def _judgements(spark, rows):
    return spark.createDataFrame(rows, "judgement_id long, post_id long, label string")


def _posts(spark, texts):
    rows = [(i, DAY, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id long, ingested_at timestamp, text string")


def test_the_majority_decides_and_ties_decide_nothing(spark):
    rows = [
        (1, 1, "positive"), (1, 1, "positive"), (2, 1, " Negative　"), (3, 1, "NEGATIVE"),
        (4, 2, "positive"), (5, 2, "neutral"),
        (6, 3, "unsure"), (7, 3, None), (8, 3, "neutral "),
        (9, 4, "unsure"),
        (10, 5, "positive"), (10, 5, "positive"), (11, 5, "negative"),
    ]
    assert {tuple(r) for r in human_labels(_judgements(spark, rows)).collect()} == {(1, "NEGATIVE"), (3, "NEUTRAL")}


def test_every_list_has_three_rows_even_without_judgements(spark):
    lists = {None: DEFAULT_LEXICON, "own": Lexicon(("nice",), ()), "empty": Lexicon((), ())}
    posts = _posts(spark, ["so nice", "NICE but bad", None, "poor"])
    none = evaluate_word_lists(posts, _judgements(spark, []), lists).collect()
    assert len(none) == 9 and all(r.n_human == 0 and r.precision is None and r.accuracy is None for r in none)
    rows = evaluate_word_lists(posts, _judgements(spark, [(1, 0, "positive"), (2, 1, "negative"), (3, 2, "neutral"), (4, 99, "neutral")]), lists)
    found = {(r.lexicon, r.label): r for r in rows.collect()}
    assert found["own", "POSITIVE"][2:] == (1, 2, 1, 0.5, 1.0, 2 / 3)
    assert found[None, "NEGATIVE"][2:] == (1, 1, 1, 1.0, 1.0, 2 / 3)
    assert found["empty", "NEUTRAL"][2:] == (1, 3, 1, 1 / 3, 1.0, 1 / 3)


def test_suggested_words_count_once_a_post_and_ignore_case(spark):
    posts = _posts(spark, ["Fluffy fluffy été", "FLUFFY lovely", "<b fluffy>dull", "dull", "fluffy2", None])
    judged = _judgements(spark, [(i, i, "positive" if i in (0, 1, 4) else "negative") for i in range(6)])
    found = suggest_lexicon_terms(posts, judged, min_posts=2, min_share=0.7).collect()
    assert {tuple(r) for r in found} == {("fluffy", "positive", 3, 0, 1.0), ("dull", "negative", 0, 2, 1.0)}


def test_names_next_to_letters_and_digits_are_other_words(spark):
    texts = ["Bear, #bear!bear", "bears ébear bear7 ٣bear unbear", "love the BEAR? bad fox-bear.", "𝒳bear bear_", None, ""]
    found = toy_mention_sentiment(_posts(spark, texts), ["Bear", "fox", "a+b"]).collect()
    assert {tuple(r) for r in found} == {("bear", 3, 5, 1, 1), ("fox", 1, 1, 0, 1), ("a+b", 0, 0, 0, 0)}


def test_classifier_learns_saves_and_loads(spark, scratch):
    texts = [(f"{word} toy number {i}", label) for i in range(20) for word, label in (("squishy", "POSITIVE"), ("torn", "NEGATIVE"), ("plain", "NEUTRAL"))]
    labelled = spark.createDataFrame(texts + [("", "POSITIVE"), ("squishy", "UNKNOWN"), (None, None)], "text string, label string")
    SentimentClassifier.train(labelled).save(f"{scratch}/model")
    model = SentimentClassifier.load(f"{scratch}/model")
    new = spark.createDataFrame([("a SQUISHY one",), ("torn!",), ("<i></i> ",), (None,), ("x",), ("a SQUISHY one",)], "text string")
    rows = model.score(new).collect()
    assert [r.sentiment for r in rows[:4]] == ["POSITIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL"]
    assert [r.sentiment_score for r in rows[2:4]] == [0.0, 0.0] and rows[0] == rows[5] and 1 / 3 < rows[0].sentiment_score <= 1
    with pytest.raises(ValueError, match="no labelled text"):
        SentimentClassifier.train(labelled.limit(0))


def test_classifier_beats_the_word_list_on_held_out_posts(spark, data_root, scratch):
    rows = runs.train_sentiment_classifier(spark, f"{data_root}/sf0.1", f"{scratch}/model", f"{scratch}/report")
    assert rows.columns == ["post_id", "human_label", "held_out", "sentiment", "sentiment_score"]
    assert rows.count() == rows.select("post_id").distinct().count()
    assert rows.where("held_out != (post_id % 5 = 0) OR sentiment_score NOT BETWEEN 0 AND 1").isEmpty()
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.n_posts >= 1000 and report.model > max(report.word_list, report.most_common_label) + 0.1
    tested = rows.where("held_out AND human_label IS NOT NULL").withColumn("lexicon_label", F.lit("NEUTRAL"))
    assert held_out_accuracy(tested).first().model == pytest.approx(report.model)


def test_a_trained_classifier_scores_messages_streams_and_lists(spark, sf0001):
    model = runs.trained_classifier(spark, sf0001)
    batch, stream = (job(spark, sf0001, scorer=model) for job in (runs.model_score_messages, runs.model_score_stream))
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, stream.collect()), key=str) and batch.count() > 0
    posts = {r.text: r for r in runs.model_score_posts(spark, sf0001, model).collect()}
    texts = [t for t in posts if t][:3]
    lists = spark.createDataFrame([(1, texts), (1, texts), (2, []), (3, None), (4, [None, "", texts[0]])], "batch_id long, texts array<string>")
    found = sorted(map(tuple, score_text_arrays(lists, "texts", model).collect()), key=lambda row: row[0])
    expected = [(posts[t].sentiment, posts[t].sentiment_score) for t in texts]
    assert [[tuple(p) for p in row[2]] for row in found] == [expected, expected, [], [], [("NEUTRAL", 0.0)] * 2 + expected[:1]]
