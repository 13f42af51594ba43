"""Streams read whole tables, stored as one file or as a folder; review lines that are almost right."""

from __future__ import annotations

import contextlib
import io
import time

import pytest
from pyspark.sql import functions as F

from moodflow.functions.lexicon import side_count
from moodflow.operators.reviews import parse_review_lines, quarantine_review_lines
from moodflow.plans import runs

_STREAMS = {
    "stream_score_messages": "batch_score_messages",
    "batch_score_messages_incremental": "batch_score_messages",
    "stream_publish_posts": "encode_posts",
    "stream_parse_review_lines": "parse_review_lines",
    "stream_upsert_post_versions": "upsert_post_versions",
    "hourly_subject_sentiment_stream": "hourly_subject_sentiment",
}


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The same tables, each a folder of several files."""
    where = str(tmp_path_factory.mktemp("tables"))
    for name in ("message_log", "feed_posts", "review_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{where}/{name}.parquet")
    return where


@pytest.mark.parametrize("stream", _STREAMS)
def test_streams_give_the_batch_result_in_both_forms(spark, sf0001, folders, stream):
    expected = getattr(runs, _STREAMS[stream])(spark, sf0001)
    expected, columns = expected.collect(), expected.columns
    for data_dir in (sf0001, folders):
        found = getattr(runs, stream)(spark, data_dir).select(*columns).collect()
        assert len(found) > 0 and sorted(map(str, found)) == sorted(map(str, expected))


def test_almost_right_review_lines(spark):
    digits = "1234567890" * 4 + "123"
    lines = ['{"id":"a","text":"x"}]}', '{"id":%s,"text":"x"}' % digits, '{"id":"b","timestamp":"2026-03-01T10:00:00\\n"}', '{"id":"c"}' + " " * 80_000 + "x"]
    table = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    began = time.time()
    assert sorted(r["line_id"] for r in quarantine_review_lines(table).collect()) == [0, 3]
    assert {r["line_id"]: (r["id"], r["ts"]) for r in parse_review_lines(table).collect()} == {1: (digits, None), 2: ("b", None)}
    assert time.time() - began < 20


def test_long_term_lists_count_like_str_count(spark):
    text = "w1w22w333 soft toy w2000"
    for size in (0, 10, 2_000):
        terms = tuple(f"w{i}" for i in range(size))
        found = spark.createDataFrame([(text,)], "t string").select(side_count(F.col("t"), terms)).head()[0]
        assert found == sum(text.count(term) for term in terms)
