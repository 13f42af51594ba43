"""Golden cases for the scoring job's edge rules, on small made-up message logs."""

from __future__ import annotations

import datetime as dt

from moodflow.operators.feeds import encode_messages, filter_subject
from moodflow.operators.messages import quarantine_invalid_payloads
from moodflow.plans.jobs import score_messages
from moodflow.sources.schemas import MESSAGE_LOG

T = dt.datetime(2026, 3, 1, 9, 30)

# Made-up log rows: NULL, empty, invalid bytes, a BOM, a heartbeat, other subjects.
LOG = [
    (1, "reviews.plushtalk", T, None),
    (2, "reviews.plushtalk", T, b""),
    (3, "reviews.plushtalk", T, b"so lo\xffvely and soft"),
    (4, "reviews.plushtalk", T, "﻿bad fake".encode()),
    (5, "reviews.plushtalk", T, b'{"type": "heartbeat"}'),
    (6, "REVIEWS.plushtalk", T, b"love"),
    (7, "reviews", T, b"love"),
    (3, "reviews.plushtalk", T, b"so lo\xffvely and soft"),
]


def _log(spark):
    return spark.createDataFrame(LOG, MESSAGE_LOG)


def test_scoring_job_edge_rows(spark):
    rows = [tuple(r) for r in score_messages(_log(spark)).orderBy("seq").collect()]
    assert rows == [
        (1, None, "NEUTRAL", 0.0),  # NULL body: text stays NULL
        (2, "", "NEUTRAL", 0.0),
        (3, "so lovely and soft", "POSITIVE", 0.0),  # invalid byte deleted, copies kept
        (3, "so lovely and soft", "POSITIVE", 0.0),
        (4, "﻿bad fake", "NEGATIVE", 0.0),
        (5, '{"type": "heartbeat"}', "NEUTRAL", 0.0),
    ]


def test_subject_is_exact(spark):
    assert {r.seq for r in filter_subject(_log(spark), "reviews").collect()} == {7}
    assert {r.seq for r in filter_subject(_log(spark), "REVIEWS.plushtalk").collect()} == {6}


def test_quarantine_lists_null_and_malformed(spark):
    got = {(r.seq, r.reason) for r in quarantine_invalid_payloads(_log(spark)).collect()}
    assert got == {(1, "null"), (3, "invalid_utf8")}


def test_encode_keeps_bytes_and_empty_bodies(spark):
    posts = spark.createDataFrame([(1, "Süß <b>x</b>"), (2, None)], "post_id bigint, text string")
    got = {r.post_id: (r.subject, bytes(r.value)) for r in encode_messages(posts, "s.t").collect()}
    assert got == {1: ("s.t", "Süß <b>x</b>".encode()), 2: ("s.t", b"")}
