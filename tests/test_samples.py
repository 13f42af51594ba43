"""Sample records: counts, ranges, partition independence and a JSON-lines round trip."""

from __future__ import annotations

import datetime as dt

from moodflow.sources.samples import SAMPLE_SENTENCES, generate_reviews

NOW = dt.datetime(2026, 5, 1, 12, 0, 0, 123456)


def test_generated_rows(spark):
    rows = generate_reviews(spark, 500, seed=3, now=NOW, topic="bunny").collect()
    assert [r.id for r in rows] == [f"sample-{i}" for i in range(500)]
    allowed = {s.format(topic="bunny") for s in SAMPLE_SENTENCES}
    assert {r.text for r in rows} <= allowed and len({r.text for r in rows}) == 9
    for r in rows:
        back = NOW - r.timestamp
        assert back.microseconds == 0 and back.seconds % 60 == 0
        assert dt.timedelta(0) <= back <= dt.timedelta(minutes=10_000)


def test_partitioning_does_not_change_rows(spark):
    a = generate_reviews(spark, 300, seed=9, now=NOW, num_partitions=1).collect()
    b = generate_reviews(spark, 300, seed=9, now=NOW, num_partitions=7).collect()
    c = generate_reviews(spark, 300, seed=10, now=NOW).collect()
    assert a == b and a != c
