"""Surge alerts against a window recomputed for every message.  All messages are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from moodflow.sources.schemas import MESSAGE_LOG
from moodflow.streaming.surges import CHANGES, current_alerts, start_surge_alerts, surge_changes

START = datetime(2026, 3, 1)


def _messages(n: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for seq in range(n):
        subject = draw.choice(["a", "a", "a", "A", None])
        at = START + timedelta(hours=draw.randrange(24 * 60))  # full hours, so that some are alike
        rows.append((seq, subject, at, b"poor and overpriced" if draw.random() < 0.45 else b"it arrived"))
    return rows


def _expected(rows: list[tuple], hours: int, k: int, share: float) -> set[tuple]:
    found = set()
    for subject in {r[1] for r in rows}:
        own = sorted({r for r in rows if r[1] == subject}, key=lambda r: (r[2], r[0]))
        surged = False
        for i, (seq, _, at, _) in enumerate(own):
            window = [r for r in own[: i + 1] if at - r[2] < timedelta(hours=hours)]
            negative = sum(b"poor" in r[3] for r in window)
            surges = negative >= k and negative / len(window) >= share
            if surges and not surged:
                found.add((subject, seq, at, len(window), negative))
            surged = surges
    return found


def _run(spark, scratch, batches: list[list[tuple]], **surge) -> list[tuple]:
    """Lands one file after the other and starts the stream again after each."""
    log, changes = f"{scratch}/log", f"{scratch}/changes"
    for batch in batches:
        spark.createDataFrame(batch, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(log)
        stream = spark.readStream.schema(MESSAGE_LOG).parquet(log)
        start_surge_alerts(stream, changes, f"{scratch}/checkpoint", **surge).awaitTermination()
    return [tuple(r) for r in current_alerts(spark.read.schema(CHANGES).parquet(changes)).collect()]


def test_late_and_repeated_messages_and_restarts_change_nothing(spark, scratch):
    rows = _messages(400, 1)
    mixed = random.Random(2).sample(rows, len(rows))
    odd = [(None, "a", START, b"poor"), (9_999, "a", None, b"poor"), (9_998, "a", START, None)]
    batches = [mixed[:200] + odd, mixed[150:300], mixed[300:] + mixed[:20]]
    found = _run(spark, scratch, batches, window_hours=72, min_negative=4, min_share=0.5)
    expected = _expected(rows + [(9_998, "a", START, b"")], 72, 4, 0.5)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 10


def test_a_longest_delay_forgets_old_messages(spark, scratch):
    rows = sorted(_messages(300, 3), key=lambda r: r[2])
    late = [(5_000 + i, "a", START, b"poor") for i in range(20)]
    batches = [rows[:100], rows[100:200], rows[200:], late]
    found = _run(spark, scratch, batches, min_negative=4, longest_delay="2 days")
    assert set(found) == _expected(rows, 72, 4, 0.5)


def test_one_message_is_no_surge(spark):
    with pytest.raises(ValueError, match="two negative"):
        surge_changes(spark.createDataFrame([], MESSAGE_LOG), min_negative=1)
