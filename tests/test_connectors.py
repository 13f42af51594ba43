"""Message logs of several formats, and the SQL table as a sink of batch and streaming jobs."""

from __future__ import annotations

import uuid

import pytest

from compare import diff
from moodflow.operators.feeds import encode_messages
from moodflow.plans import expected_sql, runs


@pytest.mark.parametrize("fmt, write, read", [("orc", {"compression": "zlib"}, {}), ("json", {"compression": "gzip"}, {"maxFilesPerTrigger": "1"})])
def test_the_format_of_the_log_changes_nothing(spark, sf0001, fmt, write, read):
    rows = runs.feeds_to_sql_stream(spark, sf0001, fmt, write, read)
    assert diff(rows, sf0001, expected_sql.FEED_POST_TABLE_ROWS) is None
