"""Streaming jobs: restarts from a checkpoint neither repeat nor lose rows, copies
redelivered in a later micro-batch are not counted twice, and the final stream
results equal the batch results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from compare import _norm
from moodflow.operators import feeds
from moodflow.plans.jobs import incremental_score_job, score_messages
from moodflow.sources.schemas import MESSAGE_LOG


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def _land(src_dir, name, folder, as_name):
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{src_dir}/{name}.parquet", f"{folder}/{as_name}")


def test_incremental_batch_job_scores_each_file_once(spark, sf0001, sf001, scratch):
    log, results, ck = f"{scratch}/log", f"{scratch}/scores", f"{scratch}/ck"
    _land(sf0001, "message_log", log, "a.parquet")
    incremental_score_job(spark, log, results, ck)
    incremental_score_job(spark, log, results, ck)
    first = spark.read.parquet(results).count()
    expected_a = spark.read.schema(MESSAGE_LOG).parquet(f"{log}/a.parquet").where(F.col("subject") == feeds.DEFAULT_SUBJECT).count()
    assert first == expected_a
    _land(sf001, "message_log", log, "b.parquet")
    incremental_score_job(spark, log, results, ck)
    stored = spark.read.parquet(results)
    batch = score_messages(spark.read.schema(MESSAGE_LOG).parquet(log))
    assert _rows(stored.select("seq", "text", "sentiment", "sentiment_score")) == _rows(batch)
