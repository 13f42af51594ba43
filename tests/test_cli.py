"""The command line runs the jobs end to end on copied landed files."""

from __future__ import annotations

import os
import shutil

from moodflow.cli import main


def _land(src, name, folder):
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")


def test_score_commands(spark, sf0001, scratch):
    _land(sf0001, "message_log", f"{scratch}/log")
    assert main(["score", "--log", f"{scratch}/log", "--results", f"{scratch}/r1"], spark) == 0
    args = ["score", "--log", f"{scratch}/log", "--results", f"{scratch}/r2", "--incremental", "--checkpoint", f"{scratch}/ck"]
    assert main(args, spark) == 0 and main(args, spark) == 0
    assert spark.read.parquet(f"{scratch}/r1").count() == spark.read.parquet(f"{scratch}/r2").count() > 0


def test_stream_and_ingest_commands(spark, sf0001, scratch):
    _land(sf0001, "message_log", f"{scratch}/log")
    _land(sf0001, "feed_posts", f"{scratch}/posts")
    main(["stream", "--log", f"{scratch}/log", "--sink", f"{scratch}/sink", "--checkpoint", f"{scratch}/ck1", "--available-now"], spark)
    main(["ingest", "--posts", f"{scratch}/posts", "--log", f"{scratch}/out", "--checkpoint", f"{scratch}/ck2", "--available-now"], spark)
    main(["samples", "--out", f"{scratch}/samples", "--count", "25"], spark)
    assert spark.read.parquet(f"{scratch}/sink").count() > 0
    assert 0 < spark.read.parquet(f"{scratch}/out").count() <= 30
    assert spark.read.json(f"{scratch}/samples").count() == 25
