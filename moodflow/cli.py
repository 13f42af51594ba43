"""Command line for the jobs, to run with ``spark-submit`` or ``python -m moodflow.cli``.

Subcommands:

- ``score``: the batch job; one subject of a Parquet message log, scored and
  appended to a results table (``--incremental`` scores only files not yet scored).
- ``stream``: the stream job; scores one subject continuously into a Parquet sink
  or, with ``--jdbc-url``, into a SQL table.
- ``ingest``: the polling loop; every interval, the newly landed posts are
  selected, merged and published to the subject-partitioned log.
- ``samples``: writes generated sample records as JSON lines.

Paths may be any location the cluster can reach.  Secrets are read from the
environment variable named by ``--password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from moodflow.operators.feeds import DEFAULT_CHANNELS, DEFAULT_KEYWORD, DEFAULT_LANG, DEFAULT_PAGE, DEFAULT_SUBJECT
from moodflow.plans.jobs import batch_score_job, incremental_score_job
from moodflow.sources.samples import generate_reviews
from moodflow.sources.sinks import write_jsonl
from moodflow.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="moodflow", description="Sentiment scoring jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    score = sub.add_parser("score", help="score one subject of a message log into a results table")
    score.add_argument("--log", required=True, help="message log folder")
    score.add_argument("--results", required=True, help="results table folder (created if missing)")
    score.add_argument("--subject", default=DEFAULT_SUBJECT)
    score.add_argument("--scorer", default="lexicon", choices=["lexicon", "model", "auto"])
    score.add_argument("--incremental", action="store_true", help="score only files not scored before")
    score.add_argument("--checkpoint", help="progress folder, required with --incremental")
    score.add_argument("--spread-to", type=int, help="round-robin the kept rows over this many tasks")

    stream = sub.add_parser("stream", help="score one subject of a message log continuously")
    stream.add_argument("--log", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--sink", help="Parquet sink folder")
    stream.add_argument("--jdbc-url", help="append to a SQL table instead of a Parquet sink")
    stream.add_argument("--jdbc-table", default="sentiment_scores")
    stream.add_argument("--jdbc-user")
    stream.add_argument("--password-env", help="environment variable holding the database password")
    stream.add_argument("--jdbc-driver")
    stream.add_argument("--subject", default=DEFAULT_SUBJECT)
    stream.add_argument("--scorer", default="lexicon", choices=["lexicon", "model", "auto"])
    stream.add_argument("--strict", action="store_true", help="stop on the first malformed body")
    stream.add_argument("--interval", default="30 seconds", help="processing-time trigger")
    stream.add_argument("--available-now", action="store_true", help="drain what has landed, then stop")

    ingest = sub.add_parser("ingest", help="publish each cycle's selected posts as messages")
    ingest.add_argument("--posts", required=True, help="landed posts folder")
    ingest.add_argument("--log", required=True, help="message log folder")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--subject", default=DEFAULT_SUBJECT)
    ingest.add_argument("--channels", default=",".join(DEFAULT_CHANNELS))
    ingest.add_argument("--keyword", default=DEFAULT_KEYWORD)
    ingest.add_argument("--lang", default=DEFAULT_LANG)
    ingest.add_argument("--page", default=DEFAULT_PAGE)
    ingest.add_argument("-n", type=int, default=10)
    ingest.add_argument("--interval", default="300 seconds")
    ingest.add_argument("--available-now", action="store_true")

    samples = sub.add_parser("samples", help="write generated sample records as JSON lines")
    samples.add_argument("--out", required=True)
    samples.add_argument("--count", type=int, default=200)
    samples.add_argument("--seed", type=int, default=0)
    samples.add_argument("--topic", default="soft toy")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"moodflow-{args.command}").getOrCreate()

    if args.command == "score":
        if args.incremental:
            if not args.checkpoint:
                raise SystemExit("--incremental needs --checkpoint")
            incremental_score_job(
                spark, args.log, args.results, args.checkpoint, args.subject, args.scorer, spread_to=args.spread_to
            )
        else:
            batch_score_job(spark, args.log, args.results, args.subject, args.scorer, spread_to=args.spread_to)
        return 0

    if args.command == "stream":
        trigger = {"availableNow": True} if args.available_now else {"processingTime": args.interval}
        if args.jdbc_url:
            password = os.environ.get(args.password_env) if args.password_env else None
            query = streams.start_score_stream_to_jdbc(
                spark, args.log, args.checkpoint, args.jdbc_url, args.jdbc_table, args.jdbc_user, password,
                args.jdbc_driver, args.subject, args.scorer, trigger=trigger,
            )
        elif args.sink:
            start = streams.start_score_stream_strict if args.strict else streams.start_score_stream
            query = start(spark, args.log, args.sink, args.checkpoint, args.subject, args.scorer, trigger=trigger)
        else:
            raise SystemExit("stream needs --sink or --jdbc-url")
        query.awaitTermination()
        return 0

    if args.command == "ingest":
        trigger = {"availableNow": True} if args.available_now else None
        query = streams.start_ingest_feeds(
            spark, args.posts, args.log, args.checkpoint, args.subject,
            [c for c in args.channels.split(",") if c], args.keyword, args.lang, args.page, args.n,
            interval=args.interval, trigger=trigger,
        )
        query.awaitTermination()
        return 0

    write_jsonl(generate_reviews(spark, args.count, args.seed, topic=args.topic), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
