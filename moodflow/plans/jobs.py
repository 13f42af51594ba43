"""The batch jobs.

``score_messages`` is the batch scoring job's whole query: one subject, lenient
decoding, one label and confidence per message.  With the word-list scorer it is a
single narrow stage (scan, filter, project) with no shuffle and no Python worker,
so it scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.feeds import (
    DEFAULT_CHANNELS,
    DEFAULT_KEYWORD,
    DEFAULT_LANG,
    DEFAULT_LIMIT,
    DEFAULT_PAGE,
    DEFAULT_SUBJECT,
    encode_messages,
    filter_subject,
    latest_versions,
    select_feeds,
)
from moodflow.operators.messages import decode_payloads
from moodflow.operators.scoring import Scorer, score_sentiment
from moodflow.sources.schemas import FEED_POSTS, MESSAGE_LOG
from moodflow.sources.sinks import SqlTable, append_messages, append_table
from moodflow.sources.tables import stream_table

SCORED_COLUMNS = ("text", "sentiment", "sentiment_score")


def score_messages(
    log: DataFrame,
    subject: str | None = DEFAULT_SUBJECT,
    errors: str = "ignore",
    scorer: "Scorer | str" = "lexicon",
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """``(*keep, text, sentiment, sentiment_score)`` for each message of ``subject``
    (all subjects when None).  ``text`` is the decoded body, not cleaned; the label
    comes from the body cleaned once.  Copies are kept."""
    rows = log if subject is None else filter_subject(log, subject)
    decoded = decode_payloads(rows.select(*keep, "value"), errors=errors)
    return score_sentiment(decoded, "text", scorer).select(*keep, *SCORED_COLUMNS)


def batch_score_job(
    spark: SparkSession,
    log_path: str,
    results: str | SqlTable,
    subject: str | None = DEFAULT_SUBJECT,
    scorer: "Scorer | str" = "lexicon",
    schema=MESSAGE_LOG,
    fmt: str = "parquet",
    spread_to: int | None = None,
    keep: Sequence[str] = ("seq",),
    **options,
) -> None:
    """Reads the log with an explicit schema, keeps one subject (all when None), scores the
    bodies and appends the scored rows to ``results``, a folder of Parquet files or a SQL
    table (created if missing).  The subject filter reaches the scan as a pushed filter.
    ``spread_to`` round-robins the kept rows over that many tasks before scoring,
    for a log stored as a few large files."""
    log = spark.read.format(fmt).schema(schema).options(**options).load(log_path)
    rows = log if subject is None else filter_subject(log, subject)
    if spread_to is not None:
        rows = rows.repartition(spread_to)
    scored = score_messages(rows, None, scorer=scorer, keep=keep)
    results.append(scored) if isinstance(results, SqlTable) else append_table(scored, results)


def incremental_score_job(
    spark: SparkSession,
    log_path: str,
    results_path: str,
    checkpoint: str,
    subject: str = DEFAULT_SUBJECT,
    scorer: "Scorer | str" = "lexicon",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    spread_to: int | None = None,
) -> None:
    """One run of the batch job that scores only log files not scored by an earlier
    run.  Progress lives in ``checkpoint``: the file source remembers which files it
    read and the file sink which batches it committed, so reruns add nothing and a
    run stopped midway resumes without loss or duplicates (exactly once)."""
    stream = stream_table(spark, log_path, "message_log", max_files_per_trigger, file_glob)
    if spread_to is not None:
        stream = stream.repartition(spread_to)
    query = (
        score_messages(stream, subject, scorer=scorer)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(results_path)
    )
    query.awaitTermination()


def poll_messages(
    posts: DataFrame,
    subject: str = DEFAULT_SUBJECT,
    channels: Sequence[str] = DEFAULT_CHANNELS,
    keyword: str = DEFAULT_KEYWORD,
    lang: str = DEFAULT_LANG,
    page: str = DEFAULT_PAGE,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """One polling cycle's messages ``(post_id, feed, subject, value)``: forum,
    search and page selections merged, each post one message with its stored text
    as UTF-8 (empty for NULL)."""
    selected = select_feeds(posts, channels, keyword, lang, page, n)
    return encode_messages(selected, subject, keep=("post_id", "feed"))


def publish(messages: DataFrame, log_path: str) -> None:
    """Appends messages to the subject-partitioned log, stamped with the publish time."""
    append_messages(messages.withColumn("published_at", F.current_timestamp()), log_path)


def read_published(spark: SparkSession, log_path: str) -> DataFrame:
    """The log written by :func:`publish`, subject recovered from its folder names."""
    schema = "post_id bigint, feed string, value binary, published_at timestamp, subject string"
    return spark.read.schema(schema).option("basePath", log_path).parquet(log_path)


# ---------------------------------------------------------------------------
# The current-version table of posts.


class PostVersionTable:
    """The current version of each post, kept as merged batches of landed copies.

    ``merge`` reduces a batch to its newest copy per ``post_id`` and stores it as
    its own folder named after the batch; storing the same batch again replaces
    that folder with identical content, so a rerun or replay changes nothing.
    ``current`` resolves the table: per ``post_id`` the copy with the greatest
    ``ingested_at`` over all batches, whatever order they were merged in.  It is a
    partially pre-aggregated ``groupBy``, so its cost grows with the stored copies,
    and ``compact`` folds all batches into one to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        if "/" in batch_name or batch_name.startswith(("_", ".")):
            raise ValueError(f"invalid batch name {batch_name!r}")
        reduced = latest_versions(batch.select(*FEED_POSTS.fieldNames()))
        reduced.write.mode("overwrite").parquet(f"{self.path}/batch={batch_name}")

    def current(self) -> DataFrame:
        stored = self.spark.read.schema(FEED_POSTS).option("basePath", self.path).parquet(f"{self.path}/batch=*")
        return latest_versions(stored.select(*FEED_POSTS.fieldNames()))

    def compact(self, batch_name: str, destination: str) -> "PostVersionTable":
        """Writes the resolved table as one batch of a new table at ``destination``."""
        target = PostVersionTable(self.spark, destination)
        target.merge(self.current(), batch_name)
        return target
