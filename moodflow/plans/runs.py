"""Ready-to-run jobs over a folder of landed Parquet tables.

Each function takes a session and the folder holding the tables
(``feed_posts.parquet``, ``message_log.parquet`` ...) and returns the job's result
as a DataFrame.  Jobs that write put their outputs in a fresh folder below the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, label_expr, label_of
from moodflow.functions.sql import register_sql_functions
from moodflow.operators import feeds, judgements, mentions, messages, pages, reports, reviews
from moodflow.operators.classifier import SentimentClassifier, held_out_accuracy, judged_posts
from moodflow.operators.encodings import recover_message_text as recover_text
from moodflow.operators.encodings import recovery_accuracy
from moodflow.operators.lexicons import lexicon_word_lists as word_lists
from moodflow.operators.lexicons import dropped_lexicon_entries, load_lexicons, table_lexicon_counts
from moodflow.operators.scoring import Scorer
from moodflow.operators.scoring import clean_text as add_clean
from moodflow.operators.scoring import lexicon_counts as count_terms
from moodflow.operators.scoring import score_sentiment, score_text_arrays
from moodflow.operators.search_index import KeywordIndex
from moodflow.plans.jobs import (
    PostVersionTable,
    batch_score_job,
    incremental_score_job,
    poll_messages,
    publish,
    read_published,
    score_messages,
)
from moodflow.sources.schemas import POST_MESSAGE, SAMPLE_RECORD, SCORED_MESSAGE
from moodflow.sources.sinks import (
    SqlTable,
    append_messages,
    publish_messages,
    read_jdbc,
    read_jsonl,
    sample_records,
    save_sorted,
    write_jdbc,
    write_jsonl,
)
from moodflow.sources.storage import fresh_location
from moodflow.sources.tables import read_table, stream_messages, stream_table, table_path
from moodflow.streaming import jobs as streams
from moodflow.streaming import surges

SUBJECT = feeds.DEFAULT_SUBJECT


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_log")


def _file(name: str) -> str:
    """File name of a landed table inside the data folder, for streaming reads that
    take the folder and keep only that table's files."""
    return f"{name}.parquet"


def _read_scored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORED_MESSAGE).parquet(path)


# --- text, labels and scores of feed posts -----------------------------------


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every landed post."""
    return add_clean(_posts(spark, data_dir).select("post_id", "text"), "text", "clean")


def lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative term occurrences in every landed post."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    return count_terms(posts, "text").select("post_id", "pos", "neg")


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list label of every landed post."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    return score_sentiment(posts, "text", "lexicon").select("post_id", "sentiment")


def score_posts(spark: SparkSession, data_dir: str, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Label and confidence of every landed post."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    return score_sentiment(posts, "text", scorer).select("post_id", "text", "sentiment", "sentiment_score")


def auto_scorer_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed post scored by the model when a model library is installed,
    otherwise by the word list (confidence 0.0)."""
    return score_posts(spark, data_dir, "auto")


def model_score_posts(spark: SparkSession, data_dir: str, scorer: "Scorer | str | None" = None) -> DataFrame:
    """Every landed post classified by a model: the one given, or one trained on the judged posts."""
    return score_posts(spark, data_dir, scorer or trained_classifier(spark, data_dir))


def custom_lexicon_label(spark: SparkSession, data_dir: str, lexicon: str = "care_v2") -> DataFrame:
    """Every landed post labelled with a word list from the term table."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    counted = table_lexicon_counts(posts, "text", read_table(spark, data_dir, "lexicon_terms"), lexicon)
    return counted.select(
        "post_id",
        "pos",
        "neg",
        label_of(F.col("pos"), F.col("neg")).alias("sentiment"),
        F.lit(0.0).alias("sentiment_score"),
    )


def sql_sentiment_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts cleaned, labelled and scored through SQL functions over a view."""
    names = register_sql_functions(spark, "lexicon")
    view = f"feed_posts_{uuid.uuid4().hex[:8]}"
    _posts(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT post_id, {names['clean']}(text) AS clean, {names['label']}(text) AS sentiment, "
        f"{names['score']}(text) AS sentiment_score FROM {view}"
    )


def encode_posts(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """Every landed post as a message on one subject."""
    return feeds.encode_messages(_posts(spark, data_dir), subject)


# --- feed selections and publishing -------------------------------------------


def latest_channel_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest forum posts of the default channels."""
    return feeds.latest_channel_posts(_posts(spark, data_dir))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest matching microblog posts for the default keyword and language."""
    return feeds.search_posts(_posts(spark, data_dir))


def page_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest posts of the default page."""
    return feeds.page_posts(_posts(spark, data_dir))


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three default selections merged."""
    return feeds.select_feeds(_posts(spark, data_dir))


def poll_and_publish(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """One polling cycle published to a new log; returns the published messages."""
    log_path = fresh_location(spark, "message-log")
    publish(poll_messages(_posts(spark, data_dir), subject), log_path)
    return read_published(spark, log_path).select("post_id", "feed", "subject", "value")


def feeds_to_scores(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """One polling cycle published, then scored by the batch job and stored."""
    log_path = fresh_location(spark, "message-log")
    results = fresh_location(spark, "scores")
    publish(poll_messages(_posts(spark, data_dir), subject), log_path)
    log = read_published(spark, log_path)
    scored = score_messages(log, subject, keep=("post_id",))
    scored.write.mode("append").parquet(results)
    return spark.read.schema("post_id bigint, text string, sentiment string, sentiment_score double").parquet(results)


def encode_messages_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed post appended to a subject-partitioned log on its feed's subject."""
    log_path = fresh_location(spark, "message-log")
    append_messages(feeds.encode_messages_by_feed(_posts(spark, data_dir)), log_path, rebalance=True)
    return (
        spark.read.schema("post_id bigint, value binary, subject string")
        .option("basePath", log_path)
        .parquet(log_path)
        .select("post_id", "subject", "value")
    )


def ingest_feeds_stream(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The polling loop as a stream, run over what has landed; returns the log."""
    log_path = fresh_location(spark, "message-log")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_ingest_feeds(
        spark, data_dir, log_path, checkpoint, subject, file_glob=_file("feed_posts"), trigger=streams.AVAILABLE_NOW
    ).awaitTermination()
    return read_published(spark, log_path).select("post_id", "feed", "subject", "value", "published_at")


def stream_publish_posts(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """Every landed post published as it streams in; returns the log."""
    log_path = fresh_location(spark, "message-log")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_publish_posts(
        spark, data_dir, log_path, checkpoint, subject, file_glob=_file("feed_posts")
    ).awaitTermination()
    return (
        spark.read.schema("post_id bigint, value binary, subject string")
        .parquet(log_path)
        .select("post_id", "subject", "value")
    )


# --- current versions of posts --------------------------------------------------


def upsert_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-version table after merging the whole landed table."""
    table = PostVersionTable(spark, fresh_location(spark, "post-versions"))
    table.merge(_posts(spark, data_dir), "initial")
    return table.current()


def stream_upsert_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-version table kept up to date by a stream of landed posts."""
    path = fresh_location(spark, "post-versions")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_upsert_post_versions(
        spark, data_dir, path, checkpoint, file_glob=_file("feed_posts")
    ).awaitTermination()
    return PostVersionTable(spark, path).current()


def score_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of the current version of each post."""
    return reports.score_latest_posts(_posts(spark, data_dir))


def sentiment_counts_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily label counts per feed and channel over current post versions."""
    return reports.sentiment_counts_by_channel_day(_posts(spark, data_dir))


def model_label_counts_by_channel(
    spark: SparkSession, data_dir: str, scorer: "Scorer | str | None" = None
) -> DataFrame:
    """Daily model label counts per feed and channel over current post versions."""
    counts = reports.sentiment_counts_by_channel_day(_posts(spark, data_dir), scorer or trained_classifier(spark, data_dir))
    return counts.withColumnRenamed("sentiment", "label")


def term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and occurrences per default term over current post versions."""
    return reports.term_hit_counts(_posts(spark, data_dir), DEFAULT_LEXICON)


def label_changes_after_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose word-list label changed between their first and latest copy."""
    return reports.label_changes_after_edit(_posts(spark, data_dir))


def lexicon_coverage_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the share of current posts with text that hit no default term."""
    return reports.lexicon_coverage_by_lang(_posts(spark, data_dir), DEFAULT_LEXICON)


def weekly_channel_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of the NEGATIVE share per forum channel."""
    return reports.weekly_channel_sentiment_shift(_posts(spark, data_dir))


def subject_negative_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NEGATIVE share per subject with its trailing seven-day share."""
    return reports.subject_negative_trend(_log(spark, data_dir))


def most_negative_channels(spark: SparkSession, data_dir: str, k: int = 10, min_posts: int = 50) -> DataFrame:
    """Forum channels with the greatest share of negative current posts."""
    return reports.most_negative_channels(_posts(spark, data_dir), k, min_posts)


# --- the message log ------------------------------------------------------------


def filter_subject(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """Messages of one subject."""
    return feeds.filter_subject(_log(spark, data_dir), subject)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log body decoded leniently."""
    return messages.decode_payloads(_log(spark, data_dir).select("seq", "subject", "value")).select(
        "seq", "subject", "text"
    )


def decode_payloads_strict(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """One subject's bodies decoded strictly; fails on a malformed body."""
    rows = feeds.filter_subject(_log(spark, data_dir), subject).select("seq", "value")
    return messages.decode_payloads(rows, errors="strict").select("seq", "text")


def quarantine_invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a NULL or malformed body."""
    return messages.quarantine_invalid_payloads(_log(spark, data_dir))


def read_message_log_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its status; rows that are not 'ok' are also written to a
    quarantine table."""
    validated = messages.validate_messages(_log(spark, data_dir))
    quarantine = fresh_location(spark, "log-quarantine")
    validated.where(F.col("status") != "ok").write.mode("append").parquet(quarantine)
    return validated


def batch_score_messages(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The batch job into a new results table; returns the appended rows."""
    results = fresh_location(spark, "scores")
    batch_score_job(spark, table_path(data_dir, "message_log"), results, subject)
    return _read_scored(spark, results)


def model_score_messages(
    spark: SparkSession, data_dir: str, subject: str = SUBJECT, scorer: "Scorer | str | None" = None
) -> DataFrame:
    """The batch job with a model (by default trained on the judged posts) into a new results table."""
    results = fresh_location(spark, "scores")
    batch_score_job(spark, table_path(data_dir, "message_log"), results, subject, scorer or trained_classifier(spark, data_dir))
    return _read_scored(spark, results)


def score_messages_once(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """Each message of one subject scored once, redelivered copies collapsed.

    Copies share ``seq`` and are identical, so the scored rows are deduplicated on
    ``seq`` after scoring; the shuffle is hash-partitioned on ``seq`` and carries
    one row per copy, with partial deduplication in each task first.
    """
    scored = score_messages(_log(spark, data_dir), subject)
    return scored.dropDuplicates(["seq"])


def batch_score_messages_incremental(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The batch job run twice over the log with one checkpoint; the second run finds
    nothing new and appends nothing.  Returns the results table."""
    results = fresh_location(spark, "scores")
    checkpoint = fresh_location(spark, "checkpoint")
    for _ in range(2):
        incremental_score_job(
            spark, data_dir, results, checkpoint, subject, file_glob=_file("message_log")
        )
    return _read_scored(spark, results)


def write_scores_sql_table(
    spark: SparkSession,
    data_dir: str,
    subject: str = SUBJECT,
    url: str | None = None,
    table: str = "SENTIMENT_SCORES",
    user: str | None = "moodflow",
    password: str | None = "moodflow",
    driver: str | None = None,
) -> DataFrame:
    """The batch job's rows appended to a SQL table, read back.  Without ``url`` an
    in-memory embedded database private to this process is used."""
    url, driver = _database(url, driver)
    scored = score_messages(_log(spark, data_dir), subject)
    write_jdbc(scored, url, table, user, password, driver)
    return read_jdbc(spark, url, table, user, password, driver, pushDownPredicate="false")


def stream_score_to_sql_table(
    spark: SparkSession,
    data_dir: str,
    subject: str = SUBJECT,
    url: str | None = None,
    table: str = "SENTIMENT_SCORES",
    user: str | None = "moodflow",
    password: str | None = "moodflow",
    driver: str | None = None,
) -> DataFrame:
    """The stream job appending to a SQL table, run over what has landed."""
    url, driver = _database(url, driver)
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_score_stream_to_jdbc(
        spark,
        data_dir,
        checkpoint,
        url,
        table,
        user,
        password,
        driver,
        subject,
        file_glob=_file("message_log"),
    ).awaitTermination()
    return read_jdbc(spark, url, table, user, password, driver, pushDownPredicate="false")


def _database(url: str | None, driver: str | None) -> tuple[str, str | None]:
    if url is not None:
        return url, driver
    return f"jdbc:derby:memory:moodflow_{uuid.uuid4().hex[:12]};create=true", "org.apache.derby.jdbc.EmbeddedDriver"


def save_scores_sorted(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The batch job's rows stored in a new database's results table sorted by id."""
    location = fresh_location(spark, "results-db")
    database = f"moodflow_{uuid.uuid4().hex[:12]}"
    scored = score_messages(_log(spark, data_dir), subject).select(
        F.col("seq").cast("string").alias("id"), "text", "sentiment", "sentiment_score"
    )
    save_sorted(spark, scored, database, "sentiment_scores", location, order_by="id")
    return spark.table(f"`{database}`.`sentiment_scores`")


def hourly_subject_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly label counts per subject, each message once."""
    return reports.hourly_subject_sentiment(_log(spark, data_dir))


def hourly_subject_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly counts kept by a stream over the log; returns the final table."""
    path = fresh_location(spark, "hourly-counts")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_hourly_subject_sentiment(
        spark, data_dir, path, checkpoint, file_glob=_file("message_log")
    ).awaitTermination()
    return spark.read.schema(
        "subject string, window_start timestamp, sentiment string, n_messages bigint"
    ).parquet(path)


def negative_surge_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for subjects on which negative messages surge, found by a stream over the log."""
    changes = fresh_location(spark, "surge-changes")
    log = stream_table(spark, data_dir, "message_log", file_glob=_file("message_log"))
    surges.start_surge_alerts(log, changes, fresh_location(spark, "checkpoint")).awaitTermination()
    return surges.current_alerts(spark.read.schema(surges.CHANGES).parquet(changes))


def stream_score_messages(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The stream job over what has landed; returns the sink."""
    sink = fresh_location(spark, "scores")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_score_stream(
        spark, data_dir, sink, checkpoint, subject, file_glob=_file("message_log")
    ).awaitTermination()
    return _read_scored(spark, sink)


def stream_score_messages_strict(spark: SparkSession, data_dir: str, subject: str = SUBJECT) -> DataFrame:
    """The stream job with strict decoding; fails on the first malformed body."""
    sink = fresh_location(spark, "scores")
    checkpoint = fresh_location(spark, "checkpoint")
    query = streams.start_score_stream_strict(
        spark, data_dir, sink, checkpoint, subject, file_glob=_file("message_log")
    )
    query.awaitTermination()
    return _read_scored(spark, sink)


def model_score_stream(
    spark: SparkSession, data_dir: str, subject: str = SUBJECT, scorer: "Scorer | str | None" = None
) -> DataFrame:
    """The stream job with a model (by default trained on the judged posts) over what has landed."""
    sink = fresh_location(spark, "scores")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_score_stream(
        spark, data_dir, sink, checkpoint, subject, scorer or trained_classifier(spark, data_dir), file_glob=_file("message_log")
    ).awaitTermination()
    return _read_scored(spark, sink)


# --- pages, batches and review lines ----------------------------------------------


def flatten_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post of every page response."""
    return pages.flatten_page_responses(read_table(spark, data_dir, "page_responses"))


def score_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post of every page response, scored with the word list."""
    flat = pages.flatten_page_responses(read_table(spark, data_dir, "page_responses"))
    return score_sentiment(flat, "text", "lexicon").select(
        "response_id", "pos", "post_key", "text", "sentiment", "sentiment_score"
    )


def publish_page_responses(spark: SparkSession, data_dir: str, subject: str = SUBJECT, n: int = 10) -> DataFrame:
    """The first posts of every response appended to a new log as messages."""
    log_path = fresh_location(spark, "message-log")
    msgs = pages.publish_page_responses(read_table(spark, data_dir, "page_responses"), subject, n)
    append_messages(msgs, log_path)
    return (
        spark.read.schema("response_id bigint, pos int, value binary, subject string")
        .parquet(log_path)
        .select("response_id", "pos", "subject", "value")
    )


def score_text_batches(spark: SparkSession, data_dir: str, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Predictions for every text list, in order."""
    batches = read_table(spark, data_dir, "text_batches").select("batch_id", "texts")
    return score_text_arrays(batches, "texts", scorer).select("batch_id", "predictions")


def model_score_text_batches(spark: SparkSession, data_dir: str, scorer: "Scorer | str | None" = None) -> DataFrame:
    """Model predictions for every text list, in order."""
    return score_text_batches(spark, data_dir, scorer or trained_classifier(spark, data_dir))


def label_counts_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily label counts per batch source over every text sent."""
    return reports.label_counts_by_source_day(read_table(spark, data_dir, "text_batches"))


def lexicon_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean word lists from the term table; the entries that give no word are
    written to a table of dropped entries with the reason."""
    terms = read_table(spark, data_dir, "lexicon_terms")
    dropped_lexicon_entries(terms).write.mode("append").parquet(fresh_location(spark, "lexicon-dropped"))
    return word_lists(terms)


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable exported lines as sample records; the rest are written to a
    quarantine table."""
    lines = read_table(spark, data_dir, "review_lines")
    reviews.quarantine_review_lines(lines).write.mode("append").parquet(fresh_location(spark, "review-quarantine"))
    return reviews.parse_review_lines(lines)


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported lines that are not one JSON object, written to a quarantine table."""
    path = fresh_location(spark, "review-quarantine")
    lines = read_table(spark, data_dir, "review_lines")
    reviews.quarantine_review_lines(lines).write.mode("append").parquet(path)
    return spark.read.schema(
        "line_id bigint, file_name string, line_no bigint, line string, reason string"
    ).parquet(path)


def score_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable exported review scored with the word list."""
    parsed = reviews.parse_review_lines(read_table(spark, data_dir, "review_lines"))
    return score_sentiment(parsed, "text", "lexicon").select("line_id", "id", "ts", "sentiment", "sentiment_score")


def stream_parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines parsed as a stream; returns the parsed table."""
    parsed = fresh_location(spark, "reviews")
    quarantine = fresh_location(spark, "review-quarantine")
    checkpoint = fresh_location(spark, "checkpoint")
    streams.start_parse_review_lines(
        spark, data_dir, parsed, quarantine, checkpoint, file_glob=_file("review_lines")
    ).awaitTermination()
    return (
        spark.read.schema("line_id bigint, file_name string, line_no bigint, id string, ts timestamp, text string")
        .parquet(parsed)
        .select("line_id", "file_name", "line_no", "id", "ts", "text")
    )


def export_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable reviews written as JSON lines, read back with the sample schema."""
    path = fresh_location(spark, "reviews-jsonl")
    records = sample_records(reviews.parse_review_lines(read_table(spark, data_dir, "review_lines")))
    write_jsonl(records, path)
    return read_jsonl(spark, path, SAMPLE_RECORD)


def read_sample_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder written by the export job, read back with the sample schema."""
    return export_reviews_jsonl(spark, data_dir)


def recover_message_text(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Every message of the log, read in the encoding it was probably written in.  How well altered
    bodies are recognised goes to a table of its own at ``report_path``."""
    recovery_accuracy(_log(spark, data_dir)).write.parquet(report_path or fresh_location(spark, "encoding-accuracy"))
    return recover_text(_log(spark, data_dir))


def keyword_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes a search index over all landed posts and looks up every term of the word lists in it."""
    index = KeywordIndex(spark, path or fresh_location(spark, "keyword-index"))
    index.add(_posts(spark, data_dir), "first")
    terms = word_lists(read_table(spark, data_dir, "lexicon_terms"))
    return index.current_matches(terms.select(F.col("term").alias("keyword")))


def feeds_to_sql_stream(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    write_options: dict[str, str] | None = None,
    read_options: dict[str, str] | None = None,
    url: str | None = None,
    table: str = "POST_SCORES",
    user: str | None = "moodflow",
    password: str | None = "moodflow",
    driver: str | None = None,
) -> DataFrame:
    """Publishes all landed posts to a log of any format, scores the log as a stream, and appends
    the scores to a SQL table, whose rows are returned.

    Without a URL the table lies in an embedded database that only this process sees."""
    url, driver = _database(url, driver)
    sink = SqlTable(url, table, user, password, driver)
    log = fresh_location(spark, "post-log")
    publish_messages(feeds.encode_messages(_posts(spark, data_dir), SUBJECT), log, fmt, **(write_options or {}))
    stream = stream_messages(spark, log, fmt, POST_MESSAGE, **(read_options or {}))
    streams.start_score_to_table(stream, sink, fresh_location(spark, "checkpoint")).awaitTermination()
    return sink.read(spark)


# --- human judgements -----------------------------------------------------------


def _judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_judgements")


def evaluate_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the default word list and each list of the term table agree with human readers."""
    lists = {None: DEFAULT_LEXICON} | load_lexicons(read_table(spark, data_dir, "lexicon_terms"))
    return judgements.evaluate_word_lists(_posts(spark, data_dir), _judgements(spark, data_dir), lists)


def suggest_lexicon_terms(spark: SparkSession, data_dir: str, min_posts: int = 20, min_share: float = 0.7) -> DataFrame:
    """Words that readers' judgements tie to one polarity and the default word list misses."""
    return judgements.suggest_lexicon_terms(_posts(spark, data_dir), _judgements(spark, data_dir), min_posts, min_share)


def toy_mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How positively and negatively posts speak of each toy."""
    return mentions.toy_mention_sentiment(_posts(spark, data_dir))


def _stored_judged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current posts with their human labels, stored because training reads them several times."""
    where = fresh_location(spark, "judged-posts")
    judged_posts(_posts(spark, data_dir), _judgements(spark, data_dir)).write.parquet(where)
    return spark.read.parquet(where)


def trained_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None, posts: DataFrame | None = None) -> SentimentClassifier:
    """A classifier trained on all judged posts that are not held out, saved and loaded again."""
    model_path = model_path or fresh_location(spark, "sentiment-model")
    posts = posts or _stored_judged_posts(spark, data_dir)
    training = posts.where(F.col("human_label").isNotNull() & ~F.col("held_out"))
    SentimentClassifier.train(training, label="human_label").save(model_path)
    return SentimentClassifier.load(model_path)


def train_sentiment_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Trains a classifier on the judged posts, saves it, and scores every current post with the
    saved model.  The accuracy on held-out posts goes to a table of its own at ``report_path``."""
    posts = _stored_judged_posts(spark, data_dir)
    scored = trained_classifier(spark, data_dir, model_path, posts).score(posts.withColumn("lexicon_label", label_expr("text")))
    where = fresh_location(spark, "classified-posts")
    scored.select("post_id", "human_label", "held_out", "sentiment", "sentiment_score", "lexicon_label").write.parquet(where)
    scored = spark.read.parquet(where)
    held_out_accuracy(scored).write.parquet(report_path or fresh_location(spark, "classifier-accuracy"))
    return scored.drop("lexicon_label")
