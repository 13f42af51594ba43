"""Explicit schemas of the landed tables.

Every reader passes a schema instead of inferring one, so a file with a drifted
or missing column fails loudly (or reads as NULL) instead of silently changing
the type of a column downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FEED_POSTS = _schema(
    ("post_id", LongType()),
    ("feed", StringType()),
    ("channel", StringType()),
    ("author", StringType()),
    ("created_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("lang", StringType()),
    ("is_repost", BooleanType()),
    ("title", StringType()),
    ("text", StringType()),
)

MESSAGE_LOG = _schema(
    ("seq", LongType()),
    ("subject", StringType()),
    ("published_at", TimestampType()),
    ("value", BinaryType()),
)

PAGE_POST = _schema(
    ("id", StringType()),
    ("message", StringType()),
    ("created_time", TimestampType()),
)

PAGE_RESPONSES = _schema(
    ("response_id", LongType()),
    ("page", StringType()),
    ("fetched_at", TimestampType()),
    ("next_cursor", StringType()),
    ("data", ArrayType(PAGE_POST, True)),
)

TEXT_BATCHES = _schema(
    ("batch_id", LongType()),
    ("source", StringType()),
    ("created_at", TimestampType()),
    ("texts", ArrayType(StringType(), True)),
)

REVIEW_LINES = _schema(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

LEXICON_TERMS = _schema(
    ("term_id", LongType()),
    ("lexicon", StringType()),
    ("polarity", StringType()),
    ("term", StringType()),
    ("added_at", TimestampType()),
)

EDITED_POSTS = _schema(
    ("post_id", LongType()),
    ("feed", StringType()),
    ("channel", StringType()),
    ("ingested_at", TimestampType()),
    ("text", StringType()),
)

POST_JUDGEMENTS = _schema(
    ("judgement_id", LongType()),
    ("post_id", LongType()),
    ("reader", StringType()),
    ("judged_at", TimestampType()),
    ("label", StringType()),
)

# A post published as a message.
POST_MESSAGE = _schema(
    ("post_id", LongType()),
    ("subject", StringType()),
    ("value", BinaryType()),
)

# A sample review record as exported to JSON lines.
SAMPLE_RECORD = _schema(
    ("id", StringType()),
    ("timestamp", TimestampType()),
    ("text", StringType()),
)

# A scored message as appended to a results table.
SCORED_MESSAGE = _schema(
    ("seq", LongType()),
    ("text", StringType()),
    ("sentiment", StringType()),
    ("sentiment_score", DoubleType()),
)

TABLES = {
    "feed_posts": FEED_POSTS,
    "message_log": MESSAGE_LOG,
    "page_responses": PAGE_RESPONSES,
    "text_batches": TEXT_BATCHES,
    "review_lines": REVIEW_LINES,
    "lexicon_terms": LEXICON_TERMS,
    "edited_posts": EDITED_POSTS,
    "post_judgements": POST_JUDGEMENTS,
}
