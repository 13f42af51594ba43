"""Selections over landed feed posts, their merge, and their encoding as messages.

The producer of the original design asked three remote APIs for a handful of
posts per poll.  Here the posts are already landed in a table, so each selection
is a filter plus a top-k that Spark plans as ``TakeOrderedAndProject``: every task
keeps only its own best ``n`` rows and the final merge sees ``n`` rows per task,
never the whole candidate set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import encode_body

DEFAULT_SUBJECT = "reviews.plushtalk"
DEFAULT_CHANNELS = ("plushtalk",)
DEFAULT_KEYWORD = "plush"
DEFAULT_LANG = "en"
DEFAULT_PAGE = "softtoyshop"
DEFAULT_LIMIT = 10

# Newest first; ties by the larger post id, then by the later landed copy.
NEWEST_FIRST = ("created_at", "post_id", "ingested_at")


def filter_subject(log: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Messages whose subject equals ``subject`` exactly (case, dots and spaces
    matter; no wildcards).  Pushed down to the log scan as an equality filter and,
    on a log partitioned by subject, pruned to one folder."""
    return log.where(F.col("subject") == F.lit(subject))


def newest(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows (fewer if there are fewer)."""
    return df.orderBy(*[F.desc(c) for c in NEWEST_FIRST]).limit(n)


def latest_channel_posts(
    posts: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS, n: int = DEFAULT_LIMIT
) -> DataFrame:
    """The ``n`` newest forum posts across ``channels`` combined (not ``n`` each).
    Re-polled copies are separate candidates; the body is ``text``, never ``title``."""
    cand = posts.where((F.col("feed") == "forum") & F.col("channel").isin(list(channels)))
    return newest(cand, n).select("post_id", "channel", "created_at", "text")


def keyword_match(text: Column, keyword: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    return F.coalesce(F.contains(F.lower(text), F.lit(keyword.lower())), F.lit(False))


def search_posts(
    posts: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    lang: str = DEFAULT_LANG,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The ``n`` newest microblog posts in language ``lang`` (exact code) that
    contain ``keyword`` ignoring case, reposts excluded (a NULL flag is no repost)."""
    cand = posts.where(
        (F.col("feed") == "microblog")
        & (F.col("lang") == F.lit(lang))
        & ~F.coalesce(F.col("is_repost"), F.lit(False))
        & keyword_match(F.col("text"), keyword)
    )
    return newest(cand, n).select("post_id", "lang", "created_at", "text")


def page_posts(posts: DataFrame, page: str = DEFAULT_PAGE, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``n`` newest posts of page ``page``; a missing body becomes '' and is kept."""
    cand = posts.where((F.col("feed") == "page") & (F.col("channel") == F.lit(page)))
    return newest(cand, n).select(
        "post_id", "channel", "created_at", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def merge_feeds(forum: DataFrame, microblog: DataFrame, page: DataFrame) -> DataFrame:
    """UNION ALL of the three selections tagged with the feed they came from;
    duplicates are kept and row order is not meaningful."""
    parts = [("forum", forum), ("microblog", microblog), ("page", page)]
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("feed"), "post_id", "created_at", "text")
        out = part if out is None else out.unionByName(part)
    return out


def select_feeds(
    posts: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNELS,
    keyword: str = DEFAULT_KEYWORD,
    lang: str = DEFAULT_LANG,
    page: str = DEFAULT_PAGE,
    n: int = DEFAULT_LIMIT,
) -> DataFrame:
    """One polling cycle's selection: forum, search and page posts merged."""
    return merge_feeds(
        latest_channel_posts(posts, channels, n),
        search_posts(posts, keyword, lang, n),
        page_posts(posts, page, n),
    )


def encode_messages(
    df: DataFrame, subject: str | Column = DEFAULT_SUBJECT, text_col: str = "text", keep: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Message rows ``(*keep, subject, value)``: the UTF-8 bytes of the text as
    stored, no cleaning; NULL text gives an empty body so the post is still sent."""
    subj = subject if isinstance(subject, Column) else F.lit(subject)
    return df.select(*keep, subj.alias("subject"), encode_body(text_col).alias("value"))


def feed_subject() -> Column:
    """Subject of a landed post: 'reviews.<channel>' for forum posts,
    'reviews.page.<channel>' for page posts and 'reviews.microblog' for microblog."""
    feed = F.col("feed")
    return (
        F.when(feed == "forum", F.concat(F.lit("reviews."), F.col("channel")))
        .when(feed == "page", F.concat(F.lit("reviews.page."), F.col("channel")))
        .when(feed == "microblog", F.lit("reviews.microblog"))
    )


def encode_messages_by_feed(posts: DataFrame) -> DataFrame:
    """Every landed post as a message on a subject derived from its feed and channel."""
    return encode_messages(posts, feed_subject())


# ---------------------------------------------------------------------------
# Current version of each post.


def latest_versions(posts: DataFrame, key: str = "post_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the copy with the greatest ``order`` value.

    Written as ``max(struct(order, *rest))`` grouped by key, which Spark plans as a
    partial aggregate before the shuffle (map-side combine) and a final one after
    it, so re-polled copies collapse inside each task first; no window sort over
    all copies is needed.  Copies equal in key and order are identical, so which one
    wins a tie does not matter.  Works on any projection of the posts: project the
    columns you need first and only those cross the shuffle.
    """
    rest = [c for c in posts.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("__best")
    return posts.groupBy(key).agg(best).select(key, *[F.col("__best")[c].alias(c) for c in [order] + rest]).select(
        *posts.columns
    )
