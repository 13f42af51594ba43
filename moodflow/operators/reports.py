"""Sentiment reports: label counts per channel, subject, source and term.

Every report labels rows *before* the first shuffle and then moves only small
columns (keys, label, counts) across the network; the text bodies, which are the
bulk of the data, never leave the task that read them.  All groupings are plain
``groupBy().agg()`` with partial aggregation in each task, so a hot channel or
subject (one holding a third of the rows) is pre-counted per task and reaches its
reducer as one partial count per task, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, Lexicon, hits_expr, lowered_clean, side_count
from moodflow.functions.text import utc_day, utc_hour_start
from moodflow.operators.feeds import latest_versions
from moodflow.operators.messages import decode_payloads
from moodflow.operators.scoring import LexiconScorer, Scorer, prediction_array, resolve_scorer, score_sentiment


def score_latest_posts(posts: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """The current version of each post (greatest ``ingested_at`` per ``post_id``)
    with its label and confidence.

    With the word list each landed copy is scored where it was read, and only
    ``(post_id, ingested_at, feed, channel, created_at, sentiment, score)`` enters
    the shuffle that picks the latest copy: scoring the few re-polled copies too
    costs far less than shuffling every body.
    """
    cols = ("post_id", "ingested_at", "feed", "channel", "created_at")
    out = ("post_id", "feed", "channel", "created_at", "sentiment", "sentiment_score")
    if not isinstance(resolve_scorer(scorer), LexiconScorer):
        # A model costs far more per text than moving the text, so the latest copy
        # is picked first and each post is classified once.
        latest = latest_versions(posts.select(*cols, "text"))
        return score_sentiment(latest, "text", scorer).select(*out)
    scored = score_sentiment(posts.select(*cols, "text"), "text", scorer)
    small = scored.select(*cols, "sentiment", "sentiment_score")
    return latest_versions(small).select(*out)


def sentiment_counts_by_channel_day(posts: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Posts per feed, channel (NULL is its own group), UTC day of creation and label,
    over the current version of each post."""
    latest = score_latest_posts(posts, scorer)
    return latest.groupBy(
        "feed", "channel", utc_day("created_at").alias("day"), "sentiment"
    ).agg(F.count(F.lit(1)).alias("n_posts"))


def hourly_subject_sentiment(log: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Messages per subject, UTC hour of publication and label, each ``seq`` once.

    Redelivered copies are identical rows, so they land in the same group; the
    count of distinct ``seq`` per group is the count of messages.  Bodies are
    decoded and labelled before the shuffle, which then carries four small columns.
    """
    labelled = score_sentiment(decode_payloads(log.select("seq", "subject", "published_at", "value")), "text", scorer)
    small = labelled.select(
        "seq", "subject", utc_hour_start("published_at").alias("window_start"), "sentiment"
    )
    return small.groupBy("subject", "window_start", "sentiment").agg(
        F.count_distinct("seq").alias("n_messages")
    )


def term_hit_counts(posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per lexicon term: posts containing it and total occurrences, over the current
    version of each post.  Every term gets a row, also with zero hits.

    Per-term counts are computed on every landed copy before the shuffle, the latest
    copy's counts are kept, and one global aggregate sums them; the result has one
    row per term, independent of the data size.
    """
    terms = lexicon.terms()
    counted = posts.select("post_id", "ingested_at", hits_expr("text", [term for term, _ in terms]).alias("hits"))
    latest = latest_versions(counted)
    aggs = []
    for i in range(len(terms)):
        h = F.col("hits")[i]
        aggs.append(F.sum(F.when(h > 0, 1).otherwise(0)).cast("long").alias(f"p{i}"))
        aggs.append(F.coalesce(F.sum(h), F.lit(0)).cast("long").alias(f"h{i}"))
    totals = latest.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(term).alias("term"),
                F.lit(polarity).alias("polarity"),
                F.col(f"p{i}").alias("n_posts"),
                F.col(f"h{i}").alias("n_hits"),
            )
            for i, (term, polarity) in enumerate(terms)
        ]
    )
    return totals.select(F.inline(rows))


def most_negative_channels(
    posts: DataFrame, k: int = 10, min_posts: int = 50, scorer: "Scorer | str" = "lexicon"
) -> DataFrame:
    """The ``k`` forum channels with the greatest share of NEGATIVE current posts,
    among channels with at least ``min_posts`` posts; ties by more posts, then by
    channel name."""
    # The current version is chosen over all feeds first: a post id whose newest
    # copy is not a forum post must not fall back to an older forum copy.
    latest = score_latest_posts(posts, scorer).where((F.col("feed") == "forum") & F.col("channel").isNotNull())
    per_channel = (
        latest.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum(F.when(F.col("sentiment") == "NEGATIVE", 1).otherwise(0)).cast("long").alias("n_negative"),
        )
        .where(F.col("n_posts") >= min_posts)
        .withColumn("neg_share", F.col("n_negative") / F.col("n_posts"))
    )
    order = [F.desc("neg_share"), F.desc("n_posts"), F.asc("channel")]
    top = per_channel.orderBy(*order).limit(k)
    # The top-k is at most k rows, so numbering them in one partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "channel",
        "n_posts",
        "n_negative",
        "neg_share",
    )


def label_counts_by_source_day(batches: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Texts per batch source, UTC day of the batch and label, over every element of
    every text list (NULL and '' elements count as NEUTRAL)."""
    labelled = batches.select(
        "source",
        utc_day("created_at").alias("day"),
        prediction_array(F.col("texts"), scorer).alias("__p"),
    )
    return (
        labelled.select("source", "day", F.explode("__p").alias("__e"))
        .groupBy("source", "day", F.col("__e.label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_texts"))
    )


def label_changes_after_edit(posts: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Posts whose label changed between the first and the latest landed copy, as
    happens when a re-polled post comes back with an edited body.

    Every copy is labelled where it was read; the shuffle then carries only
    ``(post_id, ingested_at, label)`` plus feed and channel, and ``min``/``max`` of
    ``struct(ingested_at, ...)`` are pre-aggregated in each task, so a post landed
    many times reaches its reducer as one partial pair per task.
    """
    labelled = score_sentiment(posts.select("post_id", "ingested_at", "feed", "channel", "text"), "text", scorer)
    pair = F.struct("ingested_at", "sentiment", "feed", "channel")
    per_post = labelled.groupBy("post_id").agg(F.min(pair).alias("first"), F.max(pair).alias("last"))
    return per_post.where(
        (F.col("first.ingested_at") < F.col("last.ingested_at"))
        & (F.col("first.sentiment") != F.col("last.sentiment"))
    ).select(
        "post_id",
        F.col("last.feed").alias("feed"),
        F.col("last.channel").alias("channel"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("last.ingested_at").alias("last_ingested_at"),
        F.col("first.sentiment").alias("first_sentiment"),
        F.col("last.sentiment").alias("last_sentiment"),
    )


def subject_negative_trend(log: DataFrame, days: int = 7, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Per subject and UTC day of publication: messages (each ``seq`` once), how many
    are NEGATIVE, their share, and the share over the trailing ``days`` calendar
    days ending that day (days without messages add nothing).

    Bodies are labelled before any shuffle.  Copies are removed on ``seq`` over
    four small columns (hash-partitioned on ``seq``, so a hot subject is spread
    over all reducers), then counted per subject and day with partial
    aggregation.  The trailing window runs over the daily rows only: one subject
    holds at most one row per calendar day, whatever its message volume.
    """
    labelled = score_sentiment(decode_payloads(log.select("seq", "subject", "published_at", "value")), "text", scorer)
    once = labelled.select(
        "seq",
        "subject",
        utc_day("published_at").alias("day"),
        (F.col("sentiment") == "NEGATIVE").cast("int").alias("neg"),
    ).dropDuplicates(["seq"])
    daily = once.groupBy("subject", "day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("neg").cast("long").alias("n_negative")
    )
    trailing = Window.partitionBy("subject").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "subject",
        "day",
        "n_messages",
        "n_negative",
        (F.col("n_negative") / F.col("n_messages")).alias("neg_share"),
        (F.sum("n_negative").over(trailing) / F.sum("n_messages").over(trailing)).alias("neg_share_7d"),
    )


def normalised_lang(lang: Column | str = "lang") -> Column:
    """Primary language subtag, lower-case: 'EN' and 'en ' give 'en', 'de-DE' gives
    'de', 'es-419' gives 'es'; NULL, '' and 'und' give NULL."""
    c = F.col(lang) if isinstance(lang, str) else lang
    primary = F.split(F.lower(F.trim(c)), "[-_]", 2)[0]
    return F.when((primary != "") & (primary != "und"), primary)


def lexicon_coverage_by_lang(posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per normalised language of the current post versions: posts, posts whose
    text cleans to something, and how many of those hit no term of the word list,
    with that share -- where the share is high the word list is blind.

    Each landed copy is measured where it was read (the cleaned text bound once);
    only post id, landing time, language and two flags cross the shuffle that picks
    the current copy, and the per-language counts are partially aggregated.
    """

    def flags(t: Column) -> Column:
        hits = side_count(t, lexicon.positive) + side_count(t, lexicon.negative)
        return F.struct((t != "").alias("has_text"), ((t != "") & (hits == 0)).alias("no_hit"))

    measured = posts.select(
        "post_id",
        "ingested_at",
        normalised_lang("lang").alias("lang"),
        F.transform(F.array(lowered_clean("text")), flags)[0].alias("f"),
    ).select("post_id", "ingested_at", "lang", F.col("f.has_text").alias("has_text"), F.col("f.no_hit").alias("no_hit"))
    latest = latest_versions(measured)
    per_lang = latest.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.col("has_text").cast("long")).alias("n_with_text"),
        F.sum(F.col("no_hit").cast("long")).alias("n_no_hits"),
    )
    return per_lang.withColumn(
        "no_hit_share", F.when(F.col("n_with_text") > 0, F.col("n_no_hits") / F.col("n_with_text"))
    )


def weekly_channel_sentiment_shift(posts: DataFrame, scorer: "Scorer | str" = "lexicon") -> DataFrame:
    """Per forum channel and ISO week (Monday, UTC) of creation, over the current
    version of each post: posts, NEGATIVE posts, their share, the share of the
    calendar week before (NULL when that week had no posts) and the change.

    Posts are labelled and reduced to their current version as in
    :func:`score_latest_posts`, counted per channel and week with partial
    aggregation, and only then ordered per channel: the window holds one row per
    week of a channel, however many posts the channel has.
    """
    latest = score_latest_posts(posts, scorer).where((F.col("feed") == "forum") & F.col("channel").isNotNull())
    day = utc_day("created_at")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = latest.groupBy("channel", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("sentiment") == "NEGATIVE").cast("long")).alias("n_negative"),
    ).withColumn("neg_share", F.col("n_negative") / F.col("n_posts"))
    by_week = Window.partitionBy("channel").orderBy("week_start")
    prev_week = F.lag("week_start").over(by_week)
    prev_share = F.when(prev_week == F.date_sub("week_start", 7), F.lag("neg_share").over(by_week))
    return weekly.select(
        "channel", "week_start", "n_posts", "n_negative", "neg_share", prev_share.alias("prev_neg_share")
    ).withColumn("change", F.col("neg_share") - F.col("prev_neg_share"))
