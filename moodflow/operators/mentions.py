"""Sentiment towards things that posts name, sentence by sentence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, Lexicon, lowered_clean, side_count
from moodflow.operators.feeds import latest_versions

TOYS = ("bunny", "bear", "dragon", "octopus", "sloth", "fox", "pug", "owl", "lamb", "penguin")

#: A letter or digit of any script; next to a name, it makes the name part of another word.
_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def names_in(sentence: Column, name: str) -> Column:
    """Whether a sentence holds ``name`` with no letter or digit directly before or after it."""
    pattern = f"(?<!{_WORD_CHARACTER})\\Q{name}\\E(?!{_WORD_CHARACTER})"
    return F.contains(sentence, F.lit(name)) & F.regexp_like(sentence, F.lit(pattern))


def mention_counts(text: Column | str, names: Sequence[str], lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """``array<struct<name, n_mentions, n_positive, n_negative>>`` of one text, for the names it holds.

    A sentence ends after each '.', '!' or '?'.  It mentions a name once, however often it holds
    it, and its own words decide whether the mention is positive or negative.
    """

    def scored(sentence: Column) -> Column:
        difference = side_count(sentence, lexicon.positive) - side_count(sentence, lexicon.negative)
        return F.struct(sentence.alias("text"), F.signum(difference).alias("sign"))

    def tally(sentences: Column) -> Column:
        def one(name: str) -> Column:
            return F.aggregate(
                F.filter(sentences, lambda s: names_in(s["text"], name)),
                F.struct(F.lit(name).alias("name"), *[F.lit(0).cast("long").alias(c) for c in ("n_mentions", "n_positive", "n_negative")]),
                lambda n, s: F.struct(
                    n["name"].alias("name"),
                    (n["n_mentions"] + 1).alias("n_mentions"),
                    (n["n_positive"] + (s["sign"] > 0).cast("long")).alias("n_positive"),
                    (n["n_negative"] + (s["sign"] < 0).cast("long")).alias("n_negative"),
                ),
            )

        return F.filter(F.array(*[one(name) for name in names]), lambda n: n["n_mentions"] > 0)

    def named(sentence: Column) -> Column:
        return F.exists(F.array(*[F.lit(name) for name in names]), lambda name: F.contains(sentence, name))

    sentences = F.filter(F.split(lowered_clean(text), "(?<=[.!?])"), named)
    return F.transform(F.array(F.transform(sentences, scored)), tally)[0]


def toy_mention_sentiment(posts: DataFrame, names: Sequence[str] = TOYS, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per toy: current posts that mention it, mentions, and how many are positive or negative.

    Every name has a row, also without mentions.  Case does not matter.  Each landed copy is
    reduced to its few mention counts where it was read, before the current version is picked.
    """
    names = list(dict.fromkeys(name.lower() for name in names))
    if not names or "" in names:
        raise ValueError("names must be given and not be empty")
    counted = posts.select("post_id", "ingested_at", mention_counts("text", names, lexicon).alias("found"))
    found = latest_versions(counted).select(F.inline("found"))
    sums = [F.sum(c).alias(c) for c in ("n_mentions", "n_positive", "n_negative")]
    totals = found.groupBy("name").agg(F.count("*").alias("n_posts"), *sums)
    every = posts.sparkSession.createDataFrame([(name,) for name in names], "toy string")
    joined = every.join(totals, F.col("toy") == F.col("name"), "left")
    return joined.select("toy", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_posts", "n_mentions", "n_positive", "n_negative")])
