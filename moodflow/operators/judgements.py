"""What human readers say about posts, and what it says about the word lists.

Readers disagree, so a post's human label is the majority of its judgements.  Posts are
labelled or split into words where they were read; only small columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, LABELS, Lexicon, label_of, lowered_clean, side_count
from moodflow.functions.text import strip_ws
from moodflow.operators.feeds import latest_versions


def human_labels(judgements: DataFrame) -> DataFrame:
    """``(post_id, human_label)`` of the posts on which the readers agree most on one label.

    Each judgement counts once, however often it was stored.  Its label is read without case
    and outer white space; anything but positive, negative and neutral does not count.  A post
    whose leading labels tie has no row.  The result is POSITIVE, NEGATIVE or NEUTRAL.
    """
    label = F.upper(strip_ws("label"))
    votes = judgements.select("judgement_id", "post_id", label.alias("label")).where(F.col("label").isin(*LABELS))
    counts = votes.dropDuplicates(["judgement_id"]).groupBy("post_id").agg(*[F.count_if(F.col("label") == x).alias(x) for x in LABELS])
    most = F.greatest(*LABELS)
    leading = F.filter(F.array(*[F.when(F.col(x) == most, F.lit(x)) for x in LABELS]), lambda x: x.isNotNull())
    return counts.where(F.size(leading) == 1).select("post_id", leading[0].alias("human_label"))


def labels_by_list(text: Column | str, lists: Sequence[Lexicon]) -> Column:
    """``array<string>``: the label that each word list gives a text, which is cleaned once."""

    def each(t: Column) -> Column:
        return F.array(*[label_of(side_count(t, x.positive), side_count(t, x.negative)) for x in lists])

    return F.transform(F.array(lowered_clean(text)), each)[0]


def evaluate_word_lists(posts: DataFrame, judgements: DataFrame, lists: dict[str | None, Lexicon]) -> DataFrame:
    """How well each word list agrees with the readers, over the current posts with a human label.

    One row per list and label: ``n_human`` posts have that human label, the list gives it to
    ``n_predicted``, and both hold for ``n_correct``.  ``accuracy`` is the list's share of correct
    labels, the same on its three rows.  Ratios over nothing are NULL.  All lists are matched
    in one scan of the posts.
    """
    spark = posts.sparkSession
    labelled = posts.select("post_id", "ingested_at", labels_by_list("text", list(lists.values())).alias("labels"))
    judged = latest_versions(labelled).join(human_labels(judgements), "post_id")
    pairs = judged.select("human_label", F.posexplode("labels").alias("list", "predicted"))
    confusion = pairs.groupBy("list", "human_label", "predicted").agg(F.count("*").alias("n"))  # at most nine rows a list
    rows = [(i, name, label) for i, name in enumerate(lists) for label in LABELS]
    every = spark.createDataFrame(rows, "list int, lexicon string, label string")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    human, predicted = F.col("human_label") == F.col("label"), F.col("predicted") == F.col("label")
    summed = every.join(confusion, "list", "left").groupBy("lexicon", "label", "list").agg(
        total(human).alias("n_human"),
        total(predicted).alias("n_predicted"),
        total(human & predicted).alias("n_correct"),
        F.try_divide(total(F.col("human_label") == F.col("predicted")), total(F.lit(True))).alias("accuracy"),
    )
    return summed.select(
        "lexicon",
        "label",
        "n_human",
        "n_predicted",
        "n_correct",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_human").alias("recall"),
        "accuracy",
    )


def suggest_lexicon_terms(
    posts: DataFrame, judgements: DataFrame, min_posts: int = 20, min_share: float = 0.7, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Words that readers' judgements tie to one polarity and that the word list does not count yet.

    Words are runs of Unicode letters in the cleaned, lower-cased text of the current posts
    judged positive or negative; a word counts once a post.  A word is returned if at least
    ``min_posts`` such posts hold it and ``min_share`` of them have the same label.

    Posts are joined with their human label on the key that also picks the current version, so
    the texts move once; word counts are summed in each task before they move.
    """
    decided = human_labels(judgements).where(F.col("human_label") != "NEUTRAL")
    current = latest_versions(posts.select("post_id", "ingested_at", "text").join(decided, "post_id"))
    known = [term for term, _ in lexicon.terms()]
    words = F.array_distinct(F.regexp_extract_all(lowered_clean("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    found = current.select(F.explode(words).alias("word"), (F.col("human_label") == "POSITIVE").alias("is_positive"))
    counts = found.groupBy("word").agg(
        F.count_if("is_positive").alias("n_positive"), F.count_if(~F.col("is_positive")).alias("n_negative")
    )
    n, more = F.col("n_positive") + F.col("n_negative"), F.greatest("n_positive", "n_negative")
    counted_already = F.exists(F.array(*[F.lit(t) for t in known]).cast("array<string>"), lambda t: F.contains("word", t))
    polarity = F.when(F.col("n_positive") > F.col("n_negative"), "positive").otherwise("negative")
    chosen = counts.where((n >= min_posts) & (more / n >= min_share) & ~counted_already)
    return chosen.select("word", polarity.alias("polarity"), "n_positive", "n_negative", (more / n).alias("share"))
