"""Cleaning, counting, labelling and scoring of text columns.

All operators keep the caller's other columns and work unchanged on batch and
streaming DataFrames.  With the word-list scorer everything is a native
projection: no Python worker and no shuffle.  With a model scorer the cleaned
text goes once through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.lexicon import DEFAULT_LEXICON, Lexicon, counts_expr, hits_expr, label_expr
from moodflow.functions.text import clean
from moodflow.operators.classifier import SentimentClassifier
from moodflow.operators.model import ModelScorer, default_model_scorer, model_library_available

_TMP = "__moodflow_t"


@dataclass(frozen=True)
class LexiconScorer:
    """Scores with a word list; the confidence is always 0.0."""

    lexicon: Lexicon = DEFAULT_LEXICON


Scorer = LexiconScorer | ModelScorer | SentimentClassifier


def resolve_scorer(scorer: "Scorer | str | None" = "lexicon") -> Scorer:
    """'lexicon', 'model', 'auto' or a scorer object.

    'auto' is decided once, here on the driver, so one result never mixes scorers:
    the model when a model library is installed, otherwise the default word list.
    """
    if scorer is None or scorer == "lexicon":
        return LexiconScorer()
    if scorer == "model":
        return default_model_scorer()
    if scorer == "auto":
        return default_model_scorer() if model_library_available() else LexiconScorer()
    if isinstance(scorer, (LexiconScorer, ModelScorer, SentimentClassifier)):
        return scorer
    if isinstance(scorer, Lexicon):
        return LexiconScorer(scorer)
    raise ValueError(f"unknown scorer {scorer!r}")


def clean_text(df: DataFrame, text_col: str = "text", out: str = "clean") -> DataFrame:
    """Adds ``out``: the text with tags replaced, whitespace collapsed, ends trimmed."""
    return df.withColumn(out, clean(text_col))


def lexicon_counts(
    df: DataFrame,
    text_col: str = "text",
    lexicon: Lexicon = DEFAULT_LEXICON,
    pos: str = "pos",
    neg: str = "neg",
) -> DataFrame:
    """Adds ``pos`` and ``neg``: term occurrences in the cleaned, lower-cased text,
    the text cleaned once per row (also under a later filter on the counts)."""
    return (
        df.withColumn(_TMP, counts_expr(text_col, lexicon))
        .withColumn(pos, F.col(_TMP + ".pos"))
        .withColumn(neg, F.col(_TMP + ".neg"))
        .drop(_TMP)
    )


def term_counts(
    df: DataFrame, text_col: str = "text", lexicon: Lexicon = DEFAULT_LEXICON, prefix: str = "hits_"
) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Adds one count column per term; returns the frame and (column, term, polarity)."""
    terms = lexicon.terms()
    out = df.withColumn(_TMP, hits_expr(text_col, [t for t, _ in terms]))
    cols = []
    for i, (term, polarity) in enumerate(terms):
        name = f"{prefix}{i}"
        out = out.withColumn(name, F.col(_TMP)[i])
        cols.append((name, term, polarity))
    return out.drop(_TMP), cols


def label_sentiment(
    df: DataFrame, text_col: str = "text", scorer: "Scorer | str" = "lexicon", out: str = "sentiment"
) -> DataFrame:
    """Adds ``out``: POSITIVE, NEGATIVE or NEUTRAL.  Text that cleans to '' (and
    NULL text) is NEUTRAL."""
    return score_sentiment(df, text_col, scorer, label=out, score=None)


def score_sentiment(
    df: DataFrame,
    text_col: str = "text",
    scorer: "Scorer | str" = "lexicon",
    label: str = "sentiment",
    score: str | None = "sentiment_score",
) -> DataFrame:
    """Adds the label and its confidence, cleaning the text exactly once.

    The word list gives confidence 0.0.  A model scorer is called once per row (not
    once for the label and again for the score) and never for empty text.
    """
    s = resolve_scorer(scorer)
    if isinstance(s, LexiconScorer):
        out = df.withColumn(label, label_expr(text_col, s.lexicon))
        return out if score is None else out.withColumn(score, F.lit(0.0))
    if isinstance(s, SentimentClassifier):
        confidence = score or "__moodflow_confidence"
        out = s.score(df, text_col, label, confidence)
        return out if score is not None else out.drop(confidence)
    pred = "__moodflow_pred"
    out = df.withColumn(pred, s.prediction(clean(text_col)))
    out = out.withColumn(label, F.col(pred + ".label"))
    if score is not None:
        out = out.withColumn(score, F.col(pred + ".score"))
    return out.drop(pred)


def prediction_array(texts: Column, scorer: "Scorer | str" = "lexicon") -> Column:
    """``array<struct<label, score>>`` for an array of texts, same order and length;
    NULL or empty arrays give []."""
    s = resolve_scorer(scorer)
    arr = F.coalesce(texts, F.array().cast("array<string>"))
    if isinstance(s, LexiconScorer):
        return F.transform(
            arr,
            lambda t: F.struct(label_expr(t, s.lexicon).alias("label"), F.lit(0.0).alias("score")),
        )
    return s.array_prediction(F.transform(arr, clean))


def score_text_arrays(
    df: DataFrame, array_col: str = "texts", scorer: "Scorer | str" = "lexicon", out: str = "predictions"
) -> DataFrame:
    """Adds ``out``: one prediction per element of ``array_col``, in order.

    A trained classifier works on rows, so lists are taken apart and put together again by their own
    content; equal lists are scored once."""
    if not isinstance(scorer, SentimentClassifier):
        return df.withColumn(out, prediction_array(F.col(array_col), scorer))
    lists = df.select(F.col(array_col).alias("__texts")).where(F.size("__texts") > 0).distinct()
    texts = lists.select("__texts", F.posexplode("__texts").alias("at", "text"))
    scored = score_sentiment(texts, "text", scorer, "label", "score")
    entry = F.struct("at", F.struct("label", "score").alias("prediction"))
    found = scored.groupBy("__texts").agg(F.array_sort(F.collect_list(entry))["prediction"].alias(out))
    joined = df.join(found, F.col(array_col).eqNullSafe(F.col("__texts")), "left").drop("__texts")
    return joined.withColumn(out, F.coalesce(out, F.array().cast(found.schema[out].dataType)))
