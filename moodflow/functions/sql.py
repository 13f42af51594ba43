"""SQL functions for cleaning, labelling and scoring text.

With the word-list scorer the functions are SQL functions whose bodies are native
expressions: a query that calls them plans exactly like one that spells the
expressions out, stays in generated code, and works the same on streaming views.
With a model scorer the label and score functions are Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from moodflow.functions.lexicon import _sql_str, clean_sql, label_sql
from moodflow.operators.model import prediction_udf
from moodflow.operators.scoring import LexiconScorer, Scorer, resolve_scorer

DEFAULT_NAMES = {
    "text": "payload_text",
    "clean": "clean_text",
    "label": "sentiment_label",
    "score": "sentiment_confidence",
    "prediction": "sentiment_prediction",
}

_FFFD = "�"


def payload_text_sql(arg: str) -> str:
    """Lenient UTF-8 decoding of a binary body as SQL (see ``decode_lenient``)."""
    s = f"cast({arg} AS STRING)"
    s = f"replace({s}, '~', '~0')"
    s = f"replace({s}, {_sql_str(_FFFD)}, '~1')"
    s = f"make_valid_utf8({s})"
    s = f"replace({s}, {_sql_str(_FFFD)}, '')"
    s = f"replace({s}, '~1', {_sql_str(_FFFD)})"
    return f"replace({s}, '~0', '~')"


def register_sql_functions(
    spark: SparkSession, scorer: "Scorer | str" = "lexicon", names: dict[str, str] | None = None
) -> dict[str, str]:
    """Registers temporary functions for payload decoding, cleaning, label and score.
    Returns the names used.  NULL arguments give NULL, '', NEUTRAL and 0.0.

    The prediction function gives label and score as one struct; a query that needs
    both from a model calls it once and takes the fields."""
    n = {**DEFAULT_NAMES, **(names or {})}
    s = resolve_scorer(scorer)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {n['text']}(v BINARY) RETURNS STRING RETURN {payload_text_sql('v')}"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {n['clean']}(t STRING) RETURNS STRING RETURN {clean_sql('t')}")
    if isinstance(s, LexiconScorer):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {n['label']}(t STRING) RETURNS STRING "
            f"RETURN {label_sql('t', s.lexicon)}"
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {n['score']}(t STRING) RETURNS DOUBLE RETURN 0.0D")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {n['prediction']}(t STRING) RETURNS STRUCT<label: STRING, score: DOUBLE> "
            f"RETURN named_struct('label', {label_sql('t', s.lexicon)}, 'score', 0.0D)"
        )
        return n
    # Each registration has a prediction UDF of its own, so that two scorers stay apart.
    pred = f"moodflow_predict_{uuid.uuid4().hex}"
    spark.udf.register(pred, prediction_udf(s.loader, s.batch_size))
    for name, kind, field in (("prediction", "STRUCT<label: STRING, score: DOUBLE>", ""), ("label", "STRING", ".label"), ("score", "DOUBLE", ".score")):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {n[name]}(t STRING) RETURNS {kind} RETURN {pred}({clean_sql('t')}){field}")
    return n
