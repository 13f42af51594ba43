"""Message payloads: decoding, validation and the quarantine of bad bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import decode_lenient, decode_strict, is_well_formed_utf8


def decode_payloads(log: DataFrame, errors: str = "ignore", value_col: str = "value", out: str = "text") -> DataFrame:
    """Adds ``out``, the body as text.

    ``errors='ignore'`` deletes every byte that is not part of a well-formed UTF-8
    sequence; ``errors='strict'`` fails the job on the first malformed body.  NULL
    stays NULL and an empty body gives ''.  Text columns pass through unchanged.
    """
    if errors not in ("ignore", "strict"):
        raise ValueError("errors must be 'ignore' or 'strict'")
    dtype = dict(log.dtypes)[value_col]
    if dtype == "string":
        return log.withColumn(out, F.col(value_col))
    if errors == "ignore":
        return log.withColumn(out, decode_lenient(value_col))
    # The filter is always true for valid bodies; it makes the check run even when
    # a later step never reads the text (a count, a projection of other columns).
    decoded = log.withColumn(out, decode_strict(value_col))
    return decoded.where(F.col(out).isNotNull() | F.col(value_col).isNull())


def payload_status(value: Column | str = "value") -> Column:
    """'null_value', 'empty', 'invalid_utf8' or 'ok' for a message body."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~is_well_formed_utf8(v), F.lit("invalid_utf8"))
        .otherwise(F.lit("ok"))
    )


def validate_messages(log: DataFrame) -> DataFrame:
    """Every log row with its body size and status; copies kept."""
    return log.select(
        "seq",
        "subject",
        "published_at",
        F.octet_length("value").cast("long").alias("bytes"),
        payload_status("value").alias("status"),
    )


def quarantine_invalid_payloads(log: DataFrame) -> DataFrame:
    """Rows whose body is NULL ('null') or not well-formed UTF-8 ('invalid_utf8');
    empty bodies are valid and not listed."""
    v = F.col("value")
    reason = F.when(v.isNull(), F.lit("null")).when(~is_well_formed_utf8(v), F.lit("invalid_utf8"))
    return (
        log.select(
            "seq",
            "subject",
            "published_at",
            reason.alias("reason"),
            F.octet_length(v).cast("long").alias("bytes"),
        )
        .where(F.col("reason").isNotNull())
    )
