"""Exported review lines: parsing JSON lines into sample records, and setting aside
lines that are not one JSON object.

Parsing is native: each line becomes a ``VARIANT`` with ``try_parse_json``, which
keeps the JSON type of every field, so an integer id, a string timestamp or a
missing text can be told apart without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import NON_SPACE_WHITESPACE, utc_timestamp_from_iso

_BOM = "﻿"


def stripped_line(line: Column | str = "line") -> Column:
    """The line without one leading U+FEFF and without trailing white space (CR
    included)."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, "^" + _BOM, "")
    return F.rtrim(no_bom, F.lit(" " + NON_SPACE_WHITESPACE))


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_json_object(s: Column, v: Column) -> Column:
    """True when ``s`` is exactly one complete JSON object.

    ``try_parse_json`` stops after the first value, so trailing text would go
    unnoticed; wrapped in brackets, alone and with one more value, an object gives
    arrays of one and two values, and trailing text at least one other length.
    """
    wrapped = F.json_array_length(F.concat(F.lit("["), s, F.lit("]")))
    longer = F.json_array_length(F.concat(F.lit("["), s, F.lit(",0]")))
    return F.coalesce(
        F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
        & (wrapped == 1)
        & (longer == 2)
        & F.endswith(s, F.lit("}")),
        F.lit(False),
    )


def _id_text(v: Column, s: Column) -> Column:
    """The id as text: a JSON string as is, a JSON integer in decimal, else NULL."""
    kind = _json_type(v, "$.id")
    raw = F.get_json_object(s, "$.id")  # keeps all digits of an integer of any size
    return F.when(kind == "STRING", F.try_variant_get(v, "$.id", "string")).when(F.regexp_like(raw, F.lit(r"^-?(0|[1-9][0-9]*)\z")), raw)


def _string_field(v: Column, path: str) -> Column:
    return F.when(_json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Readable lines as ``line_id, file_name, line_no, id, ts, text``.

    ``ts`` is the ``timestamp`` field read as an ISO-8601 date-time (0 to 6
    fractional digits, 'Z', an offset, or no zone meaning UTC); anything else is
    NULL.  ``text`` is the decoded JSON string, NULL when missing, null or not a
    string.  Other fields are ignored.
    """
    return parsed_of_split(split_review_lines(lines))


def quarantine_review_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with reason 'empty' (nothing left after
    stripping) or 'malformed'; the original line passes through unstripped."""
    return quarantined_of_split(split_review_lines(lines))


def split_review_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``__ok`` (readable), ``__s`` (stripped) and ``__v`` (parsed).
    :func:`parsed_of_split` and :func:`quarantined_of_split` are projections of
    this one frame, so a caller that persists it parses each line once for both."""
    return _with_parse(lines)


def parsed_of_split(split: DataFrame) -> DataFrame:
    """The readable rows of a :func:`split_review_lines` frame as sample records."""
    return split.where(F.col("__ok")).select(
        "line_id",
        "file_name",
        "line_no",
        _id_text(F.col("__v"), F.col("__s")).alias("id"),
        utc_timestamp_from_iso(_string_field(F.col("__v"), "$.timestamp")).alias("ts"),
        _string_field(F.col("__v"), "$.text").alias("text"),
    )


def quarantined_of_split(split: DataFrame) -> DataFrame:
    """The unreadable rows of a :func:`split_review_lines` frame, with the reason."""
    return split.where(~F.col("__ok")).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.when(F.col("__s") == "", F.lit("empty")).otherwise(F.lit("malformed")).alias("reason"),
    )


def _with_parse(lines: DataFrame) -> DataFrame:
    s = F.col("__s")
    staged = lines.withColumn("__s", stripped_line("line")).withColumn("__v", F.try_parse_json(s))
    return staged.withColumn("__ok", is_json_object(s, F.col("__v")))
