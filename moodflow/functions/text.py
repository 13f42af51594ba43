"""Native column expressions for message payloads and post text.

Every function here returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: 29 code points.  Java's \s and
# DuckDB's \s both cover fewer, so the class is spelled out.
WHITESPACE_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A tag is a span from '<' to the nearest '>' with no line feed inside.  The second
# alternative consumes an unclosed '<' run in one step and writes it back followed by
# a space; that space lands before a line feed or the end of the text, where the
# whitespace step removes it.  Without it, a body of thousands of unclosed '<' makes
# the regex engine rescan the rest of the text from every '<' (quadratic time).
TAG_PATTERN = r"<[^>\n]*>|(<[^>\n]*)"
TAG_REPLACEMENT = "$1 "

# The 28 white-space code points other than the ASCII space, for ``translate``.
NON_SPACE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_FFFD = "�"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(text: Column | str) -> Column:
    """NULL to '', each tag to one space, whitespace runs to one space, ends trimmed.

    One pass only: the result is not idempotent ('<love\\n>' gives '<love >').

    Written for speed on large tables: the tag regex runs only on text holding a
    '<'; white space is first mapped to ASCII spaces with ``translate`` (a
    character table, no regex), so the collapse only rewrites runs of two or more
    spaces.  This is the same as replacing each run of the 29-code-point class
    with one space, at about half the cost.
    """
    t = F.coalesce(col_of(text), F.lit(""))
    t = F.when(F.contains(t, F.lit("<")), F.regexp_replace(t, TAG_PATTERN, TAG_REPLACEMENT)).otherwise(t)
    t = F.translate(t, NON_SPACE_WHITESPACE, " " * len(NON_SPACE_WHITESPACE))
    t = F.regexp_replace(t, "  +", " ")
    # After the collapse the ends hold at most one ASCII space each.
    return F.trim(t)


def decode_lenient(value: Column | str) -> Column:
    """UTF-8 bytes to text, deleting every byte that is not part of a well-formed
    sequence (as ``bytes.decode('utf-8', 'ignore')`` does).

    ``make_valid_utf8`` replaces invalid bytes with U+FFFD; genuine U+FFFD characters
    are protected first by an escape on '~' so only the substitutes are deleted.
    NULL stays NULL, empty stays empty.
    """
    s = col_of(value).cast("string")
    s = F.replace(s, F.lit("~"), F.lit("~0"))
    s = F.replace(s, F.lit(_FFFD), F.lit("~1"))
    s = F.make_valid_utf8(s)
    s = F.replace(s, F.lit(_FFFD), F.lit(""))
    s = F.replace(s, F.lit("~1"), F.lit(_FFFD))
    return F.replace(s, F.lit("~0"), F.lit("~"))


def decode_strict(value: Column | str) -> Column:
    """UTF-8 bytes to text; raises on the first malformed body.  NULL stays NULL."""
    return F.validate_utf8(col_of(value).cast("string"))


def is_well_formed_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no surrogates, no overlong forms)."""
    return F.is_valid_utf8(col_of(value).cast("string"))


def encode_body(text: Column | str) -> Column:
    """Text to UTF-8 bytes exactly as stored; NULL gives an empty body, so posts
    without text are still published."""
    return F.coalesce(F.encode(col_of(text), "UTF-8"), F.lit(b"").cast("binary"))


def strip_ws(text: Column | str) -> Column:
    """Trim whitespace (the 29-code-point class) from both ends."""
    return F.regexp_replace(
        col_of(text), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", ""
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / hour) * hour)


# An ISO-8601 date-time: date, 'T', time, optional 1-6 fractional digits, and an
# optional zone ('Z' or +hh:mm / -hh:mm).  Groups: 1 date-time, 2 fraction, 3 zone.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"


def utc_timestamp_from_iso(text: Column | str) -> Column:
    """Instant of an ISO-8601 date-time string; no zone means UTC.  Anything that
    is not such a string (including impossible dates) gives NULL.  The session time
    zone plays no part: the string handed to the parser always carries a zone."""
    t = col_of(text)
    ok = F.regexp_like(t, F.lit(ISO_DATETIME))
    frac = F.rpad(F.regexp_extract(t, ISO_DATETIME, 2), 6, "0")
    zone = F.regexp_extract(t, ISO_DATETIME, 3)
    norm = F.concat(
        F.regexp_extract(t, ISO_DATETIME, 1),
        F.lit("."),
        frac,
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(ok, F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
