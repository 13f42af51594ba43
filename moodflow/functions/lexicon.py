"""Word-list sentiment: substring counts of positive and negative terms.

A term's count in ``t`` is the number of non-overlapping occurrences scanning left
to right, computed natively as
``(octet_length(t) - octet_length(replace(t, w, ''))) / octet_length(w)``.
Each term is counted on its own, so terms may overlap one another and match inside
words ('delightful' hits 'light').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodflow.functions.text import NON_SPACE_WHITESPACE, TAG_PATTERN, TAG_REPLACEMENT, clean, col_of

LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")

# The default word lists, lower-case, in their original order.
DEFAULT_POSITIVE = (
    "soft", "cute", "adorable", "love", "great", "quality", "well-made",
    "luxurious", "amazing", "helpful", "perfect", "joyful", "durable",
)
DEFAULT_NEGATIVE = (
    "expensive", "overpriced", "fake", "imitation", "delay", "disappointed", "poor",
    "issue", "cancelled", "bad", "waste", "floppy", "light",
)


@dataclass(frozen=True)
class Lexicon:
    """Two lists of lower-case terms.  Repeats within a list are counted once; a
    term may appear in both lists and then counts on both sides."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    def __post_init__(self) -> None:
        pos = tuple(dict.fromkeys(self.positive))
        neg = tuple(dict.fromkeys(self.negative))
        for term in pos + neg:
            if not isinstance(term, str) or term == "":
                raise ValueError(f"lexicon terms must be non-empty strings, got {term!r}")
        object.__setattr__(self, "positive", pos)
        object.__setattr__(self, "negative", neg)

    def terms(self) -> list[tuple[str, str]]:
        """(term, polarity) pairs, positive first."""
        return [(t, "positive") for t in self.positive] + [(t, "negative") for t in self.negative]


DEFAULT_LEXICON = Lexicon(DEFAULT_POSITIVE, DEFAULT_NEGATIVE)


def lowered_clean(text: Column | str) -> Column:
    """The text that terms are matched against: cleaned once, then lower-cased."""
    return F.lower(clean(text))


def term_count(t: Column, term: str | Column) -> Column:
    """Non-overlapping occurrences of ``term`` in ``t`` (``t`` must not be NULL).

    Most texts hold few of the terms, so a ``contains`` scan (no allocation) skips
    the ``replace`` copy for the others; that cuts the counting cost by a third."""
    term = F.lit(term) if isinstance(term, str) else term
    removed = F.octet_length(t) - F.octet_length(F.replace(t, term, F.lit("")))
    count = F.floor(removed / F.octet_length(term)).cast("long")
    return F.when(F.contains(t, term), count).otherwise(F.lit(0).cast("long"))


def side_count(t: Column, terms: tuple[str, ...]) -> Column:
    """Occurrences of all ``terms``: a fold over one literal array, as deep for one term as for thousands."""
    listed = F.array(*[F.lit(term) for term in terms]).cast("array<string>")
    return F.aggregate(listed, F.lit(0).cast("long"), lambda total, term: total + term_count(t, term))


def label_of(pos: Column, neg: Column) -> Column:
    """POSITIVE if pos > neg, NEGATIVE if neg > pos, else NEUTRAL."""
    return F.element_at(
        F.array(*[F.lit(x) for x in LABELS]), F.signum(pos - neg).cast("int") + F.lit(2)
    )


def counts_expr(text: Column | str, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """``struct<pos: bigint, neg: bigint>`` of one text as a single expression, the
    cleaned text bound once through a one-element array (see :func:`label_expr`)."""

    def both(t: Column) -> Column:
        return F.struct(side_count(t, lexicon.positive).alias("pos"), side_count(t, lexicon.negative).alias("neg"))

    return F.transform(F.array(lowered_clean(col_of(text))), both)[0]


def hits_expr(text: Column | str, terms: list[str]) -> Column:
    """``array<bigint>``: occurrences of each of ``terms`` in the cleaned, lower-cased
    text, the cleaned text bound once."""

    def each(t: Column) -> Column:
        return F.array(*[term_count(t, w) for w in terms])

    return F.transform(F.array(lowered_clean(col_of(text))), each)[0]


def label_expr(text: Column | str, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Label of one text as a single expression.  The cleaned text and the count
    difference are each computed once, bound through a one-element array, so the
    expression can sit inside a lambda or a SQL function body.

    The binding matters under filters: when a query filters on a label computed in
    an earlier projection, Catalyst pushes the filter below that projection by
    substituting the label's expression.  A label written over a separately
    projected cleaned text would then repeat the cleaning once per term inside the
    filter (over a hundred regex passes per row); this form repeats it once."""

    def diff(t: Column) -> Column:
        return side_count(t, lexicon.positive) - side_count(t, lexicon.negative)

    d = F.transform(F.array(lowered_clean(col_of(text))), diff)[0]
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.signum(d).cast("int") + F.lit(2))


# ---------------------------------------------------------------------------
# The same rules as SQL text, for SQL functions registered in a session.


def _sql_str(value: str) -> str:
    """A SQL expression for ``value`` that needs no quoting rules."""
    return f"decode(X'{value.encode('utf-8').hex()}', 'UTF-8')"


def clean_sql(arg: str) -> str:
    """:func:`moodflow.functions.text.clean` as SQL text."""
    t = f"coalesce({arg}, '')"
    tags = f"CASE WHEN contains({t}, '<') THEN regexp_replace({t}, {_sql_str(TAG_PATTERN)}, {_sql_str(TAG_REPLACEMENT)}) ELSE {t} END"
    spaced = f"translate({tags}, {_sql_str(NON_SPACE_WHITESPACE)}, '{' ' * len(NON_SPACE_WHITESPACE)}')"
    return f"trim(regexp_replace({spaced}, '  +', ' '))"


def _side_sql(t: str, terms: tuple[str, ...]) -> str:
    parts = [
        f"CASE WHEN contains({t}, {_sql_str(w)}) THEN "
        f"floor((octet_length({t}) - octet_length(replace({t}, {_sql_str(w)}, ''))) / {len(w.encode('utf-8'))}) "
        f"ELSE 0 END"
        for w in terms
    ]
    return "(" + " + ".join(parts) + ")" if parts else "0"


def label_sql(arg: str, lexicon: Lexicon = DEFAULT_LEXICON) -> str:
    diff = f"{_side_sql('t', lexicon.positive)} - {_side_sql('t', lexicon.negative)}"
    d = f"transform(array(lower({clean_sql(arg)})), t -> {diff})[0]"
    labels = ", ".join(f"'{x}'" for x in LABELS)
    return f"element_at(array({labels}), cast(signum({d}) as int) + 2)"
