"""Scoring lexicons kept as a hand-edited term table.

The table is a small configuration input (tens to a few thousand rows), not data
that grows with the posts, so one lexicon is brought to the driver -- behind a hard
size check -- and compiled into literal expressions.  Matching every post against a
joined term table would pair each post with every term instead.

A lexicon with more terms than fit in one expression is still counted exactly:
its terms are shipped to the executors as a broadcast variable (the total size
is checked first) and each cleaned text is scanned once by an Aho-Corasick
automaton inside an Arrow-batched pandas UDF; cleaning stays native.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.lexicon import Lexicon, lowered_clean
from moodflow.functions.text import strip_ws

# Polarity spellings accepted in the term table, after trimming and lower-casing.
POLARITY_NAMES = {"positive": "positive", "pos": "positive", "negative": "negative", "neg": "negative"}

MAX_LEXICON_TERMS = 10_000

# Upper bound on the UTF-8 bytes of all terms of a lexicon shipped as a broadcast.
MAX_BROADCAST_TERM_BYTES = 256 * 1024 * 1024


def normalised_terms(terms: DataFrame) -> DataFrame:
    """``(lexicon, polarity, term)`` rows with polarity mapped to positive/negative
    and terms trimmed and lower-cased; unknown polarities and empty terms dropped."""
    pol = F.lower(strip_ws("polarity"))
    mapping = F.create_map(*[F.lit(x) for kv in POLARITY_NAMES.items() for x in kv])
    return (
        terms.select(
            "lexicon",
            mapping[pol].alias("polarity"),
            F.lower(strip_ws("term")).alias("term"),
        )
        .where(F.col("polarity").isNotNull() & F.col("term").isNotNull() & (F.col("term") != ""))
    )


def dropped_lexicon_entries(terms: DataFrame) -> DataFrame:
    """Term table rows that give no word: ``reason`` is 'unknown_polarity' or
    'empty_term' (NULL, '' or only white space), polarity checked first."""
    pol = F.lower(strip_ws("polarity"))
    mapping = F.create_map(*[F.lit(x) for kv in POLARITY_NAMES.items() for x in kv])
    term = F.lower(strip_ws("term"))
    reason = F.when(mapping[pol].isNull(), F.lit("unknown_polarity")).when(
        term.isNull() | (term == ""), F.lit("empty_term")
    )
    return terms.select("term_id", "lexicon", "polarity", "term", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def lexicon_word_lists(terms: DataFrame) -> DataFrame:
    """One row per distinct (lexicon, polarity, term) with the number of table rows
    behind it, exact copies included."""
    return (
        normalised_terms(terms)
        .groupBy("lexicon", "polarity", "term")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )


def load_lexicon(terms: DataFrame, name: str, max_terms: int = MAX_LEXICON_TERMS) -> Lexicon:
    """The word lists of lexicon ``name`` as a :class:`Lexicon`.

    Raises when the lexicon has more than ``max_terms`` distinct terms: each term
    becomes part of every scoring expression, so an unbounded list is refused.
    """
    rows = _lexicon_words(terms, name).limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"lexicon {name!r} has more than {max_terms} terms; use table_lexicon_counts")
    return _as_lexicon(rows)


def load_lexicons(terms: DataFrame) -> dict[str, Lexicon]:
    """All word lists of a hand-edited term table, by name."""
    found: dict[str, dict[str, list[str]]] = {}
    for row in lexicon_word_lists(terms).orderBy("lexicon", "polarity", "term").collect():
        found.setdefault(row.lexicon, {"positive": [], "negative": []})[row.polarity].append(row.term)
    return {name: Lexicon(tuple(sides["positive"]), tuple(sides["negative"])) for name, sides in found.items()}


def _lexicon_words(terms: DataFrame, name: str) -> DataFrame:
    return (
        normalised_terms(terms)
        .where(F.col("lexicon") == F.lit(name))
        .select("polarity", "term")
        .distinct()
    )


def count_occurrences(text: str, automaton, n_terms: int) -> tuple[int, int]:
    """Positive and negative counts of one text: per term, non-overlapping
    occurrences scanning left to right (``str.count``), summed by polarity.

    The automaton yields every occurrence of every term ordered by its end; for
    one term (fixed length) that is also the order of starts, so an occurrence
    counts when it starts after the last counted one of the same term ended.
    """
    last_end = [-1] * n_terms
    pos = neg = 0
    for end, (idx, width, on_pos, on_neg) in automaton.iter(text):
        if end - width + 1 > last_end[idx]:
            last_end[idx] = end
            pos += on_pos
            neg += on_neg
    return pos, neg


_AUTOMATA: dict = {}


def _automaton(words):
    """An automaton over ``words`` (``(term, on_pos, on_neg)`` triples), built once
    per Python worker for each broadcast and reused by every batch."""
    import ahocorasick

    cached = _AUTOMATA.get("words")
    if cached is None or cached[0] is not words:
        auto = ahocorasick.Automaton()
        for idx, (term, on_pos, on_neg) in enumerate(words):
            auto.add_word(term, (idx, len(term), on_pos, on_neg))
        auto.make_automaton()
        # The words are kept with their automaton, so the identity test above
        # cannot match a different list that reused a freed object's address.
        cached = _AUTOMATA["words"] = (words, auto, len(words))
    return cached[1], cached[2]


def broadcast_lexicon_counts(df: DataFrame, text_col: str, lexicon: Lexicon, pos: str = "pos", neg: str = "neg") -> DataFrame:
    """Adds ``pos`` and ``neg`` as :func:`moodflow.operators.scoring.lexicon_counts`
    does, for a lexicon of any size: the terms go to the executors as one
    broadcast and each cleaned, lower-cased text is scanned once."""
    from pyspark.sql.functions import pandas_udf

    both = set(lexicon.positive) & set(lexicon.negative)
    words = [(t, 1, 1 if t in both else 0) for t in lexicon.positive]
    words += [(t, 0, 1) for t in lexicon.negative if t not in both]
    shipped = df.sparkSession.sparkContext.broadcast(words)

    @pandas_udf("struct<pos: bigint, neg: bigint>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        auto, n_terms = _automaton(shipped.value)
        pairs = [count_occurrences(t, auto, n_terms) for t in texts]
        return pd.DataFrame(pairs, columns=["pos", "neg"], dtype="int64")

    tmp = "__moodflow_counts"
    return (
        df.withColumn(tmp, counts(lowered_clean(text_col)))
        .withColumn(pos, F.col(tmp + ".pos"))
        .withColumn(neg, F.col(tmp + ".neg"))
        .drop(tmp)
    )


def table_lexicon_counts(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    name: str,
    max_inline: int = MAX_LEXICON_TERMS,
    max_bytes: int = MAX_BROADCAST_TERM_BYTES,
) -> DataFrame:
    """Adds ``pos`` and ``neg`` counts of lexicon ``name`` of the term table.

    Up to ``max_inline`` distinct terms the lexicon is compiled into native
    expressions; a larger one is counted by :func:`broadcast_lexicon_counts`, after
    checking that its terms total at most ``max_bytes`` bytes.  Both give the same
    counts."""
    from moodflow.operators.scoring import lexicon_counts

    words = _lexicon_words(terms, name)
    rows = words.limit(max_inline + 1).collect()
    if len(rows) <= max_inline:
        return lexicon_counts(df, text_col, _as_lexicon(rows))
    size = words.agg(F.coalesce(F.sum(F.octet_length("term")), F.lit(0)).alias("b")).first().b
    if size > max_bytes:
        raise ValueError(f"lexicon {name!r} holds {size} bytes of terms, more than {max_bytes} to broadcast")
    return broadcast_lexicon_counts(df, text_col, _as_lexicon(words.collect()))


def _as_lexicon(rows) -> Lexicon:
    pos = sorted(r.term for r in rows if r.polarity == "positive")
    neg = sorted(r.term for r in rows if r.polarity == "negative")
    return Lexicon(tuple(pos), tuple(neg))
