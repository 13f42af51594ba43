"""Personal data in text: known shapes, and identifiers found by the words before them.

Addresses, card and phone numbers have shapes that a pattern finds.  They are the seeds of
a bootstrap: the two words in front of a seed are a context, and contexts that mostly
introduce seeds also give away identifiers of other shapes (member or case numbers, say).
Contexts and identifiers form a graph that is scored in turns: identifiers raise the
contexts they stand in, and contexts raise the identifiers they introduce.

Everything is DataFrame functions.  The uses of contexts are counted in one scan behind a bit
filter.  While learned contexts are few, every task holds all of them and the documents are only
scanned; any larger number is applied by shuffled joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import fresh_location

KINDS = ("email", "ip", "card", "phone", "context")

# Possessive repeats and the look-behinds keep the search linear; they do not change what is found.
_SHAPES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "context": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]++",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Words end at white space, and after signs that an identifier may follow without any, as in "number:QX-99120".
_WORD_END = r"[ \t\n\x0B\f\r]+|(?<=[:=#(])(?=[^ \t\n\x0B\f\r])"
_WORD = r"([^\s:=#(]*[:=#(]|[^\s:=#(]+(?=\s))"
_LAST_TWO = rf"(?<![^\s:=#(]){_WORD}\s*{_WORD}\s*$"
_SPAN = "array<struct<kind: string, start: int, end: int, value: string, context: bigint>>"

#: Different identifiers a context must introduce, the share of its uses that must introduce
#: one, and scoring turns.
SUPPORT, CONFIDENCE, TURNS = 4, 0.5, 3
#: Up to so many contexts are sent to every task; more are joined by shuffles, with the same result.
HELD = 10_000
#: Longs of the bit filter that spares the corpus's other word pairs the count of uses.
FILTER_LONGS = 1 << 17


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number have a valid check digit."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10 == 0


def _sound(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(14, 19), _luhn(value)).otherwise(False),
        "phone": size.between(10, 15),
        "context": size >= 4,
    }[kind]


def _before(gap: Column) -> Column:
    """The context that a gap between matches ends in: a hash of its last two words, or NULL."""
    end = F.lower(F.right(gap, F.lit(80)))
    words = [F.regexp_extract(end, _LAST_TWO, k) for k in (1, 2)]
    return F.when(words[0] != "", F.xxhash64(*words))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of one kind with their places, in order.

    The places follow from the lengths of the matches and of the gaps between them.
    """
    shape, empty = _SHAPES[kind], F.array().cast(_SPAN)

    def placed(values: Column, gaps: Column) -> Column:
        def span(value: Column, i: Column, starts: Column) -> Column:
            end = starts[i] + F.length(value)
            return F.struct(F.lit(kind).alias("kind"), starts[i].alias("start"), end.alias("end"), value.alias("value"), _before(gaps[i]).alias("context"))

        steps = F.transform(values, lambda v, i: F.struct(F.length(gaps[i]).alias("gap"), F.length(v).alias("value")))
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        add = lambda done, s: F.struct(
            (done["at"] + s["gap"] + s["value"]).alias("at"), F.concat(done["starts"], F.array(done["at"] + s["gap"])).alias("starts")
        )
        return _bound(F.aggregate(steps, none, add, lambda done: done["starts"]), lambda starts: F.transform(values, lambda v, i: span(v, i, starts)))

    def spans(values: Column) -> Column:
        return F.when(F.size(values) > 0, _bound(F.split(text, shape, -1), lambda gaps: placed(values, gaps))).otherwise(empty)

    found = _bound(F.regexp_extract_all(text, F.lit(shape), F.lit(0)), spans)
    worth = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(worth, F.filter(found, lambda s: _sound(kind, s["value"]))).otherwise(empty)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that do not overlap any of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def _identifiers(text: Column) -> Column:
    """``seeds``, the known shapes of a text, and ``others``, what else in it looks like an identifier."""
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[_matches(text, kind) for kind in KINDS[:4]])
    return _bound(known, lambda seeds: F.struct(seeds.alias("seeds"), _apart(_matches(text, "context"), seeds).alias("others")))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    where = fresh_location(frame.sparkSession, name)
    frame.write.parquet(where)
    return frame.sparkSession.read.schema(frame.schema).parquet(where)


def _connected(pairs: DataFrame) -> DataFrame:
    """The contexts that scoring can reach from a seed through shared identifiers; no other can gain confidence."""
    seeds = pairs.where("seed").select("value")
    reached = seeds.distinct()
    for _ in range(TURNS):
        support = pairs.join(reached, "value", "left_semi").groupBy("context").agg(F.count("*").alias("values"))
        contexts = _stored(support.where(F.col("values") >= SUPPORT).select("context"), "contexts")
        reached = pairs.join(contexts, "context", "left_semi").select("value").union(seeds).distinct()
    return contexts


def _maybe_in(contexts: DataFrame) -> Column:
    """Whether the hash ``context`` may be one of ``contexts``: a bit filter of fixed size that never misses one."""
    place, bit = F.pmod("context", F.lit(FILTER_LONGS)).cast("int"), F.pmod(F.shiftright("context", 32), F.lit(64)).cast("int")
    one = F.expr("shiftleft(1L, bit)")
    bits = contexts.select(place.alias("place"), bit.alias("bit")).select("place", one.alias("bits"))
    bits = bits.union(contexts.sparkSession.range(FILTER_LONGS).select(F.col("id").cast("int"), F.lit(0).cast("long")))
    bits = bits.groupBy("place").agg(F.bit_or("bits").alias("bits"))
    held = bits.select(F.array_sort(F.collect_list(F.struct("place", "bits")))["bits"]).scalar()
    return F.getbit(F.get(held, place), bit) == 1


def learn_contexts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The contexts of ``docs`` that mostly introduce personal data, as ``(context, confidence)``.

    A context counts with the share of all its uses in the corpus that introduce a known or
    accepted identifier.
    """
    found = docs.select(_identifiers(F.col(text)).alias("found"))
    spans = found.select(F.explode(F.concat("found.seeds", "found.others")).alias("s")).where("s.context is not null")
    pairs = spans.groupBy(F.col("s.context").alias("context"), F.xxhash64("s.value").alias("value")).agg(
        F.count("*").alias("n"), F.max(F.col("s.kind") != "context").alias("seed")
    )
    pairs = _stored(pairs, "identifiers")
    usable = _connected(pairs)
    words = F.split(F.lower("text"), _WORD_END)
    twos = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.col("words")[i + 1]))
    uses = docs.select(F.col(text).alias("text")).select(words.alias("words")).select(F.explode(twos).alias("context"))
    uses = uses.where(_maybe_in(usable)).groupBy("context").agg(F.count("*").alias("uses"))
    uses = _stored(uses.join(usable, "context"), "uses")
    graph = _stored(pairs.join(uses, "context"), "graph")
    scored = graph.select("value", F.col("seed").cast("double").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(TURNS):
        weight = F.sum(F.col("n") * F.col("score")) / F.greatest(F.max("uses"), F.sum("n"))
        contexts = graph.join(scored, "value").groupBy("context").agg(weight.alias("confidence"), F.sum((F.col("score") > 0).cast("int")).alias("values"))
        contexts = _stored(contexts.where((F.col("values") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)).select("context", "confidence"), "scores")
        raised = graph.join(contexts, "context", "left").groupBy("value")
        scored = raised.agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
    return contexts


def _with_learned(docs: DataFrame, contexts: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``__learned``: an array that has those of the learned ``contexts`` that the text uses."""
    if contexts.count() <= HELD:
        return docs.withColumn("__learned", contexts.select(F.coalesce(F.collect_set("context"), F.array().cast("array<bigint>"))).scalar())
    # Texts that share a hash get the learned contexts of both, which changes nothing for either.
    key = F.xxhash64(text).alias("__text")
    used = docs.select(key, F.explode(_identifiers(F.col(text))["others"]["context"]).alias("context")).where("context is not null").distinct()
    learned = used.join(contexts.select("context").distinct(), "context").groupBy("__text").agg(F.collect_set("context").alias("__learned"))
    return docs.select("*", key).join(learned, "__text", "left").drop("__text")


def with_personal_data(docs: DataFrame, contexts: DataFrame, text: str = "text", name: str = "personal") -> DataFrame:
    """``docs`` with a column ``name``: the personal data in each text, by start, then kind.

    Each entry has ``kind``, ``start`` and ``end`` (code points).  Kinds are those of known
    shapes, and ``context`` for identifiers that only one of the learned ``contexts``
    gives away.  NULL and empty texts have none; all rows and columns stay.
    """
    rank = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"]).cast("int")
    keyed = lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    named = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def accepted(found: Column) -> Column:
        others = F.filter(found["others"], lambda s: F.array_contains("__learned", s["context"]))
        return F.transform(F.array_sort(F.transform(F.concat(found["seeds"], others), keyed)), named)

    return _with_learned(docs, contexts, text).withColumn(name, _bound(_identifiers(F.col(text)), accepted)).drop("__learned")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each stretch of overlapping spans replaced by the kind of the first, such as ``[EMAIL]``."""

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, F.concat(done["text"], piece)).otherwise(done["text"]).alias("text"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
