"""Chats with tool calls as canonical JSON messages in a valid order.

A call is linked with its result by the call's identifier.  Its arguments may use the result
of another call, written as ``"$result:<id>"``; such calls come after what they use, in steps
found by removing settled calls turn by turn.  Arguments are validated against the tools'
JSON schemas.  Everything is DataFrame functions, one row for each message, so
a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import fresh_location

REFERENCE = r'"\$result:([^"]+)"'
_SCHEMA = "struct<properties: map<string, struct<type: string>>, required: array<string>, additionalProperties: boolean>"
_KEY = ["conv_id", "call_id"]

#: What each JSON schema type accepts, as patterns of the value types that Spark reports.
TYPES = {
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\([0-9]+,0\)",
    "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
    "null": "VOID",
}


def canonical_json(value: Column) -> Column:
    """JSON text with sorted keys and no spaces; NULL if it cannot be parsed."""
    return F.to_json(F.try_parse_json(value))


def _fits(value: Column, kind: Column) -> Column:
    """Whether a variant value has the named JSON schema type; unknown and missing type names accept all."""
    found = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    wrong = [(kind == name) & ~found.rlike(f"^(?:{accepted})$") for name, accepted in TYPES.items()]
    return ~F.coalesce(F.array_max(F.array(*wrong)), F.lit(False))


def _problems(arguments: Column, schema: Column, known: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts."""
    values = F.from_json(arguments, "map<string, variant>")
    given, declared = F.coalesce(F.map_keys(values), F.array().cast("array<string>")), F.map_keys(schema["properties"])
    none = F.array().cast("array<string>")
    missing = F.transform(F.array_except(F.coalesce(schema["required"], none), given), lambda k: F.concat(F.lit("missing: "), k))
    extra = F.when(~schema["additionalProperties"], F.array_except(given, F.coalesce(declared, none)))
    extra = F.transform(F.coalesce(extra, none), lambda k: F.concat(F.lit("not allowed: "), k))
    typed = F.array_intersect(given, F.coalesce(declared, none))
    wrong = F.filter(typed, lambda k: ~_fits(values[k], schema["properties"][k]["type"]))
    wrong = F.transform(wrong, lambda k: F.concat(F.lit("wrong type: "), k))
    found = F.when(~known, F.array(F.lit("unknown tool"))).when(
        ~F.coalesce(F.startswith(canonical_json(arguments), F.lit("{")), F.lit(False)), F.array(F.lit("arguments are not an object"))
    )
    return found.otherwise(F.array_sort(F.concat(missing, extra, wrong)))


def _used(arguments: str) -> Column:
    """The identifiers of the calls whose results the arguments use."""
    return F.array_distinct(F.regexp_extract_all(arguments, F.lit(REFERENCE), F.lit(1)))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    where = fresh_location(frame.sparkSession, name)
    frame.write.parquet(where)
    return frame.sparkSession.read.schema(frame.schema).parquet(where)


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, place, step, cyclic)`` of each call: after everything it uses.

    ``place`` is the latest turn of the call and of what it uses, ``step`` orders calls of one
    place.  The number of joins follows the longest chain of calls that use each other.
    """
    uses = calls.select(*_KEY, F.explode(_used("arguments")).alias("used"))
    ids = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = _stored(uses.join(ids, ["conv_id", "used"], "left_semi"), "uses")
    users = uses.select(*_KEY).distinct()
    settled = _stored(calls.join(users, _KEY, "left_anti").select(*_KEY, F.col("turn").alias("place"), F.lit(1).alias("step"), F.lit(False).alias("cyclic")), "steps")
    parts, waiting = [settled], _stored(calls.join(users, _KEY, "left_semi").select(*_KEY, "turn"), "waiting")
    left = waiting.count()
    while left:
        done = parts[0]
        for part in parts[1:]:
            done = done.unionByName(part)
        own = done.select("conv_id", F.col("call_id").alias("used"), "place", "step")
        ready = uses.join(waiting, _KEY).join(own, ["conv_id", "used"], "left").groupBy(*_KEY, "turn").agg(
            F.max(F.struct("place", "step")).alias("last"), F.max(F.col("place").isNull()).alias("blocked")
        )
        place = F.greatest("turn", "last.place")
        step = F.when(F.col("last.place") < F.col("turn"), 1).otherwise(F.col("last.step") + 1)
        new = _stored(ready.where("not blocked").select(*_KEY, place.alias("place"), step.alias("step"), F.lit(False).alias("cyclic")), "steps")
        if new.isEmpty():  # what is left uses itself, or something that does
            parts.append(waiting.select(*_KEY, F.col("turn").alias("place"), F.lit(1).alias("step"), F.lit(True).alias("cyclic")))
            break
        parts.append(new)
        waiting = _stored(waiting.join(new, _KEY, "left_anti"), "waiting")
        left = waiting.count()
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    return done


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row of canonical JSON for each message, tool call and tool result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array of ``id``,
    ``name``, ``arguments`` as JSON text) and ``tool_call_id`` (of a result); ``tools`` has
    ``name`` and ``parameters``, a JSON schema.  Returns ``conv_id``, ``place``, ``step``,
    ``part`` (0 message, 1 call, 2 result), ``turn``, ``position``, ``call_id``, ``message`` and ``problems``; rows
    sorted by the first six are the chat.

    A call without an identifier, one that repeats an identifier, a call without a result, a
    result without a call, calls that use each other in a circle or use an unknown call, and
    arguments that break the schema all stay and say so in ``problems``.  A result of a repeated identifier belongs to
    the first call with it.  Messages with neither text nor calls have NULL content.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    none = F.array().cast("array<string>")
    spoken = rows.where(F.col("tool_call_id").isNull()).select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("step"), F.lit(0).alias("part"), "turn", F.lit(0).alias("position"), F.lit(None).cast("string").alias("call_id"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("message"), none.alias("problems"),
    )
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "call"))
    calls = calls.select("conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))
    # One row for each identifier: repeated ones cannot multiply in the joins below.
    spot = F.struct("turn", "position", "name", "arguments")
    first = _stored(calls.where("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(F.min(spot).alias("first")).select(*_KEY, "first.*"), "calls")
    steps = _steps(first)
    results = rows.where(F.col("tool_call_id").isNotNull()).select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    answered = results.select(*_KEY).distinct().withColumn("answered", F.lit(True))
    facts = _stored(steps.join(answered, _KEY, "left").withColumn("known", F.lit(True)), "facts")
    spots = first.select(*_KEY, F.col("turn").alias("first_turn"), F.col("position").alias("first_position"))
    facts = facts.join(spots, _KEY)
    # A call is known by its place and arguments here, as identifiers can be missing or repeated.
    calls = calls.withColumn("spot", F.xxhash64("conv_id", F.isnull("conv_id"), "turn", "position", "arguments"))
    uses = calls.select("spot", "conv_id", F.explode(_used("arguments")).alias("call_id"))
    broken = uses.join(first.select(*_KEY), _KEY, "left_anti").select("spot").distinct().withColumn("broken", F.lit(True))

    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters")).select("name", F.from_json("parameters", _SCHEMA).alias("schema"), F.lit(True).alias("tool"))
    repeated = (F.col("turn") != F.col("first_turn")) | (F.col("position") != F.col("first_position"))
    notes = F.array_compact(
        F.array(
            F.when(F.col("call_id").isNull(), "no identifier"),
            F.when(repeated, "repeated identifier"),
            F.when(F.col("cyclic"), "uses itself"),
            F.when(F.col("broken"), "unknown call"),
            F.when(F.col("answered").isNull(), "no result"),
        )
    )
    body = F.struct(F.coalesce(canonical_json(F.col("arguments")), F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"), "name")
    called = calls.join(facts, _KEY, "left").join(broken, "spot", "left").join(schemas, "name", "left").select(
        "conv_id", F.when(repeated | F.col("place").isNull(), F.col("turn")).otherwise(F.col("place")).alias("place"),
        F.when(repeated | F.col("step").isNull(), 1).otherwise(F.col("step")).alias("step"), F.lit(1).alias("part"), "turn", "position", "call_id",
        F.to_json(F.struct(F.lit("assistant").alias("role"), body.alias("tool_call")), {"ignoreNullFields": "false"}).alias("message"),
        F.concat(_problems(F.col("arguments"), F.col("schema"), F.coalesce("tool", F.lit(False))), notes).alias("problems"),
    )
    returned = results.join(facts, _KEY, "left").select(
        "conv_id", F.coalesce("place", "turn").alias("place"), F.coalesce("step", F.lit(1)).alias("step"), F.lit(2).alias("part"), "turn", F.coalesce("first_position", F.lit(0)).alias("position"), "call_id",
        F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")), {"ignoreNullFields": "false"}).alias("message"),
        F.when(F.col("known").isNull(), F.array(F.lit("no call"))).otherwise(none).alias("problems"),
    )
    return spoken.unionByName(called).unionByName(returned)
