"""Tool-call linking on small chats made up for the test."""

from __future__ import annotations

import json

from moodflow.llm.tool_chats import format_chats

_MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
_TOOL = '{"properties":{"q":{"type":"string"},"n":{"type":"integer"}},"required":["q"],"additionalProperties":false}'


def _chat(spark, rows, tools=(("find", _TOOL),)):
    found = format_chats(spark.createDataFrame(rows, _MESSAGES), spark.createDataFrame(list(tools), "name string, parameters string")).collect()
    return sorted(found, key=lambda r: tuple((x is None, x) for x in r[:6]))


def _call(conv, turn, *calls):
    return (conv, turn, "assistant", None, [(i, "find", a) for i, a in calls], None)


def test_calls_come_after_what_they_use(spark):
    rows = [
        (1, 0, "user", "é \"hi\"", None, None),
        _call(1, 1, ("a", '{"q": "$result:b"}'), ("b", '{"q": "$result:c", "n": 3}')),
        _call(1, 2, ("c", ' {"q":"x"} '), ("d", '{"q":"$result:gone"}')),
        *[(1, 3, "tool", f"out {i}", None, i) for i in "abcd"],
    ]
    found = [r for r in _chat(spark, rows) if r["part"]]
    order = [(r["part"], r["call_id"]) for r in found]
    for first, then in (("c", "b"), ("b", "a")):
        assert order.index((2, first)) < order.index((1, then))
    assert {(r["part"], r["call_id"]): r["problems"] for r in found if r["problems"]} == {(1, "d"): ["unknown call"]}
    assert json.loads(found[0]["message"])["tool_call"]["name"] == "find"


def test_schema_problems_and_canonical_arguments(spark):
    given = {
        "ok": ('{"q":"x", "n": 1}', []),
        "order": ('{ "q" : {"b":1,"a":[1, 2]} }', ["wrong type: q"]),
        "missing": ('{"n": 1.5}', ["missing: q", "wrong type: n"]),
        "extra": ('{"q":"", "z": null}', ["not allowed: z"]),
        "broken": ('{"q":', ["arguments are not an object"]),
        "list": ("[1]", ["arguments are not an object"]),
        "none": (None, ["arguments are not an object"]),
    }
    rows = [_call(1, i, (k, a)) for i, (k, (a, _)) in enumerate(given.items())] + [(1, 9, "tool", "", None, k) for k in given]
    found = {r["call_id"]: r for r in _chat(spark, rows) if r["part"] == 1}
    assert {k: r["problems"] for k, r in found.items()} == {k: p for k, (_, p) in given.items()}
    assert json.loads(found["order"]["message"])["tool_call"]["arguments"] == '{"q":{"a":[1,2],"b":1}}'


def test_calls_that_use_an_unknown_call_say_so(spark):
    rows = [
        _call(1, 0, ("a", '{"q":"x"}'), ("b", '{"q":"$result:a"}'), (None, '{"q":"$result:gone"}')),
        _call(1, 1, ("b", '{"q":"$result:gone"}'), ("c", '{"q":["$result:a","$result:gone","$result:lost"]}')),
        _call(2, 0, ("d", '{"q":"$result:a"}')), _call(None, 0, ("e", '{"q":"$result:a"}')),
    ]
    found = [r for r in _chat(spark, rows) if r["part"] == 1]
    marked = sorted((str(r["conv_id"]), r["turn"], str(r["call_id"])) for r in found if "unknown call" in r["problems"])
    assert len(found) == 7 and marked == [("1", 0, "None"), ("1", 1, "b"), ("1", 1, "c"), ("2", 0, "d"), ("None", 0, "e")]


def test_odd_links(spark):
    rows = [
        _call(1, 0, ("x", '{"q":"$result:y"}'), ("y", '{"q":"$result:x"}'), (None, '{"q":"1"}')),
        _call(1, 1, ("x", '{"q":"2"}')),
        (1, 2, "tool", "late", None, "x"), (1, 2, "tool", "late", None, "x"), (1, 3, "tool", None, None, "lost"),
        (None, None, None, None, None, None),
        _call(2, 0, ("y", '{"q":"other chat"}')),
    ]
    found = [(r["conv_id"], r["turn"], r["part"], r["call_id"], r["problems"]) for r in _chat(spark, rows) if r["part"]]
    assert sorted(found, key=str) == sorted(
        [
            (1, 0, 1, "x", ["uses itself"]), (1, 0, 1, "y", ["uses itself", "no result"]), (1, 0, 1, None, ["no identifier", "no result"]),
            (1, 1, 1, "x", ["repeated identifier", "uses itself"]), (1, 2, 2, "x", []), (1, 2, 2, "x", []), (1, 3, 2, "lost", ["no call"]),
            (2, 0, 1, "y", ["no result"]),
        ],
        key=str,
    )
    assert _chat(spark, rows[:0], ()) == []
