"""Linked tool calls. The calls and results are made up for the test."""

import json

from eventide.llm.tool_calls import _parse, arrange, canonical, conversation_counts, link_tool_calls, problems

SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": ["number", "string"]}, "n": {"type": "integer", "minimum": 1}},
                   "required": ["a"], "additionalProperties": False}}


def test_problems():
    check = lambda value: problems(value, SCHEMAS["add"])
    assert check({"a": 1.5, "n": 2}) == []
    assert check({"n": 0, "z": 1}) == ["/a: missing", "/z: unknown", "/n: out of bounds"]
    assert check({"a": True}) == ["/a: not of type number or string"]
    assert check([]) == ["/: not of type object"]
    assert problems(["x", 3], {"items": {"enum": ["x"]}}) == ["/1: not an allowed value"]


def test_canonical():
    assert canonical({"b": [1, {"é": None}], "a": "x"}) == '{"a":"x","b":[1,{"é":null}]}'


def test_arguments_that_are_cut_off_or_odd():
    half = _parse(r'{"query":"cut \ud83d"}')
    assert canonical(half[0]) == r'{"query":"cut \ud83d"}' and json.loads(canonical(half[0])) == half[0] and half[1] == []
    assert _parse("[NaN]") == ("[NaN]", ["/: not JSON"])
    for deep in ("[" * 50_000, '{"a":' * 5000 + "1" + "}" * 5000):
        assert _parse(deep) == (deep, ["/: nested more than 100 times"])
    brackets = json.dumps({"a": "[" * 500 + '"{'})
    assert _parse(brackets) == (json.loads(brackets), [])


def test_calls_that_wait():
    assert arrange([((0,), (1,)), ((1,), (3,)), ((4,), (2,)), ((5,), (6,))]) == ([((1,), (3,), 1), ((0,), (3,), 2), ((5,), (6,), 1)], False)
    assert arrange([((0,), (0,))]) == ([], True)


def chats(messages):
    """The messages of each conversation in order, as one JSON text."""
    found = {}
    for r in sorted(messages.collect(), key=lambda r: r.place):
        found.setdefault(r.conv_id, []).append(r.message)
    return {k: f"[{','.join(v)}]" for k, v in found.items()}


def test_a_large_conversation_is_never_one_row(spark):
    calls = spark.range(3000).selectExpr("1L AS conv_id", "concat('c', id) AS call_id", "id AS position", "'add' AS tool", "'{\"a\": 1}' AS arguments")
    messages = link_tool_calls(calls, calls.selectExpr("conv_id", "call_id", "repeat('x', 1000) AS content"), SCHEMAS)
    assert messages.count() == 6000
    assert max(len(r.message) for r in messages.select("message").collect()) < 1100


def test_plain_turns_and_what_is_said_beside_a_call(spark):
    calls = spark.createDataFrame([(1, "c", 2, "add", '{"a": 1}', "Let me add.")], "conv_id long, call_id string, position int, tool string, arguments string, text string")
    results = spark.createDataFrame([(1, "c", "one")], "conv_id long, call_id string, content string")
    turns = spark.createDataFrame([(1, 4, "user", "Thanks"), (1, 1, "user", "Add one"), (1, 0, "system", "Be brief"), (2, 0, "user", None), (None, None, None, "é")],
                                  "conv_id long, position int, role string, text string")
    messages = link_tool_calls(calls, results, SCHEMAS, turns)
    assert chats(messages) == {
        1: '[{"content":"Be brief","role":"system"},{"content":"Add one","role":"user"},'
           '{"content":"Let me add.","role":"assistant","tool_calls":[{"arguments":{"a":1},"id":"c","name":"add"}]},'
           '{"content":"one","role":"tool","tool_call_id":"c"},{"content":"Thanks","role":"user"}]',
        2: '[{"content":null,"role":"user"}]', None: '[{"content":"é","role":null}]'}
    assert {r.conv_id: r.n_calls for r in conversation_counts(messages).collect()} == {1: 1, 2: 0, None: 0}


def test_conversations(spark):
    call = lambda conv, i, at, arguments, tool="add": (conv, i, at, tool, arguments)
    calls = spark.createDataFrame([
        call(1, "late", 1, '{"a": "$result:early"}'), call(1, "early", 2, '{ "n":1, "a" : 2 }'), call(1, "early", 2, '{ "n":1, "a" : 2 }'), call(1, "last", 3, '{"a": 1}'),
        call(2, "x", 1, '{"a": "$result:y"}'), call(2, "y", 2, '{"a": "$result:x"}'),
        call(3, None, None, None), call(3, "u", 1, "{}", "unknown"), call(3, "v", 2, '{"a": "$result:gone"}'), call(None, "n", 1, '{"a": 1}'),
    ], "conv_id long, call_id string, position int, tool string, arguments string")
    results = spark.createDataFrame([(1, "early", "two"), (1, "early", "two"), (1, "late", None), (2, "z", "nobody asked"), (3, "v", "b"), (3, "v", "a"), (None, "n", "x")],
                                    "conv_id long, call_id string, content string")
    messages = link_tool_calls(calls, results, SCHEMAS)
    got, chat = {r.conv_id: r for r in conversation_counts(messages).collect()}, chats(messages)
    order = lambda r: [m["tool_calls"][0]["id"] if "tool_calls" in m else m["content"] for m in json.loads(chat[r.conv_id])]
    assert order(got[1]) == ["early", "two", "late", None, "last"]
    assert (got[1].n_calls, got[1].n_unanswered, got[1].n_invalid, got[1].cyclic) == (3, 1, 0, False)
    assert chat[1].startswith('[{"role":"assistant","tool_calls":[{"arguments":{"a":2,"n":1},"id":"early","name":"add"}]},')
    assert got[2].cyclic and order(got[2]) == ["x", "y"]
    assert order(got[3]) == ["u", "v", "a", None] and got[3].n_invalid == 3
    assert got[None].n_unanswered == 1
    assert link_tool_calls(calls.limit(0), results, SCHEMAS).count() == 0
