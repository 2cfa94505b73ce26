"""Tool calls made up for the test: every status, odd rows and the order of dependent calls."""

import json

import pytest

from tidewater.llm.json_schema import check_schema, schema_errors
from tidewater.llm.tool_calls import canonical, check_call, link_tool_calls

SCHEMAS = {"level": {"type": "object", "required": ["id"], "additionalProperties": False, "properties": {
    "id": {"type": "string"}, "days": {"type": "integer", "minimum": 1, "maximum": 9},
    "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>, level int"
RESULTS = "conv_id long, turn long, call_id string, result string"


def test_schema_errors():
    ok = lambda v: schema_errors(v, SCHEMAS["level"])
    assert ok({"id": "s1", "days": 3, "tags": ["a"]}) == []
    assert ok([]) == ["$: not of type object"]
    assert ok({"days": True, "x": 1}) == ["$.id: missing", "$.days: not of type integer", "$.x: unknown"]
    assert ok({"id": "s", "days": 10, "tags": ["a", "c"]}) == ["$.days: out of range", "$.tags[1]: not an allowed value"]
    assert canonical({"b": [1, {"ü": None}], "a": 1.5}) == '{"a":1.5,"b":[1,{"ü":null}]}'


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": ["string", "null"]}, None, 1), ({"pattern": "^a+$"}, "aa", "ab"), ({"minLength": 2}, "ab", "a"),
    ({"const": 1}, 1.0, True), ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, 4, 2), ({"exclusiveMinimum": 1}, 2, 1),
    ({"$ref": "#/$defs/n", "$defs": {"n": {"type": "integer"}}}, 1, "x"), ({"multipleOf": 0.1}, 0.3, 0.35),
    ({"additionalProperties": {"type": "string"}}, {"a": "b"}, {"a": 1}), ({"uniqueItems": True}, [1, True], [1, 1.0]),
    ({"oneOf": [{"minimum": 1}, {"minimum": 3}]}, 2, 4), ({"not": {"type": "null"}}, 1, None),
    ({"if": {"minimum": 5}, "then": {"multipleOf": 5}}, 10, 7), ({"properties": {"a": False}}, {}, {"a": 1}),
    ({"prefixItems": [{"type": "string"}], "items": False}, ["a"], ["a", 1]), ({"contains": {"const": 2}}, [1, 2], [1])])
def test_schema_keywords(schema, good, bad):
    check_schema(schema)
    assert schema_errors(good, schema) == [] and schema_errors(bad, schema)


@pytest.mark.parametrize("schema", [{"properties": {"a": {"unevaluatedItems": False}}}, {"type": "text"}, {"$ref": "#"},
                                    {"$ref": "#/$defs/gone"}, {"$ref": "http://example.com/s"}, {"pattern": "("}])
def test_unknown_schema_parts_are_rejected(schema):
    with pytest.raises(ValueError):
        check_schema(schema)


def test_links_order_and_status(spark):
    good = '{"id": "s1"}'
    calls = [(1, 9, "a", "level", good, []), (1, 1, "b", "level", good, ["a", "gone"]), (1, 2, "c", "level", good, ["b", "a"]),
             (1, 3, "d", "level", good, ["e"]), (1, 4, "e", "level", good, ["d"]), (1, 5, "f", "level", good, ["e"]),
             (2, 1, "a", "level", "{}", None), (2, 2, "b", "other", good, ["a"]), (2, 3, "x", "level", "{oops", []),
             (2, 4, None, "level", good, ["a"]), (3, 1, "a", "level", None, []), (4, 1, "r", "level", good, []),
             (4, 1, "r", "level", good, []), (None, 1, "a", "level", good, [])]
    results = [(1, x, "res" + x) for x in "abcdef"] + [(1, "a", "zz"), (2, "b", "x"), (2, None, "lost"), (4, "r", "é")]
    got = link_tool_calls(spark.createDataFrame([(*c, 7) for c in calls], CALLS),
                          spark.createDataFrame([(c, 10, *r) for c, *r in results], RESULTS), SCHEMAS).collect()
    left_over = sorted((r.call_id or "", r.status, r.message) for r in got if r.status in ("no call", "further result"))
    assert left_over == [("", "no call", '{"id":null,"result":"lost"}'), ("a", "further result", '{"id":"a","result":"zz"}')]
    got = [r for r in got if r.status not in ("no call", "further result")]
    status = sorted((str(r.conv_id), str(r.call_id), r.level, r.status) for r in got)
    assert [s for s in status if s[2] is not None] == sorted([
        ("1", "a", 0, "ok"), ("1", "b", 1, "ok"), ("1", "c", 2, "ok"), ("2", "a", 0, "invalid"), ("2", "b", 1, "invalid"),
        ("2", "x", 0, "invalid"), ("2", "None", 0, "unanswered"), ("3", "a", 0, "invalid"), ("4", "r", 0, "ok"), ("4", "r", 0, "ok"),
        ("None", "a", 0, "unanswered")])
    assert [s[1] for s in status if s[3] == "circular"] == ["d", "e", "f"] and len(got) == len(calls)
    row = next(r for r in got if r.conv_id == 1 and r.call_id == "a")
    assert row.message == '{"arguments":{"id":"s1"},"id":"a","name":"level","result":"resa"}'
    assert all(canonical(json.loads(r.message)) == r.message for r in got)


def test_id_used_again(spark):
    calls = [(1, turn, "call_0", "level", '{"id": "s"}', []) for turn in (1, 3, 5)]
    results = [(1, 0, "call_0", "early"), (1, 2, "call_0", "one"), (1, 4, "call_0", "two"), (1, 4, "call_0", "two more")]
    got = link_tool_calls(spark.createDataFrame([(*c, 7) for c in calls], CALLS),
                          spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    assert sorted((r.turn, r.status, json.loads(r.message)["result"]) for r in got) == [
        (0, "no call", "early"), (1, "ok", "one"), (3, "ok", "two"), (4, "further result", "two more"), (5, "unanswered", None)]


def test_needs_mean_the_call_before(spark):
    """Calls made up for the test that use one id again, each needing the result before it."""
    calls = [(1, turn, "call_0", "level", '{"id": "s"}', ["call_0"] if turn > 1 else []) for turn in (1, 3, 5)]
    # a long chain, a call that needs two ends of it, and one that needs itself
    calls += [(2, i, f"c{i}", "level", '{"id": "s"}', [f"c{i - 1}"] if i else []) for i in range(200)]
    calls += [(2, 900, "both", "level", '{"id": "s"}', ["c7", "c150"]), (2, 901, "next", "level", "{}", ["both"]),
              (2, 902, "last", "level", "{}", ["next", "c199", "c0"]), (3, 1, "self", "level", "{}", ["self", "gone"]),
              (3, 2, "after", "level", "{}", ["self", "free"]), (3, 3, "free", "level", "{}", None)]
    got = link_tool_calls(spark.createDataFrame([(*c, 7) for c in calls], CALLS),
                          spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    level = {(r.conv_id, r.turn): r.level for r in got}
    assert [level[1, t] for t in (1, 3, 5)] == [0, 1, 2]
    assert [level[2, i] for i in range(200)] == list(range(200))
    assert [level[2, t] for t in (900, 901, 902)] == [151, 152, 200]
    assert [level[3, t] for t in (1, 2, 3)] == [None, None, 0]


@pytest.mark.parametrize("arguments, errors", [
    ('{"id":"\\ud83d"}', []), ('{"id":NaN}', ["$: not JSON"]), ('{"days":1e999}', ["$: number out of range"]),
    ("[" * 3000 + "]" * 3000, None), ("[" * 200_000, None)])
def test_odd_arguments(arguments, errors):
    """Arguments made up for the test: half a character, numbers beyond JSON and deep nesting."""
    found, message = check_call("a", "level", arguments, None, SCHEMAS)
    assert found == errors if errors is not None else found
    message.encode()
    json.loads(message, parse_constant=pytest.fail)


def test_empty_tables(spark):
    none, results = spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS)
    assert link_tool_calls(none, results, SCHEMAS).count() == 0
