"""The chats in these tests are made up."""
import json

from shopreel.llm.tool_calls import link_tool_calls

SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "merge": {"parts": ("array", True), "title": ("string", False)},
           "open": {"page": ("object", False), "fast": ("boolean", False), "zoom": ("number", False)}}


def call(id_, name, **arguments):
    return {"id": id_, "name": name, "arguments": arguments}


def said(conv, turn, *calls):
    return conv, turn, "assistant", json.dumps({"tool_calls": calls}, ensure_ascii=False)


def answer(conv, turn, id_, content):
    return conv, turn, "tool", json.dumps({"tool_call_id": id_, "content": content})


def link(spark, rows):
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), SCHEMAS).collect()
    return {(r.conv_id, r.call_id): r for r in found}


def test_results_steps_and_canonical_json(spark):
    rows = [said(1, 3, call("c", "merge", title="$b", parts=["$a", "x"])), said(1, 1, call("b", "search", query="$a"), call("a", "search", query="é \"q\"", limit=3)),
            answer(1, 9, "a", "late"), answer(1, 4, "a", "first"), answer(1, 5, "c", "done"), answer(2, 1, "b", "other chat")]
    got = link(spark, rows)
    assert {k[1]: (r.step, r.result, r.problems) for k, r in got.items()} == {"a": (0, "first", []), "b": (1, None, []), "c": (2, "done", [])}
    assert got[1, "a"].record == '{"arguments":{"limit":3,"query":"é \\"q\\""},"id":"a","name":"search","result":"first"}'


def test_arguments_are_checked_against_schemas(spark):
    calls = {"a": call("a", "search"), "b": call("b", "search", query=5, more=1), "c": call("c", "fly"), "d": call("d", "search", query="x", limit="3"),
             "e": call("e", "open", page={"n": 1}, fast=True, zoom=1.5), "f": call("f", "open", page=[1], fast="no", zoom="big"), "g": call("g", "search", query=None),
             "h": {"id": "h", "name": None, "arguments": {}}, "i": {"id": "i", "name": "open"}}
    got = {k[1]: r.problems for k, r in link(spark, [said(1, i, c) for i, c in enumerate(calls.values())]).items()}
    assert got == {"a": ["missing argument query"], "b": ["unknown argument more", "argument query is not of type string"], "c": ["unknown tool"],
                   "d": ["argument limit is not of type integer"], "e": [],
                   "f": ["argument page is not of type object", "argument fast is not of type boolean", "argument zoom is not of type number"],
                   "g": ["missing argument query"], "h": ["unknown tool"], "i": []}


def test_cycles_missing_calls_and_odd_messages(spark):
    rows = [said(1, 1, call("a", "search", query="$b"), call("b", "search", query="$a"), call("c", "search", query="$gone"), call("d", "search", query="$c")),
            (1, 2, "assistant", None), (1, 3, "assistant", "plain text"), (1, 4, "assistant", "{broken"), (1, 5, "tool", "[]"), (None, None, None, None),
            (1, 6, "assistant", '{"tool_calls": null}'), (1, 7, "user", json.dumps({"tool_calls": [call("u", "search", query="x")]})), (2, 1, "assistant", "")]
    assert {k[1]: r.step for k, r in link(spark, rows).items()} == {"a": None, "b": None, "c": None, "d": None}
    assert link(spark, rows[1:]) == {}
