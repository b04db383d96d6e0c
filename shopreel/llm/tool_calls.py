"""Links tool calls in chats with their results and writes them as canonical JSON.

Assistant messages announce calls as ``{"tool_calls": [{"id", "name", "arguments"}]}``; messages of
role ``tool`` answer with ``{"tool_call_id", "content"}``, in any order and possibly late, twice or
never. An argument may use another call's result by naming it as ``"$<id>"``, so calls get a
``step``: one more than the latest step they depend on. Sorting a conversation's calls by (step,
turn, number) runs every call after what it needs.

Everything is a DataFrame operation on single calls: conversations are never gathered into one
row or task, however long they are.
"""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopreel.session import stored

CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: variant>>>"
#: JSON types as Spark names them for single values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}

Schemas = Mapping[str, Mapping[str, tuple[str, bool]]]


def problems(schemas: Schemas) -> Column:
    """What is wrong with ``name`` and ``arguments``: an array of short texts, empty for a valid call.

    ``schemas`` gives each tool's parameters as (JSON type, required).
    """
    keys = F.coalesce(F.json_object_keys(F.to_json("arguments")), F.array().cast("array<string>"))
    found = F.when(F.col("name").isNull() | ~F.col("name").isin(*schemas), F.array(F.lit("unknown tool")))
    for tool, parameters in schemas.items():
        checks = [F.transform(F.array_except(keys, F.array(*map(F.lit, parameters)).cast("array<string>")),
                              lambda key: F.concat(F.lit("unknown argument "), key))]
        for name, (kind, required) in parameters.items():
            value = F.try_variant_get("arguments", f"$['{name}']", "variant")
            given = F.schema_of_variant(value)
            missing = value.isNull() | (given == "VOID")
            reference = F.coalesce(F.try_variant_get("arguments", f"$['{name}']", "string").startswith("$"), F.lit(False))
            wrong = ~missing & ~reference & ~F.regexp_like(given, F.lit(f"^({TYPES[kind]})"))
            checks.append(F.array_compact(F.array(F.when(missing, F.lit(f"missing argument {name}")) if required else F.lit(None).cast("string"),
                                                  F.when(wrong, F.lit(f"argument {name} is not of type {kind}")))))
        found = found.when(F.col("name") == tool, F.concat(*checks))
    return found


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of every call whose dependencies can be met; one pass per step."""
    key = ["conv_id", "call_id"]
    used = F.regexp_extract_all(F.to_json("arguments"), F.lit(r'"\$([^"\\]+)"'), F.lit(1))
    needs = stored(calls.select(*key, F.explode(F.array_distinct(used)).alias("needed")), "needs")
    nodes = calls.select(*key).distinct()
    steps = stored(nodes.join(needs, key, "left_anti").withColumn("step", F.lit(0)), "steps")
    step = 0
    while True:
        done = steps.select("conv_id", F.col("call_id").alias("needed"))
        blocked = needs.join(done, ["conv_id", "needed"], "left_anti").select(*key)
        ready = needs.select(*key).distinct().join(steps, key, "left_anti").join(blocked, key, "left_anti")
        step += 1
        ready = stored(ready.withColumn("step", F.lit(step)), "steps")
        if ready.isEmpty():
            return steps
        steps = steps.unionByName(ready)


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per call with its result, step, problems and ``record``, its canonical JSON.

    Canonical JSON has sorted keys and no white space, so equal calls are equal texts. Of several
    results for a call, the earliest turn counts; of calls that share an id, each gets the result.
    ``result`` is NULL where none came. ``step`` is NULL where a call waits for itself or for a call
    that doesn't exist. Messages that hold no such JSON, NULL texts included, are ignored.
    """
    text = F.when(F.try_parse_json("text").isNotNull(), F.col("text"))
    calls = (messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json(text, CALLS)["tool_calls"]).alias("number", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"), "turn", "number", "call.name", "call.arguments"))
    calls = stored(calls.where("call_id IS NOT NULL").withColumn("arguments", F.to_json("arguments")), "calls").withColumn(
        "arguments", F.try_parse_json("arguments"))
    answer = F.from_json(text, "struct<tool_call_id: string, content: string>")
    results = (messages.where("role = 'tool'").select("conv_id", "turn", answer.alias("answer")).where("answer.tool_call_id IS NOT NULL")
               .groupBy("conv_id", F.col("answer.tool_call_id").alias("call_id")).agg(F.min_by("answer.content", F.struct("turn", "answer.content")).alias("result")))
    linked = (calls.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "left").join(_steps(calls), ["conv_id", "call_id"], "left")
              .withColumn("problems", problems(schemas)))
    record = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", "result"))
    return linked.select("conv_id", "call_id", "turn", "number", "step", "name", "result", "problems", record.alias("record"))
