"""Chat formatting: conversations with tool calls as ordered canonical JSON.

Calls and their results are linked by identifier with an equi-join. A message
keeps its turn as its place unless it depends on one that comes later: a result
follows its call, and a call the results that its arguments refer to. Sorting by
place and depth is then a topological order, found without gathering a
conversation in one task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

TYPES: dict[str, Any] = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
                         "integer": int, "number": (int, float)}


def schema_errors(value: Any, schema: dict, at: str = "$") -> Iterator[str]:
    """Where ``value`` breaks a JSON schema (type, enum, required, properties,
    additionalProperties, items, minimum, maximum, maxLength, pattern)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number"))
                         for k in kinds):
        yield f"{at}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, part in value.items():
            if name in known:
                yield from schema_errors(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
    elif isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            yield from schema_errors(part, schema["items"], f"{at}[{i}]")
    elif isinstance(value, str):
        if len(value) > schema.get("maxLength", len(value)):
            yield f"{at}: too long"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            yield f"{at}: does not match the pattern"
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            yield f"{at}: out of range"


def writable(text: str) -> str:
    """``text`` with halves of split characters, which UTF-8 cannot hold, as JSON
    escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    """JSON with sorted keys and no optional white space. Numbers that JSON
    lacks raise ValueError."""
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _references(value: Any) -> Iterator[str]:
    """Identifiers of the calls whose results ``value`` refers to with ``{"$result": id}``."""
    todo = [value]
    while todo:
        part = todo.pop()
        if isinstance(part, dict):
            if isinstance(part.get("$result"), str):
                yield part["$result"]
            todo += part.values()
        elif isinstance(part, list):
            todo += part


def check_arguments(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """``struct<arguments, error, needs>`` of each call: canonical JSON, the
    first fault (NULL if none) and the calls that it refers to."""

    @F.pandas_udf("struct<arguments: string, error: string, needs: array<string>>")
    def run(tools: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(tools, texts):
            try:
                value = json.loads(text or "")
                needs = sorted(set(map(writable, _references(value))))
                plain = canonical(value)
            except (ValueError, RecursionError):
                rows.append((None, "arguments are not JSON", []))
                continue
            if name not in schemas:
                rows.append((plain, "unknown tool", needs))
            else:
                error = next(schema_errors(value, schemas[name]), None)
                rows.append((plain, error and writable(error), needs))
        return pd.DataFrame(rows, columns=["arguments", "error", "needs"])

    return run(tool, arguments)


def _order(calls: DataFrame, answered: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth, place, result_place)`` for each call.

    ``depth`` is 0 for a call that refers to no other, else one more than the
    deepest that it refers to. ``place`` is its turn, or that of the last result
    it needs if that is later; ``result_place`` is where its own result may
    stand. Calls that refer to each other in a circle, or to one that is not
    there, are left out."""
    waiting = calls.groupBy("conv_id", "call_id", "needs").agg(F.max("turn").alias("turn"))
    waiting = stored(waiting.join(answered, ["conv_id", "call_id"], "left")
                     .select("conv_id", "call_id", "needs", "turn", F.coalesce("result_turn", "turn").alias("result_turn")), "calls")
    placed = lambda depth, place: [F.lit(depth).alias("depth"), place.alias("place"),
                                   F.greatest(place, "result_turn").alias("result_place")]
    settled = waiting.filter(F.size("needs") == 0).select("conv_id", "call_id", *placed(0, F.col("turn")))
    links = waiting.filter(F.size("needs") > 0).select(
        "conv_id", "call_id", F.explode("needs").alias("need"), F.size("needs").alias("n"), "turn", "result_turn")
    level, done = 0, links.isEmpty()
    while not done:
        level += 1
        before = settled.select("conv_id", F.col("call_id").alias("need"), F.col("result_place").alias("after"))
        ready = (links.join(before, ["conv_id", "need"]).groupBy("conv_id", "call_id", "n", "turn", "result_turn")
                 .agg(F.count_distinct("need").alias("have"), F.max("after").alias("after")).filter("have = n")
                 .select("conv_id", "call_id", *placed(level, F.greatest("turn", "after"))))
        fresh = stored(ready.join(settled, ["conv_id", "call_id"], "left_anti"), f"calls-{level}")
        done = fresh.isEmpty()
        settled = settled.unionByName(fresh)
    return settled.dropDuplicates(["conv_id", "call_id"])


def format_conversations(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``(conv_id, place, depth, turn, kind, call_id, json, error)``: one row
    per message; a conversation is in order when sorted by place, depth and turn.

    ``messages`` has conv_id, turn, role and text, and for calls and results
    call_id, tool and arguments (JSON text; NULL for a result). Plain messages
    have depth 0. ``error`` tells a call without result, a result without call,
    a repeated identifier, arguments that break their schema or references
    that cannot be resolved; a row whose dependencies cannot be told keeps its
    turn as its place and has depth NULL. NULL texts count as empty. Other columns are left out.
    """
    rows = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "call_id", "tool", "arguments")
    is_call, is_result = F.expr("call_id IS NOT NULL AND NOT role <=> 'tool'"), F.expr("call_id IS NOT NULL AND role <=> 'tool'")
    plain = rows.filter("call_id IS NULL").select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("depth"), "turn", F.lit("message").alias("kind"), "call_id",
        F.struct(F.col("text").alias("content"), "role").alias("body"), F.lit(None).cast("string").alias("error"))
    calls = stored(rows.filter(is_call).withColumn("c", check_arguments(F.col("tool"), F.col("arguments"), schemas))
                   .select("conv_id", "turn", "role", "text", "call_id", "tool", "c.*"), "tool-calls")
    results = rows.filter(is_result)
    once = calls.groupBy("conv_id", "call_id").agg(F.count(F.lit(1)).alias("n_calls"))
    answered = results.groupBy("conv_id", "call_id").agg(
        F.count(F.lit(1)).alias("n_results"), F.max("turn").alias("result_turn"))
    known = once.join(answered, ["conv_id", "call_id"], "full").join(
        _order(calls, answered), ["conv_id", "call_id"], "left")
    known = known.withColumn("link_error", F.when(F.col("n_calls").isNull(), "result without call")
                             .when(F.col("n_results").isNull(), "call without result")
                             .when((F.col("n_calls") > 1) | (F.col("n_results") > 1), "repeated identifier")
                             .when(F.col("depth").isNull(), "unresolved reference"))
    call_body = F.struct(F.struct("arguments", F.col("call_id").alias("id"), F.col("tool").alias("name")).alias("call"),
                         F.col("text").alias("content"), "role")
    nowhere = F.when(F.col("conv_id").isNull(), "no conversation")
    linked = calls.join(known, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce("place", "turn").alias("place"), (2 * F.col("depth")).alias("depth"), "turn", F.lit("call").alias("kind"), "call_id",
        F.to_json(call_body).alias("json"), F.coalesce("link_error", "error", nowhere).alias("error"))
    replies = results.join(known, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce("result_place", "turn").alias("place"), (2 * F.col("depth") + 1).alias("depth"), "turn", F.lit("result").alias("kind"), "call_id",
        F.to_json(F.struct("call_id", F.col("text").alias("content"), "role")).alias("json"), F.coalesce("link_error", nowhere).alias("error"))
    return plain.withColumn("json", F.to_json("body")).drop("body").select(*linked.columns).unionByName(linked).unionByName(replies)
