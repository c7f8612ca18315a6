"""Linking the tool calls of chats with their results.

Calls and results are joined by conversation and call identifier, ordered so
that every call follows the calls it depends on, checked against the argument
schemas of their tools and written as canonical JSON.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from embudo.llm.common import written

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problems(arguments: object, schema: dict | None) -> list[str]:
    """How parsed arguments break a JSON schema's `type`, `required`,
    `properties`, `items`, `enum` and `additionalProperties`."""
    if schema is None:
        return ["unknown tool"]

    def check(value: object, rule: dict, at: str) -> list[str]:
        kind = rule.get("type")
        if kind in TYPES and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
            return [f"{at}: not of type {kind}"]
        found = [f"{at}: not an allowed value"] if "enum" in rule and value not in rule["enum"] else []
        if isinstance(value, dict):
            known = rule.get("properties", {})
            found += [f"{at}.{name}: missing" for name in rule.get("required", []) if name not in value]
            for name, item in value.items():
                if name in known:
                    found += check(item, known[name], f"{at}.{name}")
                elif rule.get("additionalProperties") is False:
                    found.append(f"{at}.{name}: not expected")
        if isinstance(value, list) and "items" in rule:
            found += [line for i, item in enumerate(value) for line in check(item, rule["items"], f"{at}[{i}]")]
        return found

    return check(arguments, schema, "arguments")


def checked(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """A struct of `arguments` in canonical JSON (null if they are no JSON) and
    `problems`."""

    def check_one(name: str | None, content: str | None) -> dict:
        try:
            value = json.loads(content or "")
            return {"arguments": canonical(value), "problems": problems(value, schemas.get(name))}
        except ValueError:
            return {"arguments": None, "problems": ["arguments: not JSON"]}
        except RecursionError:
            return {"arguments": None, "problems": ["arguments: nested too deeply"]}

    @F.arrow_udf("struct<arguments: string, problems: array<string>>")
    def check(names: pa.Array, contents: pa.Array) -> pa.Array:
        kind = pa.struct([("arguments", pa.string()), ("problems", pa.list_(pa.string()))])
        return pa.array(map(check_one, names.to_pylist(), contents.to_pylist()), kind)

    return check(tool, arguments)


def depths(needs: list[list[int]]) -> list[int | None]:
    """For each item, 0 if it needs no other, else one more than the highest
    depth it needs; None in or behind a cycle. Takes time in proportion to the
    needs, however long their chains are."""
    users, open_needs = [[] for _ in needs], [len(own) for own in needs]
    for item, own in enumerate(needs):
        for needed in own:
            users[needed].append(item)
    found: list[int | None] = [None] * len(needs)
    ready, depth = [item for item, count in enumerate(open_needs) if not count], 0
    while ready:
        freed = []
        for item in ready:
            found[item] = depth
            for user in users[item]:
                open_needs[user] -= 1
                if not open_needs[user]:
                    freed.append(user)
        ready, depth = freed, depth + 1
    return found


def levels(calls: DataFrame) -> DataFrame:
    """`conv_id, call_id, level`: 0 for calls that depend on no other call of
    their conversation, else one more than the highest level they depend on.
    Calls in or behind a cycle get a null level.

    `calls` has one row per call. The identifiers and dependencies of one
    conversation are held in memory together.
    """

    def place(table: pa.Table) -> pa.Table:
        names = table["call_id"].to_pylist()
        at = {name: i for i, name in enumerate(names)}
        needs = [list({at[name] for name in own or () if name in at}) for own in table["depends_on"].to_pylist()]
        return table.select(["conv_id", "call_id"]).append_column("level", pa.array(depths(needs), pa.int32()))

    rows = calls.select("conv_id", "call_id", "depends_on")
    schema = StructType([rows.schema["conv_id"], rows.schema["call_id"], StructField("level", IntegerType())])
    return rows.groupBy("conv_id").applyInArrow(place, schema)


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every tool call with its result: `conv_id, position, call_id, level,
    tool, arguments, result, problems, json`.

    `calls` has `conv_id, turn, call_id, tool, arguments, depends_on` (an array
    of call identifiers), `results` has `conv_id, turn, call_id, content`.
    `position` counts the calls of a conversation in dependency order, ties by
    turn and identifier; calls in a cycle come last. A repeated identifier
    stands for its first call; of several results, the first after the call is
    taken. Calls without identifier are left out, as are results without call.
    `problems` lists invalid arguments, a missing result and cycles. `json`
    holds the linked call in canonical form. Empty tables give no rows; other
    columns are ignored.
    """
    keys = ["conv_id", "call_id"]
    rest = ["turn", "tool", "arguments", "depends_on"]
    first = calls.where("call_id IS NOT NULL AND conv_id IS NOT NULL").groupBy(*keys)
    first = written(first.agg(F.min(F.struct(*rest)).alias("call")).select(*keys, "call.*"), "first-calls")
    answers = results.select(*keys, F.col("turn").alias("answered"), "content")
    pairs = first.select(*keys, "turn").join(answers, keys).where("answered > turn")
    answers = pairs.groupBy(*keys).agg(F.min(F.struct("answered", "content")).alias("answer"))
    joined = first.join(answers, keys, "left").join(levels(first), keys)
    found = joined.withColumn("checked", checked(F.col("tool"), F.col("arguments"), schemas))
    order = F.struct(F.coalesce("level", F.lit(2**31 - 1)).alias("order"), "turn", "call_id")
    found = found.select(
        *keys,
        order.alias("order"),
        "level",
        "tool",
        "checked.arguments",
        F.col("answer.content").alias("result"),
        F.concat(
            "checked.problems",
            F.when(F.col("answer").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
            F.when(F.col("level").isNull(), F.array(F.lit("cyclic dependency"))).otherwise(F.array().cast("array<string>")),
        ).alias("problems"),
    )
    # Keys in alphabetical order make the JSON canonical.
    line = F.struct("arguments", F.col("call_id").alias("id"), "level", "problems", "result", "tool")
    placed = found.withColumn("json", F.to_json(line, {"ignoreNullFields": "false"}))
    position = F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY order) - 1").cast("long")
    return placed.withColumn("position", position).select(
        "conv_id", "position", "call_id", "level", "tool", "arguments", "result", "problems", "json"
    )
