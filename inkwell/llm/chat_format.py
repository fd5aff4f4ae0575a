"""Chat formatting with linked tool calls.

Assistant messages may carry tool calls and later messages their results, in
any order of arrival. Calls and results are joined by conversation and call
identifier, calls are put in an order in which every call comes after those
whose results it uses, arguments are checked against the tools' parameters,
and every message, call and result becomes one line of canonical JSON (sorted
keys, no white space), so equal content gives equal bytes.

The result has a row per line rather than per conversation: sort by ``turn,
step, call_id, kind`` within ``conv_id`` to read it. No conversation is ever
gathered in one place, however long it is.

Defined cases: a call without result has ``status`` ``no_result``; a result
without call gives no line; of several results for a call the first turn
counts, and of repeated calls or messages one; arguments that aren't a JSON
object are ``bad_arguments``, as are missing, unknown or mistyped parameters;
calls that wait for each other, or for a call that isn't there, are
``unordered`` (step null). Null text is written as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.plans.workspace import checkpointed

#: An argument of this form stands for the result of another call.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'

CALL = ["conv_id", "call_id"]


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys and no white space; null if ``text`` isn't JSON."""
    return F.to_json(F.try_parse_json(text))


def _kind_of(value: Column) -> Column:
    """JSON Schema's name for the type of a variant value."""
    found = F.schema_of_variant(value)
    return (F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
            .when(found == "STRING", "string").when(found == "BOOLEAN", "boolean")
            .when(found == "BIGINT", "integer").when(found == "VOID", "null").otherwise("number"))


def checked_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with ``valid``: the arguments fit the tool's parameters
    (tool, parameter, type, required). References fit any type."""
    tools = parameters.groupBy(F.col("tool").alias("name")).agg(
        F.collect_set(F.struct("parameter", "type", "required")).alias("expected"))
    given = F.transform(F.map_entries(F.expr("from_json(arguments, 'map<string,variant>')")), lambda e: F.struct(
        e.key.alias("parameter"), _kind_of(e.value).alias("type"), F.to_json(e.value).rlike(REFERENCE).alias("linked")))
    fits = lambda g: F.exists("expected", lambda p: (p.parameter == g.parameter) & (
        g.linked | (p.type == g.type) | ((p.type == "number") & (g.type == "integer"))))
    complete = F.forall("expected", lambda p: ~p.required | F.exists("given", lambda g: g.parameter == p.parameter))
    is_object = F.col("canonical").startswith("{")
    return (
        calls.join(tools, "name", "left")
        .withColumn("given", F.when(is_object, given))
        .withColumn("valid", F.coalesce(is_object & F.forall("given", fits) & complete, F.lit(False)))
        .drop("expected", "given")
    )


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call that can be ordered: step 0 uses
    no other result, each later step only results of steps before it.

    Every pass places all calls whose needs are met, so there are as many
    passes as calls in the longest chain, not as calls."""
    needs = calls.select(*CALL, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
    waiting = checkpointed(needs, "chat-needs")
    placed = checkpointed(calls.select(*CALL).join(waiting, CALL, "left_anti").withColumn("step", F.lit(0)), "chat-steps")
    steps, step = placed, 0
    while not placed.isEmpty() and not waiting.isEmpty():
        step += 1
        met = placed.select("conv_id", F.col("call_id").alias("needed"))
        left = checkpointed(waiting.join(met, ["conv_id", "needed"], "left_anti"), "chat-needs")
        placed = checkpointed(
            waiting.select(*CALL).distinct().join(left, CALL, "left_anti").withColumn("step", F.lit(step)), "chat-steps")
        waiting, steps = left, steps.unionByName(placed)
    return steps


def chat_lines(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """JSON lines of conversations.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name,
    arguments) and, on results, tool_call_id.
    """
    said = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    first = lambda value: F.min_by(value, F.struct("turn", value))
    calls = (
        said.select("conv_id", "turn", F.explode("tool_calls").alias("call"))
        .select("conv_id", "turn", F.col("call.id").alias("call_id"), "call.name", "call.arguments").where("call_id IS NOT NULL")
        .groupBy(*CALL).agg(first(F.struct("turn", "name", "arguments")).alias("call")).select(*CALL, "call.*")
        .withColumn("canonical", canonical_json(F.col("arguments")))
    )
    results = (
        said.where("tool_call_id IS NOT NULL").withColumn("call_id", F.col("tool_call_id"))
        .groupBy(*CALL).agg(first(F.struct("turn", "text")).alias("result"))
    )
    calls = checkpointed(calls, "chat-calls")
    linked = checked_arguments(calls, parameters).join(results, CALL, "left").join(call_steps(calls), CALL, "left")
    status = (F.when(~F.col("valid"), "bad_arguments").when(F.col("step").isNull(), "unordered")
              .when(F.col("result").isNull(), "no_result").otherwise("ok"))
    linked = linked.withColumn("status", status)

    line = lambda *fields: F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    # The arguments stay an object inside the line; a variant keeps their keys sorted.
    arguments = F.try_parse_json("arguments").alias("arguments")
    call_line = line(arguments, F.col("call_id").alias("id"), F.col("name"), F.lit("call").alias("type"))
    result_line = line(F.col("result.text").alias("content"), F.col("call_id").alias("id"), F.lit("result").alias("type"))
    parts = F.array(F.struct(F.lit("call").alias("kind"), call_line.alias("json")),
                    F.struct(F.lit("result").alias("kind"), F.when(F.col("result").isNotNull(), result_line).alias("json")))
    tool_lines = (
        linked.withColumn("part", F.explode(parts)).where("part.json IS NOT NULL")
        .select("conv_id", "turn", "step", "call_id", "part.kind", "status", "part.json")
    )
    plain = said.where("tool_call_id IS NULL").select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", F.lit(-1).alias("step"), F.lit(None).cast("string").alias("call_id"), F.lit("message").alias("kind"),
        F.lit("ok").alias("status"), line(F.col("text").alias("content"), F.col("role"), F.lit("message").alias("type")).alias("json"))
    return plain.unionByName(tool_lines)
