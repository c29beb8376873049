"""Format conversations that call tools as canonical JSON.

Calls and results are linked by the identifier they share, each call's arguments
are checked against its tool's schema, and a conversation's messages are put in
an order in which no result comes before its call.  Only DataFrame functions are
used: the link is an equi-join on conversation and identifier, and the order a
sort by depth, which is 0 for plain messages and calls and 1 for results, within
the turn that a message belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What an argument may be, by its name in a schema, and the JSON types that match.
ARGUMENT_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DOUBLE", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


def canonical_json(value: Column) -> Column:
    """JSON text in one spelling: object keys sorted, no white space; NULL if the text is not valid JSON."""
    return F.to_json(F.try_parse_json(value))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, sorted; empty if nothing.

    ``arguments`` is the text of a JSON object and ``parameters`` an array of
    structs ``name``, ``type`` and ``required``.  Reported are text that is no
    object, missing required arguments, arguments of another type and unknown ones.
    """
    values = F.from_json(F.to_json(F.try_parse_json(arguments)), "map<string,variant>")
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT"), F.lit(False))

    def wrong(p: Column) -> Column:
        found = F.regexp_extract(F.schema_of_variant(F.get(F.map_values(F.map_filter(values, lambda k, _: k == p["name"])), F.lit(0))), "^[A-Z]+", 0)
        fits = F.lit(False)
        for name, kinds in ARGUMENT_TYPES.items():
            fits = fits | ((p["type"] == name) & found.isin(*kinds))
        missing = ~F.coalesce(F.map_contains_key(values, p["name"]), F.lit(False))
        return F.when(missing, F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("mistyped "), p["name"])
        )

    unknown = F.array_except(F.map_keys(values), F.transform(parameters, lambda p: p["name"]))
    problems = F.concat(F.transform(parameters, wrong), F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)))
    return F.when(is_object, F.array_sort(F.array_compact(problems))).otherwise(F.array(F.lit("not an object")))


def link_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls and results, validate arguments, and place each message.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id`` and
    ``tool`` (NULL but for calls); ``tools`` has ``tool`` and ``parameters``, one
    row per tool.  A result (role ``tool``) takes its place after the call with its
    identifier, wherever it was recorded.  Adds ``place`` (turn and depth),
    ``status`` (``ok``, ``invalid``, ``unanswered``, ``unknown tool`` for calls,
    ``ok`` or ``orphan`` for results) and ``errors``.  Of calls that share an
    identifier the earliest is linked.
    """
    is_call, is_result = F.col("tool").isNotNull(), F.coalesce(F.col("role") == "tool", F.lit(False)) & F.col("tool").isNull()
    calls = messages.where(is_call).groupBy("conv_id", "call_id").agg(F.min("turn").alias("call_turn"))
    results = messages.where(is_result)
    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    placed = results.join(calls, ["conv_id", "call_id"], "left").select(
        *messages.columns,
        F.struct(F.coalesce("call_turn", "turn").alias("turn"), F.lit(1).alias("depth")).alias("place"),
        F.when(F.col("call_turn").isNull(), "orphan").otherwise("ok").alias("status"),
        F.array().cast("array<string>").alias("errors"),
    )
    checked = (
        messages.where(is_call)
        .join(answered, ["conv_id", "call_id"], "left")
        .join(tools, "tool", "left")
        .withColumn("errors", F.when(F.col("parameters").isNotNull(), argument_errors(F.col("text"), F.col("parameters"))).otherwise(F.array().cast("array<string>")))
        .select(
            *messages.columns,
            F.struct("turn", F.lit(0).alias("depth")).alias("place"),
            F.when(F.col("parameters").isNull(), "unknown tool")
            .when(F.size("errors") > 0, "invalid")
            .when(F.col("answered").isNull(), "unanswered")
            .otherwise("ok")
            .alias("status"),
            "errors",
        )
    )
    plain = messages.where(~is_call & ~is_result).select(
        *messages.columns,
        F.struct("turn", F.lit(0).alias("depth")).alias("place"),
        F.lit("ok").alias("status"),
        F.array().cast("array<string>").alias("errors"),
    )
    return plain.unionByName(checked).unionByName(placed)


def format_messages(linked: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``place``, ``turn``, ``call_id``, ``status``, ``errors`` and ``message``.

    ``message`` is canonical JSON: keys in order, no white space, absent values
    left out, arguments of a call as an object.  Sorting a conversation by
    ``place`` and ``turn`` gives the order for training.  Messages stay rows, so
    one very long conversation spreads over many tasks; repeated rows stay.
    """
    call = F.struct(F.coalesce(F.try_parse_json("text"), F.to_variant_object(F.struct(F.col("text").alias("text")))).alias("arguments"), F.col("tool").alias("name"))
    message = F.struct(
        F.when(F.col("tool").isNotNull(), call).alias("call"),
        "call_id",
        F.when(F.col("tool").isNull(), F.coalesce("text", F.lit(""))).alias("content"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
    )
    return linked.select("conv_id", "place", "turn", "call_id", "status", "errors", F.to_json(message).alias("message"))
