"""Link tool calls with their results and write them as canonical JSON."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.operators.joins import lookup_known_hot
from staylytics.session import shared_root

#: From so many calls and results on, those of one call_id are dealt over GRID * GRID tasks.
HOT_ROWS, GRID = 10_000, 8

#: JSON types as Spark names the type of a parsed value.
TYPES = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
         "boolean": "^BOOLEAN$", "array": "^ARRAY.*", "object": "^OBJECT.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """call_id and level, the longest chain of calls that must come before; null in or after a cycle.

    ``calls`` has call_id and after, a call whose result it uses; a call that
    uses several has a row for each.  Unknown and null values of ``after`` do not
    count.  Each round doubles the distance looked back, so chains of n calls
    take log2(n) rounds.
    """
    shared_root(calls.sparkSession)
    ids = calls.where("call_id is not null").select("call_id").distinct()
    uses = (calls.select("call_id", F.col("after").alias("up")).distinct()
            .join(ids.select(F.col("call_id").alias("up")), "up", "left_semi"))
    # A row without up is a chain that has ended; one with it leads level calls back, to up.
    now = (ids.join(uses, "call_id", "left").select("call_id", "up")
           .withColumn("level", F.when(F.col("up").isNull(), 0).otherwise(1)).checkpoint())
    for _ in range(math.ceil(math.log2(now.count() + 1)) + 1):
        if now.where("up is not null").isEmpty():
            break
        above = now.select(F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        now = (now.join(above, "up", "left")
               .select("call_id", F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"))
               .groupBy("call_id", "up").agg(F.max("level").alias("level")).checkpoint())
    return now.groupBy("call_id").agg(F.when(F.count("up") == 0, F.max("level")).alias("level"))


def argument_error(tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with the arguments of a call, or null.

    ``tools`` has the parameters of each tool: name -> (JSON type, required).
    """
    arguments, names = F.col("__arguments"), F.map_keys(F.from_json("arguments", "map<string,string>"))
    found = F.when(arguments.isNull(), "not JSON").when(~F.schema_of_variant(arguments).startswith("OBJECT"), "not an object")
    found = found.when(F.col("tool").isNull() | ~F.col("tool").isin(*tools), "unknown tool")
    for tool, parameters in tools.items():
        mine = F.col("tool") == tool
        extra = F.array_except(names, F.array(*(F.lit(p) for p in parameters)).cast("array<string>"))
        found = found.when(mine & (F.size(extra) > 0), F.concat(F.lit("unknown argument "), F.array_min(extra)))
        for name, (kind, required) in sorted(parameters.items()):
            value = F.schema_of_variant(F.variant_get(arguments, f"$['{name}']", "variant"))
            if required:
                found = found.when(mine & (value.isNull() | (value == "VOID")), f"missing argument {name}")
            found = found.when(mine & ~value.rlike(TYPES[kind]) & (value != "VOID"), f"argument {name} is not of type {kind}")
    return found


def _pairs(calls: DataFrame, results: DataFrame, hot: DataFrame) -> DataFrame:
    """Join all calls and results with equal call_id; the pairs of a hot one are dealt over a grid of tasks."""
    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # The partition tells equal rows apart, and stays the same if a task runs again.
        place = F.pmod(F.xxhash64(*rows.columns) + F.spark_partition_id(), F.lit(GRID))
        return (rows.withColumn(own, place).join(F.broadcast(hot.withColumn("__hot", F.lit(True))), "call_id", "left")
                .withColumn(own, F.when(F.col("__hot"), F.col(own)).otherwise(0))
                .withColumn(other, F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(GRID - 1))).otherwise(F.array(F.lit(0)))))
                .drop("__hot"))
    return dealt(calls, "__x", "__y").join(dealt(results, "__y", "__x"), ["call_id", "__x", "__y"])


def linked_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row for each tool call and each of its results, with its place in the order and its JSON.

    ``calls`` has conv_id, turn, call_id, after, tool and arguments (JSON text);
    ``results`` has call_id and content.  Calls and results are joined by
    call_id.  Sorted by conv_id, level, turn and call_id, a call comes after all
    calls whose results it uses.  Returns conv_id, level, turn, call_id, status
    and message, a JSON object without spaces and with sorted keys.

    ``status`` is the first that holds: ``no call``, ``no id``, ``cycle``, what is
    wrong with the arguments, ``no result`` or ``ok``.  Arguments that are no JSON
    are written as null.  A call without a result has one row, and so has a
    result without a call, in which all that a call would tell is null.  Calls
    that repeat a call_id each get all its results, and all that any of them
    uses comes before them.  Other columns are not read.
    """
    calls = calls.select("conv_id", "turn", "call_id", "after", "tool", "arguments")
    results = results.select("call_id", F.col("content").alias("__content"), F.lit(True).alias("__answered"))
    ids = (calls.select("call_id", F.lit(1).alias("call"), F.lit(0).alias("result"))
           .union(results.select("call_id", F.lit(0), F.lit(1))).where("call_id is not null")
           .groupBy("call_id").agg(F.sum("call").alias("calls"), F.sum("result").alias("results")))
    hot = ids.where(F.col("calls") + F.col("results") >= HOT_ROWS).select("call_id")

    status = F.when(F.col("call_id").isNull(), "no id").when(F.col("level").isNull(), "cycle")
    asked = (lookup_known_hot(calls.drop("after"), call_levels(calls), "call_id", hot)
             .withColumn("__arguments", F.try_parse_json("arguments"))
             .select("conv_id", "level", "turn", "call_id", "tool", F.to_json("__arguments").alias("__json"),
                     F.coalesce(status, argument_error(tools)).alias("__status")))
    no_call = F.lit("no call").alias("__status")
    # Ids that one side lacks get a row there, so that one inner join keeps everything.
    rows = _pairs(asked.where("call_id is not null").unionByName(ids.where("calls = 0").select("call_id", no_call), True),
                  results.where("call_id is not null").unionByName(ids.where("results = 0").select("call_id"), True), hot)
    rows = (rows.unionByName(asked.where("call_id is null"), True)
            .unionByName(results.where("call_id is null").select("*", no_call), True))

    text = lambda c: F.coalesce(F.to_json(F.struct(F.col(c).cast("string").alias("x")), {"ignoreNullFields": "false"}).substr(F.lit(6), F.length(F.to_json(F.struct(F.col(c).cast("string").alias("x")), {"ignoreNullFields": "false"})) - 6), F.lit("null"))
    parts = [("arguments", F.coalesce("__json", F.lit("null"))), ("id", text("call_id")),
             ("name", text("tool")), ("result", text("__content"))]
    message = reduce(lambda a, b: F.concat(a, F.lit(","), b), [F.concat(F.lit(f'"{k}":'), v) for k, v in parts])
    return rows.select("conv_id", "level", "turn", "call_id",
                       F.coalesce("__status", F.when(F.col("__answered").isNull(), "no result"), F.lit("ok")).alias("status"),
                       F.concat(F.lit("{"), message, F.lit("}")).alias("message"))
