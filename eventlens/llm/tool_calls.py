"""Link tool calls of chats to their results.

Calls and results are joined by chat and identifier, calls are put in an order
in which everything a call needs comes before it, arguments are checked against
the tools' schemas, and each call with its result becomes one line of canonical
JSON: keys sorted, no spaces, the same text for the same content.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.json import parse
from eventlens.llm.common import settled

# A schema names each argument's type and whether it must be there.
Schemas = Mapping[str, Mapping[str, tuple[str, bool]]]
# JSON types by the names that Spark gives to parsed values.
_JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
               "array": "ARRAY.*", "object": "OBJECT.*"}


def argument_errors(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's ``arguments`` (map of variants, NULL if the
    text was no JSON object), as sorted texts; none if it fits the schema."""
    rules = [
        F.struct(F.lit(tool).alias("tool"), F.lit(field).alias("field"), F.lit(_JSON_TYPES[kind]).alias("type"), F.lit(needed).alias("needed"))
        for tool, fields in schemas.items() for field, (kind, needed) in fields.items()
    ]
    types = F.transform_values(arguments, lambda _, v: F.schema_of_variant(v))
    own = F.filter(F.array(*rules), lambda r: r["tool"] == name)
    missing = F.transform(
        F.filter(own, lambda r: r["needed"] & ~F.map_contains_key(arguments, r["field"])), lambda r: F.concat(F.lit("missing "), r["field"])
    )
    wrong = F.transform(
        F.filter(own, lambda r: F.coalesce(~F.rlike(F.element_at(types, r["field"]), F.concat(F.lit("^("), r["type"], F.lit(")$"))), F.lit(False))),
        lambda r: F.concat(F.lit("wrong type "), r["field"]),
    )
    unknown = F.transform(
        F.array_except(F.map_keys(arguments), F.transform(own, lambda r: r["field"])), lambda k: F.concat(F.lit("unknown "), k)
    )
    return (
        F.when(~F.coalesce(name.isin(list(schemas)), F.lit(False)), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("not an object")))
        .otherwise(F.sort_array(F.concat(missing, wrong, unknown)))
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for calls that need no other
    call of their chat, else one more than the highest they need.  Calls that
    need each other in a circle have none.  One round settles one level."""
    needs = settled(
        calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("needed"))
        .join(calls.select("conv_id", F.col("call_id").alias("needed")).distinct(), ["conv_id", "needed"])
    )
    keys = ["conv_id", "call_id"]
    done = settled(calls.select(keys).distinct().join(needs, keys, "left_anti").withColumn("level", F.lit(0)))
    found, level = done, 0
    while not needs.isEmpty():
        level += 1
        ready = done.select("conv_id", F.col("call_id").alias("needed"))
        rest = settled(needs.join(ready, ["conv_id", "needed"], "left_anti"))
        done = settled(needs.select(keys).distinct().join(rest, keys, "left_anti").withColumn("level", F.lit(level)))
        if done.isEmpty():
            break
        found, needs = found.union(done), rest
    return found


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per call or unclaimed result; no row of either table is lost.

    ``calls`` holds ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments``
    (JSON text) and ``needs`` (ids of calls whose results it uses); ``results``
    holds ``conv_id``, ``call_id``, ``turn`` and ``content``.  Returned are
    ``conv_id``, ``level``, ``turn``, ``call_id`` (their order is the order of
    the chat's calls), ``status``, ``errors`` and ``line``.  The first call and
    the first result of an identifier are linked, others are ``repeated``; a
    result before its call is ``early``.  Rows without a chat or identifier
    link with nothing and have the status ``no identifier``.
    """
    keys = ["conv_id", "call_id"]

    unnamed = F.col("conv_id").isNull() | F.col("call_id").isNull()

    def placed(df: DataFrame, side: int, *columns: str) -> DataFrame:
        """Add ``link``: 0 for the first row of an identifier, for all others a
        number that no row of the other side has and that spreads them."""
        spread = F.pmod(F.xxhash64("turn", *columns), F.lit(1 << 40))
        same = Window.partitionBy(*keys, F.when(unnamed, spread)).orderBy("turn", *columns)
        first = ~unnamed & (F.row_number().over(same) == 1)
        return df.select(*keys, "turn", *columns, F.when(first, F.lit(0)).otherwise(2 * spread + side).alias("link"))

    own = settled(placed(calls, 1, "name", "arguments", "needs"))
    answers = placed(results, 2, "content").withColumnRenamed("turn", "answered")
    levels = call_levels(own.where("link = 0")).withColumn("link", F.lit(0).cast("long"))
    linked = own.withColumn("called", F.lit(True)).join(answers, [*keys, "link"], "full").join(levels, [*keys, "link"], "left")
    parsed = F.when(F.col("arguments").rlike(r"^\s*\{"), parse("arguments"))
    object_ = F.try_variant_get(parsed, "$", "map<string,variant>")
    linked = linked.withColumn("_arguments", object_)
    status = (
        F.when(unnamed, "no identifier").when(F.col("link") != 0, "repeated")
        .when(F.col("called").isNull(), "no call").when(F.col("answered").isNull(), "no result")
        .when(F.col("answered") <= F.col("turn"), "early").when(F.col("level").isNull(), "circular").otherwise("linked")
    )
    # Fields are named in alphabetical order; parsed objects keep theirs sorted.
    line = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select(
        "conv_id", "level", F.coalesce("turn", "answered").alias("turn"), "call_id", status.alias("status"),
        F.when(F.col("called"), argument_errors(F.col("name"), F.col("_arguments"), schemas)).alias("errors"), line.alias("line"),
    )
