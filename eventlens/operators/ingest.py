"""Parsers that turn raw feed lines and topic messages into typed rows.

Each parser adds typed columns and a boolean ``valid`` column and never
drops a row, so that a job can keep the good rows and write the rest to a
quarantine table (:func:`split_valid`), drop them, or fail on the first one
(:func:`handle_invalid`).  All parsing is native Spark
expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.functions.text import field, split_fields, strict_decimal_double, strict_integer
from eventlens.operators.columns import compute_once

VALID = "valid"


# Sensor feed channels and the delimiter each one uses.
SENSOR_DELIMITERS = {"file": " ", "csv": ",", "tagged": "@"}


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows) of a parsed frame; the flag is dropped."""
    good = parsed.where(F.col(VALID)).drop(VALID)
    bad = parsed.where(~F.col(VALID)).drop(VALID)
    return good, bad


def handle_invalid(parsed: DataFrame, on_error: str, text_col: str) -> DataFrame:
    """Apply an error mode to a parsed frame.

    ``keep`` returns every row with its ``valid`` flag (for quarantine);
    ``drop`` keeps the valid rows only; ``fail`` raises as soon as a task
    meets an invalid row, naming its text.  The check runs inside the job,
    so nothing is collected or scanned twice to enforce it.
    """
    if on_error == "keep":
        return parsed
    if on_error == "drop":
        return parsed.where(F.col(VALID)).drop(VALID)
    if on_error == "fail":
        message = F.concat(F.lit("invalid input: "), F.coalesce(F.col(text_col).cast("string"), F.lit("null")))
        checked = F.when(~F.col(VALID), F.raise_error(message)).otherwise(F.lit(True))
        return parsed.where(checked).drop(VALID)
    raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")


def parse_behavior_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Clickstream lines ``user_id,item_id,category_id,behavior,ts``.

    A line is valid with at least five fields (after dropping trailing empty
    ones) whose numeric fields are plain base-10 integers; field 3 is kept as
    written and extra fields are ignored.  Headers fail the numeric checks.
    """
    out = compute_once(lines, {"_f": split_fields(F.col(line_col), ",")}).withColumns(
        {
            "user_id": strict_integer(field(F.col("_f"), 0), "bigint"),
            "item_id": strict_integer(field(F.col("_f"), 1), "bigint"),
            "category_id": strict_integer(field(F.col("_f"), 2), "int"),
            "behavior": field(F.col("_f"), 3),
            "ts": strict_integer(field(F.col("_f"), 4), "bigint"),
        }
    )
    ok = (
        (F.size("_f") >= 5)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return out.withColumn(VALID, F.coalesce(ok, F.lit(False))).drop("_f")


def _sensor_fields(channel: Column, line: Column) -> Column:
    expr = None
    for name, delim in SENSOR_DELIMITERS.items():
        expr = (F.when if expr is None else expr.when)(channel == F.lit(name), split_fields(line, delim))
    return expr


def parse_sensor_lines(lines: DataFrame, channel_col: str = "channel", line_col: str = "line") -> DataFrame:
    """Sensor readings from ``file`` (space), ``csv`` (comma) and ``tagged``
    (at-sign) lines.

    ``file``/``csv``: ``id timestamp temperature`` with the id kept as text and
    the timestamp a base-10 integer.  ``tagged``: ``id@code@temperature`` with
    an integer id, the code ignored and no timestamp.  The temperature must
    be a plain decimal number (``NaN``, ``n/a``, ``-`` and empty are invalid).
    """
    ch = F.col(channel_col)
    out = compute_once(lines, {"_f": _sensor_fields(ch, F.col(line_col))})
    f0, f1, f2 = field(F.col("_f"), 0), field(F.col("_f"), 1), field(F.col("_f"), 2)
    tagged = ch == F.lit("tagged")
    out = out.withColumns(
        {
            "_tag_id": strict_integer(f0, "int"),
            "timestamp": F.when(~tagged, strict_integer(f1, "bigint")),
            "temperature": strict_decimal_double(f2),
            "temperature_text": f2,
        }
    ).withColumn("id", F.when(tagged, F.when(F.col("_tag_id").isNotNull(), f0)).otherwise(f0))
    ok = (
        (F.size("_f") >= 3)
        & F.col("id").isNotNull()
        & F.col("temperature").isNotNull()
        & (tagged | F.col("timestamp").isNotNull())
    )
    return out.withColumn(VALID, F.coalesce(ok, F.lit(False))).drop("_f", "_tag_id")


def parse_order_messages(messages: DataFrame, value_col: str = "value", arrival_col: str = "arrival_ms") -> DataFrame:
    """Orders from a mixed topic: JSON objects (first non-space character
    ``{``) with ``user``, ``product``, ``amount`` and optional ``rowtime`` (epoch
    ms), or ``user@product@amount`` lines stamped with their arrival time.

    Quoted digits count as numbers in JSON; fractions never do.  A message
    lacking user, product or amount is invalid.
    """
    value = F.col(value_col)
    is_json = value.rlike(r"^ *\{")
    f = split_fields(value, "@")
    out = J.with_parsed(compute_once(messages, {"_json": is_json, "_f": f}), "_v", F.when(is_json, value))
    jv, jf = F.col("_v"), F.col("_f")
    out = out.withColumns(
        {
            "user": F.when(F.col("_json"), J.integer_at(jv, "$.user", "int")).otherwise(
                F.when(F.size(jf) >= 3, strict_integer(field(jf, 0), "int"))
            ),
            "product": F.when(F.col("_json"), J.string_at(jv, "$.product")).otherwise(
                F.when(F.size(jf) >= 3, field(jf, 1))
            ),
            "amount": F.when(F.col("_json"), J.integer_at(jv, "$.amount", "int")).otherwise(
                F.when(F.size(jf) >= 3, strict_integer(field(jf, 2), "int"))
            ),
            "rowtime": F.when(
                F.col("_json"), F.coalesce(J.integer_at(jv, "$.rowtime", "bigint"), F.col(arrival_col))
            ).otherwise(F.col(arrival_col)),
        }
    )
    ok = F.col("user").isNotNull() & F.col("product").isNotNull() & F.col("amount").isNotNull()
    return out.withColumn(VALID, F.coalesce(ok, F.lit(False))).drop("_json", "_v", "_f")
