"""Lenient JSON access on top of Spark's VARIANT type.

Messages are parsed once with ``try_parse_json`` (malformed text becomes
NULL).  Typed reads go through the value's text so that the rules stay
strict and explicit: an integer field accepts a JSON integer or a string of
digits, never a fraction; a decimal field keeps every digit the message
carried.  Records whose key spelling varies (``RegisterId`` or
``REGISTER_ID``) are read through a map whose keys are normalised by
lower-casing and removing underscores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import INTEGER_PATTERN
from eventlens.operators.columns import compute_once

# Stands behind a parsed text to show that the text ended where its value did.
_END = "~end~"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is not JSON.

    The parser stops after the first value and ignores what follows it.  Text
    with anything after its value is told apart by wrapping it: only a single
    value can stand both in an array and in an object.
    """
    text = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.value", "variant"))


def with_parsed(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Add ``name``: JSON text as VARIANT, or NULL when the text is not one
    JSON value (see :func:`parse`), parsing each text once.  A key that an
    object repeats has its last value."""
    text = _col(text)
    conf = df.sparkSession.conf
    before = conf.get(_REPEATED_KEYS)
    # Spark takes this setting over when it builds the expression.
    conf.set(_REPEATED_KEYS, "true")
    try:
        closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
        out = compute_once(df, {"_closed": F.when(~text.contains(_END), closed)})
        whole = F.try_variant_get("_closed", "$[1]", "string") == _END
        value = F.when(text.contains(_END), parse(text)).when(whole, F.try_variant_get("_closed", "$[0]", "variant"))
        return compute_once(out, {name: value}).drop("_closed")
    finally:
        conf.set(_REPEATED_KEYS, before)


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as written, numbers in their
    JSON spelling, objects and arrays as JSON; NULL when absent or null."""
    return F.try_variant_get(v, path, "string")


def integer_text(text: Column, type_name: str = "bigint") -> Column:
    """Digits (optionally signed) as an integer type, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def integer_at(v: Column, path: str, type_name: str = "bigint") -> Column:
    """An integer field; quoted digits count, fractions do not."""
    return integer_text(text_at(v, path), type_name)


def string_at(v: Column, path: str) -> Column:
    return text_at(v, path)


def array_at(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL if it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def normalise_key(k: Column) -> Column:
    """Key spelling used for matching: lower case, underscores removed."""
    return F.lower(F.replace(k, F.lit("_"), F.lit("")))


def normalised_entries(record: Column) -> Column:
    """Entries of a JSON object as ``array<struct<key, value>>`` with keys
    normalised (lower case, no underscores) and sorted by key; values keep
    their JSON text (numbers are not rounded)."""
    entries = F.map_entries(F.try_variant_get(record, "$", "map<string,string>"))
    normalised = F.transform(
        entries, lambda e: F.struct(normalise_key(e["key"]).alias("key"), e["value"].alias("value"))
    )
    return F.array_sort(normalised)


def entries_map(sorted_entries: Column) -> Column:
    """Map of :func:`normalised_entries`; when two keys of one record
    normalise to the same name, the first one in key order wins instead of
    raising a duplicate-key error.  Pass a column (not an expression) so the
    sorted entries are not recomputed per element."""
    unique = F.filter(
        sorted_entries,
        lambda e, i: (i == 0) | (e["key"] != F.get(sorted_entries, i - 1)["key"]),
    )
    return F.map_from_entries(unique)


def record_text(record_map: Column, name: str) -> Column:
    """Field ``name`` (any spelling) of an :func:`entries_map` map."""
    return F.try_element_at(record_map, F.lit(name.lower().replace("_", "")))
