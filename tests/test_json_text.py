"""What counts as one JSON value, and seconds before 1970."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions import json, time


def test_text_after_the_value_is_not_json(spark):
    """The texts are made up, most of them deliberately broken."""
    good = ['{"a":1}', ' {"a": [1, 2]} ', "[1]", "1", '"x"']
    bad = ['{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},"b":2', "1, 2", '{"a":1}]', '{"a":', "", "junk"]
    end = ['{"a":"~end~"}', '["~end~"]']
    bad_end = ['1,"~end~"] junk', '1,"~end~"', '"~end~" junk', ',"~end~"']
    df = spark.createDataFrame([(t,) for t in good + bad + end + bad_end], "t string")
    got = {r.t for r in df.where(json.parse("t").isNotNull()).collect()}
    assert got == {*good, *end}
    got = {r.t for r in json.with_parsed(df, "v", "t").where("v is not null").collect()}
    assert got == {*good, *end}


def test_repeated_key_has_its_last_value(spark):
    """Made-up objects; the session's own setting stays as it is."""
    df = spark.createDataFrame([('{"a":1,"b":{"c":2,"c":3},"a":4}',), ('{"a":1,"a":2} junk',), (None,)], "t string")
    rows = json.with_parsed(df, "v", "t").select(json.text_at(F.col("v"), "$.a"), json.text_at(F.col("v"), "$.b.c")).collect()
    assert list(map(tuple, rows)) == [("4", "3"), (None, None), (None, None)]
    assert df.select(F.try_parse_json("t").isNull()).first()[0]


def test_milliseconds_are_truncated_towards_1970(spark):
    df = spark.createDataFrame([(-1500,), (1500,), (-1000,)], "ms long")
    got = [r[0] for r in df.select(F.unix_seconds(time.epoch_ms_to_second_timestamp("ms"))).collect()]
    assert got == [-1, 1, -1]
