"""The Avro student topic decoded into typed rows."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.declare import TableSpec, declare_table_split, topic_source

# Avro record schema of a student message.
STUDENT_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Student",
        "fields": [
            {"name": "id", "type": "int"},
            {"name": "name", "type": "string"},
            {"name": "age", "type": "int"},
            {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        ],
    }
)


def student_spec(base: str) -> TableSpec:
    """The student topic declared with its Avro schema and a 60 s watermark
    on ``timestamp``."""
    return TableSpec(
        name="students",
        source=topic_source(base, "student_avro"),
        fmt="avro",
        columns={"id": "int", "name": "string", "age": "int", "timestamp": "timestamp"},
        watermark=("timestamp", "60 seconds"),
        keep=("msg_offset",),
        avro_schema=STUDENT_SCHEMA,
    )


def student_avro_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every decodable student message."""
    good, _ = declare_table_split(spark, student_spec(base))
    return good.select("msg_offset", "id", "name", "age", "timestamp")


def student_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose payload is not exactly one student record."""
    _, bad = declare_table_split(spark, student_spec(base))
    return bad
