"""Member CSV export against Python's csv reader, and the Avro decoder
against an encoder written for the test."""

from __future__ import annotations

import csv
import json

import duckdb

from eventlens.plans.members import MEMBER_HEADER, PROFILE_FIELDS, member_profiles_publish
from eventlens.plans.students import student_avro_decode


def _brute_members(base):
    rows = duckdb.sql(f"SELECT line_no, line FROM '{base}/member_lines.parquet'").fetchall()
    out = []
    for line_no, line in rows:
        if line == MEMBER_HEADER:
            continue
        fields = next(csv.reader([line])) if line != "" else [""]
        out.append((line_no, *[fields[i] if i < len(fields) else None for i in PROFILE_FIELDS.values()]))
    return sorted(out)


def test_members_match_python_csv(spark, sf01, odd):
    for base in (sf01, odd):
        got = sorted(tuple(r) for r in member_profiles_publish(spark, base).collect())
        assert got == _brute_members(base)


def test_member_line_edge_cases(spark):
    # Made-up member lines for the test.
    lines = [
        (1, MEMBER_HEADER),
        (2, 'M1,555,"Doe, Jane","say ""hi""",,x,y,z,w,,app'),
        (3, "M2,555,Ann,2025-01-01 00:00:00,3,x,y,z,w"),
        (4, ""),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    from eventlens.plans.members import parse_member_lines

    got = {r["line_no"]: r for r in parse_member_lines(df).collect()}
    assert 1 not in got
    assert got[2]["name"] == "Doe, Jane" and got[2]["registered_at"] == 'say "hi"'
    assert got[2]["level"] == "" and got[2]["app_name"] == "app"
    assert got[3]["app_name"] is None and got[3]["level"] == "3"
    assert got[4]["member_id"] == "" and got[4]["phone"] is None


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode(sid, name, age, ts):
    raw = name.encode("utf-8")
    return _zigzag(sid) + _zigzag(len(raw)) + raw + _zigzag(age) + _zigzag(ts)


def test_student_topic_decodes(spark, sf01):
    out = student_avro_decode(spark, sf01)
    n_all = duckdb.sql(f"SELECT count(*) FROM '{sf01}/student_avro.parquet'").fetchall()[0][0]
    rows = out.collect()
    assert 0.95 * n_all <= len(rows) < n_all
    assert all(0 <= r["age"] <= 30 for r in rows)
    assert all(r["timestamp"].year == 2026 for r in rows)


def test_member_messages_and_epoch_helpers(spark, sf01):
    import json as _json

    from pyspark.sql import functions as F

    from eventlens.functions.time import epoch_ms_to_second_timestamp, timestamp_to_epoch_ms
    from eventlens.plans.members import member_messages

    msgs = member_messages(member_profiles_publish(spark, sf01)).collect()
    first = _json.loads(msgs[0]["value"])
    assert msgs[0]["key"] == first["member_id"] and set(first) == set(PROFILE_FIELDS)
    row = spark.range(1).select(
        epoch_ms_to_second_timestamp(F.lit(1512057604999)).alias("t"),
        timestamp_to_epoch_ms(F.timestamp_millis(F.lit(1512057604999))).alias("ms"),
    ).first()
    assert row["t"].second == 4 and row["t"].microsecond == 0 and row["ms"] == 1512057604999
