"""Small hand-built inputs with known answers: window edges, ties, repeats,
NULLs and late rows, run through the jobs exactly as the tables are."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from eventlens.plans import clickstream, hospital, orders, sensors

T = 1512057600


def _table(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


@pytest.fixture()
def sensor_base(spark, scratch):
    # Made-up sensor readings: two out of time order, two identical, one at exactly 20.
    lines = [
        "1 156632345 32.1",
        "1 156632295 45.1",
        "2 153333445 51.2",
        "2 153333445 51.2",
        "3 157777445 12.1",
        "4 157777995 10.1",
        "5 157777999 20",
    ]
    _table(spark, scratch, "sensor_lines", [(i + 1, "file", 1000 * i, l) for i, l in enumerate(lines)],
           "line_no long, channel string, arrival_ms long, line string")
    return scratch


def test_sensor_fold_and_split(spark, sensor_base):
    fold = {r["line_no"]: r["timestamp"] for r in sensors.sensor_rolling_reduce(spark, sensor_base).collect()}
    assert fold == {1: 156632345, 2: 156632346, 3: 153333445, 4: 153333446, 5: 157777445, 6: 157777995,
                    7: 157777999}
    tags = {r["line_no"]: r["tag"] for r in sensors.sensor_high_low_split(spark, sensor_base).collect()}
    assert tags == {1: "high", 2: "high", 3: "high", 4: "high", 5: "low", 6: "low", 7: "low"}
    topic = {r["line_no"]: r["value"] for r in sensors.sensor_to_topic(spark, sensor_base).collect()}
    assert topic[7] == "5-20.0" and topic[1] == "1-32.1"


@pytest.fixture()
def click_base(spark, scratch):
    rows = [
        (1, 665, 1001, "pv", T),
        (2, 266, 1000, "fav", T),
        (1, 665, 1001, "pv", T + 2),
        (2, 266, 1000, "cart", T + 3),
        (2, 267, 1000, "pv", T + 4),
        (1, 666, 1001, "buy", T + 8),
        (1, 668, 1001, "pv", T + 9),
        (1, 669, 1001, "pv", 15120576012),
    ]
    _table(spark, scratch, "user_behavior", rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    lines = ["user_id,item_id,category_id,behavior,timestamp"] + [",".join(map(str, r)) for r in rows]
    _table(spark, scratch, "behavior_lines", list(enumerate(lines)), "line_no long, line string")
    return scratch


def test_clickstream_counts_and_windows(spark, click_base):
    assert [tuple(r) for r in clickstream.category_top2_ranked(spark, click_base).orderBy("rownum").collect()] == [
        (1, 1001, 5), (2, 1000, 3)
    ]
    views = {r["item_id"]: r["views"] for r in clickstream.item_page_views(spark, click_base).collect()}
    assert views == {665: 2, 267: 1, 668: 1, 669: 1}
    hop = {(r["item_id"], int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp())): r["cnt"]
           for r in clickstream.item_hopping_counts(spark, click_base).collect()}
    assert len(hop) == 12
    for start in (T - 15, T):
        assert [hop[(i, start)] for i in (266, 665, 267, 666, 668)] == [2, 2, 1, 1, 1]
    assert {s for (i, s) in hop if i == 669} == {15120575985, 15120576000}
    gap = {(r["item_id"], r["window_end_ms"]): r["cnt"]
           for r in clickstream.item_gapped_window_counts(spark, click_base).collect()}
    assert gap == {(266, 1512057605000): 2, (665, 1512057605000): 2, (267, 1512057605000): 1,
                   (669, 15120576015000): 1}


@pytest.fixture()
def order_base(spark, scratch):
    # Made-up orders on window edges, as JSON messages carrying their own time.
    rows = [(1, "a", 3, 1000), (1, "a", 4, 9999), (1, "a", 5, 10000), (2, "b", 7, 11000), (1, "a", 6, 22000),
            (1, "a", 1, 34001)]
    msgs = [(i, 50_000, json.dumps({"user": u, "product": p, "amount": a, "rowtime": t}))
            for i, (u, p, a, t) in enumerate(rows)]
    _table(spark, scratch, "order_messages", msgs, "msg_offset long, arrival_ms long, value string")
    return scratch


def _sums(df, col="window_start"):
    return {(r["user"], r[col].replace(tzinfo=dt.timezone.utc).timestamp()): r["amount_sum"] for r in df.collect()}


def test_order_windows_and_sessions(spark, order_base):
    assert _sums(orders.order_tumbling_sums(spark, order_base)) == {
        (1, 0): 3, (1, 8): 4, (1, 10): 5, (1, 22): 6, (1, 34): 1, (2, 10): 7
    }
    assert _sums(orders.order_hopping_sums(spark, order_base)) == {
        (1, -5): 3, (1, 0): 7, (1, 5): 9, (1, 10): 5, (1, 15): 6, (1, 20): 6, (1, 25): 1, (1, 30): 1,
        (2, 5): 7, (2, 10): 7,
    }
    sessions = {
        (r["user"], r["session_start"].replace(tzinfo=dt.timezone.utc).timestamp(),
         r["session_end"].replace(tzinfo=dt.timezone.utc).timestamp()): r["amount_sum"]
        for r in orders.order_session_sums(spark, order_base).collect()
    }
    assert sessions == {(1, 1.0, 34.0): 18, (1, 34.001, 46.001): 1, (2, 11.0, 23.0): 7}


def test_kpi_envelope(spark, scratch):
    # Made-up hospital envelopes: mixed key spellings, a quoted amount, a
    # repeat, an unknown type, an empty array and a missing array.
    settle = {"input": {"type": 399303919}, "message": {"SETTLEMENT": [
        {"settlementSelfPayingAmount": 10.25},
        {"SETTLEMENT_SELF_PAYING_AMOUNT": "4.75", "isDel": 1},
        {"settlementId": 3},
    ]}}
    msgs = [
        json.dumps(settle),
        json.dumps(settle),
        json.dumps({"input": {"type": 5}, "message": {"X": [1, 2]}}),
        json.dumps({"input": {"type": "376582"}, "message": {"ODS_CLINICAL_HERB_RECIPE": []}}),
        json.dumps({"input": {"type": 376749}, "message": {}}),
        '{"input": {"type": 3767',
    ]
    _table(spark, scratch, "his_envelopes", [(i, 0, m) for i, m in enumerate(msgs)],
           "msg_offset long, arrival_ms long, value string")
    assert [tuple(r) for r in hospital.charge_kpi(spark, scratch).collect()] == [(6, Decimal("30.000000"))]
    assert [tuple(r) for r in hospital.registration_kpi(spark, scratch).collect()] == [(0,)]
    assert [tuple(r) for r in hospital.prescription_kpi(spark, scratch).collect()] == [(0, None)]
    reasons = {r["msg_offset"]: r["reason"] for r in hospital.envelope_quarantine(spark, scratch).collect()}
    assert reasons == {4: "no_array", 5: "not_json"}
    fields = {(r["key"], r["field"]): r["value"] for r in hospital.kpi_hash_fields(spark, scratch).collect()}
    assert fields == {("chargeIndex", "count"): "6", ("chargeIndex", "sum"): "30"}
    latest = [tuple(r) for r in hospital.settlement_latest_upsert(spark, scratch).collect()]
    assert latest == [(Decimal(3), 1, None, None, None)]
