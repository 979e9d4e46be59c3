"""Core operators against brute-force Python on small generated inputs,
with bucket sizes forced small so the cross-bucket logic is exercised."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.text import java_double_text, plain_decimal_text, split_fields
from eventlens.operators.changelog import apply_changelog, changelog_from_snapshots
from eventlens.operators.ordering import OrderBuckets, global_ordinal, prior_max, running_occurrence
from eventlens.operators.windows import (
    contending_panes,
    count_windows,
    pane_counts,
    session_aggregate,
)
from eventlens.plans.clickstream import hot_items

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    data = [(i * 3 + 7, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "pos long, k string, v long"), data


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_prior_max(spark, rows, width):
    df, data = _frame(spark, rows)
    got = {r["pos"]: r["m"] for r in prior_max(df, ["pos"], "v", "m", OrderBuckets(7, width, 1000)).collect()}
    seen = None
    for pos, _, v in data:
        assert got[pos] == seen
        if v is not None:
            seen = v if seen is None else max(seen, v)


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_global_ordinal(spark, rows, width):
    df, data = _frame(spark, rows)
    got = {r["pos"]: r["n"] for r in global_ordinal(df, ["pos"], "n", OrderBuckets(7, width, 1000)).collect()}
    assert got == {pos: i for i, (pos, _, _) in enumerate(data)}


@SETTINGS
@given(rows_strategy, st.integers(1, 7))
def test_running_occurrence_and_first_value(spark, rows, width):
    df, data = _frame(spark, rows)
    out = running_occurrence(df, ["k"], ["pos"], "n", OrderBuckets(7, width, 1000), first_of={"first_v": "v"})
    got = {r["pos"]: (r["n"], r["first_v"]) for r in out.collect()}
    counts, firsts = {}, {}
    for pos, k, v in data:
        counts[k] = counts.get(k, 0) + 1
        firsts.setdefault(k, v)
        assert got[pos] == (counts[k], firsts[k])


@SETTINGS
@given(rows_strategy, st.integers(1, 5))
def test_count_windows(spark, rows, size):
    df, data = _frame(spark, rows)
    out = count_windows(df, ["pos"], size, [F.sum("v").alias("s"), F.min("pos").alias("first")],
                        buckets=OrderBuckets(7, 4, 1000))
    got = sorted((r["window_no"], r["s"], r["first"]) for r in out.collect())
    want = []
    for b in range(len(data) // size):
        block = data[b * size:(b + 1) * size]
        vals = [v for _, _, v in block if v is not None]
        want.append((b, sum(vals) if vals else None, block[0][0]))
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 200), st.integers(0, 9)), max_size=40),
    st.sampled_from([1.0, 7.0, 30.0]),
)
def test_sessions_match_plain_session_window(spark, rows, bucket_s):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(k, base + dt.timedelta(seconds=t), a) for k, t, a in rows]
    df = spark.createDataFrame(data, "k int, t timestamp, a int")
    ours = session_aggregate(df, "t", ["k"], {"n": F.lit(1), "s": F.col("a")}, 12, bucket_s)
    plain = df.groupBy("k", F.session_window("t", "12 seconds").alias("session_window")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("a").alias("s")
    )
    assert sorted(map(tuple, ours.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1][0])) == sorted(
        map(tuple, plain.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1][0])
    )


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, -5, None]), st.integers(-40, 120)), max_size=60))
def test_hot_items_match_plain_counts(spark, rows):
    views = spark.createDataFrame([(k, t, "pv") for k, t in rows], "item_id long, ts long, behavior string")
    want = set()
    for start in range(-70, 130, 10):
        counts = Counter(k for k, t in rows if start <= t < start + 40)
        first = sorted(counts, key=lambda k: (-counts[k], k is not None, k or 0))[:2]
        want |= {((start + 40) * 1000, i, k, counts[k]) for i, k in enumerate(first, 1)}
    assert set(map(tuple, hot_items(views, 2, 40, 10).collect())) == want


def test_only_contending_panes_are_copied_into_windows(spark):
    """Two items are viewed all the time, a thousand others once each."""
    rows = [(i % 2, i) for i in range(1000)] + [(10 + i, i) for i in range(1000)]
    panes = pane_counts(spark.createDataFrame(rows, "item_id long, ts long"), "ts", ["item_id"], 10)
    assert panes.count() == 1200
    left = contending_panes(panes, "item_id", 2, 40, 10)
    assert {r.item_id for r in left.collect()} == {0, 1} and left.count() == 200


def test_changelog_round_trip(spark):
    snaps = spark.createDataFrame(
        [(0, "x", 1), (1, "x", 2), (1, "y", 1), (2, "y", 1), (3, "y", 5), (3, "z", 1)],
        "batch int, k string, v int",
    )
    log = changelog_from_snapshots(snaps)
    for b in range(4):
        rebuilt = sorted(tuple(r) for r in apply_changelog(log, upto=b).collect())
        assert rebuilt == sorted(tuple(r)[1:] for r in snaps.where(F.col("batch") == b).collect())


def test_split_fields_follows_java_rules(spark):
    lines = ["a  b  ", " a", "", "  ", "a,b", "x\r "]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "l string").select(
        split_fields(F.col("l"), " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a,b"], ["x\r"]]


def test_number_texts(spark):
    df = spark.createDataFrame([(20.0, "1.500000"), (-3.25, "0.000000"), (1e-3, None)], "d double, s string")
    got = df.select(java_double_text("d"), plain_decimal_text(F.col("s").cast("decimal(20,6)"))).collect()
    assert [tuple(r) for r in got] == [("20.0", "1.5"), ("-3.25", "0"), ("0.001", None)]


def test_error_modes(spark):
    import pytest

    from eventlens.operators.ingest import handle_invalid, parse_behavior_lines

    # Made-up clickstream lines for the test: one good, one with a bad number.
    lines = spark.createDataFrame([(1, "1,2,3,pv,10"), (2, "1,x,3,pv,10")], "line_no long, line string")
    parsed = parse_behavior_lines(lines)
    assert handle_invalid(parsed, "keep", "line").count() == 2
    assert [r["line_no"] for r in handle_invalid(parsed, "drop", "line").collect()] == [1]
    with pytest.raises(Exception, match="invalid input: 1,x,3,pv,10"):
        handle_invalid(parsed, "fail", "line").collect()
    assert handle_invalid(parse_behavior_lines(lines.where("line_no = 1")), "fail", "line").count() == 1


def test_sparse_positions_get_balanced_buckets(spark):
    from eventlens.operators.ordering import BUCKET, _with_bucket, plan_buckets

    # Two far-apart clusters: equal widths would put every row in the first
    # and last bucket.
    positions = list(range(2000)) + [10**12 + i for i in range(2000)]
    df = spark.createDataFrame([(p, p % 97) for p in positions], "pos long, v long")
    buckets = plan_buckets(df, "pos", rows_per_bucket=500, min_buckets=1)
    assert buckets.cells is not None
    sizes = [r["n"] for r in _with_bucket(df, ["pos"], buckets).groupBy(BUCKET).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * 500
    got = {r["pos"]: r["m"] for r in prior_max(df, ["pos"], "v", "m", buckets).collect()}
    seen = None
    for p in positions:
        assert got[p] == seen
        v = p % 97
        seen = v if seen is None else max(seen, v)
    ords = {r["pos"]: r["n"] for r in global_ordinal(df, ["pos"], "n", buckets).collect()}
    assert ords == {p: i for i, p in enumerate(positions)}


def test_sparse_buckets_hold_rows_that_arrive_after_planning(spark):
    from eventlens.operators.ordering import plan_buckets

    planned = list(range(2000)) + [10**12 + i for i in range(2000)]
    # Between the planned clusters, inside them, before and far behind them.
    later = [-5, 2001, 5 * 10**11, 5 * 10**11 + 7, 10**12 - 3, 10**12 + 2500, 9 * 10**15]
    buckets = plan_buckets(spark.createDataFrame([(p,) for p in planned], "pos long"), "pos", 500, min_buckets=1)
    positions = sorted(planned + later)
    df = spark.createDataFrame([(p, p % 3, p % 97) for p in positions], "pos long, k long, v long")
    ordinals = {r["pos"]: r["n"] for r in global_ordinal(df, ["pos"], "n", buckets).collect()}
    assert ordinals == {p: i for i, p in enumerate(positions)}
    highest = {r["pos"]: r["m"] for r in prior_max(df, ["pos"], "v", "m", buckets).collect()}
    assert highest == {p: max((q % 97 for q in positions[max(0, i - 200):i]), default=None) for i, p in enumerate(positions)}
    counts = {r["pos"]: r["n"] for r in running_occurrence(df, ["k"], ["pos"], "n", buckets).collect()}
    seen = {}
    for p in positions:
        seen[p % 3] = seen.get(p % 3, 0) + 1
        assert counts[p] == seen[p % 3]
    assert len(counts) == len(positions)


def test_times_out_of_range_give_null(spark):
    from eventlens.functions.time import day_start, epoch_ms_to_second_timestamp, epoch_to_timestamp, lenient_timestamp

    df = spark.createDataFrame([(99999999999999999,), (-(2**63),), (1500,)], "x long")
    text = F.col("x").cast("string")
    got = df.select(
        epoch_to_timestamp("x", "s"), epoch_to_timestamp("x", "ms"), lenient_timestamp(text),
        epoch_ms_to_second_timestamp("x"), day_start("x"),
    ).collect()
    assert [[v is None for v in row] for row in got] == [[True] * 5, [True] * 5, [False] * 5]


@pytest.mark.parametrize("size, slide", [(5, 2), (4, 4), (2, 5), (3, 1)])
def test_sliding_count_windows(spark, size, slide):
    df = spark.range(23).withColumnRenamed("id", "pos")
    out = count_windows(df, ["pos"], size, [F.sum("pos").alias("s")], slide=slide)
    got = {r["window_no"]: r["s"] for r in out.collect()}
    assert got == {n: sum(range(max(0, (n + 1) * slide - size), (n + 1) * slide)) for n in range(23 // slide)}
