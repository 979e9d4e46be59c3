"""Windowed streams emit each window once and resume without repeats;
quarantine writers and count windows behave the same on streams and batch."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlens.operators.event_time import ascending_watermark, with_arrival_time, with_event_time
from eventlens.operators.ingest import parse_behavior_lines, parse_order_messages, split_valid
from eventlens.operators.windows import window_aggregate
from eventlens.plans import clickstream, orders, sensors
from eventlens.sinks.writers import to_append, write_with_quarantine
from eventlens.sinks.commits import TableSet
from eventlens.sources.tables import read_csv, read_table, read_table_stream, register_view
from eventlens.streaming.stateful import count_windows_stream

from .conftest import rows_of_spark
from .test_streaming import hide, run_available, split_topic


def test_late_rows_fixture_on_a_stream(spark, scratch):
    """Five micro-batches with event seconds [1, 2], [30], [3], [40], [4],
    10 s windows, 2 s delay: the first window holds 1, 2 and 3; 4 is late."""
    folder = Path(scratch) / "events.parquet"
    folder.mkdir()
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for i, secs in enumerate([[1, 2], [30], [3], [40], [4]]):
        rows = [(i * 10 + j, base + dt.timedelta(seconds=s)) for j, s in enumerate(secs)]
        part = folder / f"part-{i}"
        spark.createDataFrame(rows, "seq long, t timestamp").coalesce(1).write.parquet(str(part))
        # The file source takes files in modification-time order; make it the arrival order.
        for f in part.iterdir():
            os.utime(f, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    stream = spark.readStream.schema("seq long, t timestamp").option("maxFilesPerTrigger", 1).parquet(
        str(folder / "part-*")
    )
    counts = window_aggregate(stream, "t", [], [F.count(F.lit(1)).alias("n")], 10, lateness=(["seq"], 2))
    q = to_append(counts, "parquet", f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True})
    q.awaitTermination()
    got = [(r["window"]["start"], r["n"]) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert got == [(base.replace(tzinfo=None), 3)]


def test_order_windows_emitted_once_across_restart(spark, sf01, scratch):
    files = split_topic(sf01, "order_messages", "msg_offset", scratch, 6)

    def sums():
        good, _ = split_valid(parse_order_messages(read_table_stream(spark, scratch, "order_messages", 1)))
        timed = good.withColumn("event_time", F.timestamp_millis("rowtime"))
        return orders.windowed_amounts(timed, 2, None, 2)

    show = hide(files[3:])
    run_available(sums(), f"{scratch}/out", f"{scratch}/ckpt")
    show()
    run_available(sums(), f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    keys = ["user", "product", "window_start"]
    assert got.count() == got.select(*keys).distinct().count() > 0
    batch = {tuple(r[:3]): r[3] for r in orders.order_tumbling_sums(spark, sf01).collect()}
    # The stream's watermark moves once per micro-batch, so it keeps at
    # least the rows the per-row replay keeps; every emitted window is known.
    for r in got.collect():
        assert r["amount_sum"] >= batch.get(tuple(r[:3]), 0)


def test_quarantine_batch_and_stream(spark, sf01, scratch):
    parsed = parse_behavior_lines(read_table(spark, sf01, "behavior_lines", ["line_no", "line"]))
    good_cols = ["line_no", "user_id", "item_id", "category_id", "behavior", "ts"]
    write_with_quarantine(parsed, good_cols, ["line_no", "line"], f"{scratch}/good", f"{scratch}/bad")
    want_good = clickstream.behavior_ingest(spark, sf01).select("line_no")
    want_bad = clickstream.behavior_bad_lines(spark, sf01)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/good").select("line_no")) == rows_of_spark(want_good)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/bad")) == rows_of_spark(want_bad)

    files = split_topic(sf01, "behavior_lines", "line_no", f"{scratch}/topic", 3)
    show = hide(files[1:])
    for restart in range(2):
        stream = parse_behavior_lines(read_table_stream(spark, f"{scratch}/topic", "behavior_lines", 1))
        q = write_with_quarantine(
            stream, good_cols, ["line_no", "line"], f"{scratch}/sgood", f"{scratch}/sbad", f"{scratch}/ckpt"
        )
        q.processAllAvailable()
        q.stop()
        if restart == 0:
            show()
    assert rows_of_spark(spark.read.parquet(f"{scratch}/sbad").drop("batch_id")) == rows_of_spark(want_bad)
    sgood = spark.read.parquet(f"{scratch}/sgood")
    assert sgood.count() == sgood.select("line_no").distinct().count() == want_good.count()


def test_count_windows_stream_equals_batch(spark, sf01, scratch):
    split_topic(sf01, "sensor_lines", "line_no", scratch, 3)
    raw = read_table_stream(spark, scratch, "sensor_lines", 1).where(F.col("channel") == "csv")
    from eventlens.functions.text import field, split_fields, strict_integer

    lead = raw.select("line_no", strict_integer(field(split_fields(F.col("line"), ","), 0), "int").alias("lead"))
    out = count_windows_stream(lead.where(F.col("lead").isNotNull()), "line_no", "lead", 100)
    run_available(out, f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out").select(
        "window_no", F.col("first").alias("first_line_no"), F.col("last").alias("last_line_no"),
        F.col("total").alias("id_sum"),
    )
    assert rows_of_spark(got) == rows_of_spark(sensors.sensor_count_windows(spark, sf01))


def test_time_helpers_and_csv_reader(spark, scratch):
    df = spark.createDataFrame([(1512057604999, 1512057604)], "ms long, s long")
    out = with_event_time(with_event_time(df, "ms", "ms", "t_ms"), "s", "s", "t_s")
    r = out.collect()[0]
    assert r["t_ms"].microsecond == 999000 and r["t_s"].second == 4
    assert with_arrival_time(df).schema["arrival_time"].dataType.simpleString() == "timestamp"
    assert ascending_watermark(spark.readStream.format("rate").load(), "timestamp").isStreaming
    # A made-up CSV export for the test.
    path = Path(scratch) / "m.csv"
    path.write_text('id,phone,name\nM1,555,"Doe, ""J"""\nM2,,Ann\n')
    rows = read_csv(spark, str(path), columns=[0, "name"]).collect()
    assert [tuple(r) for r in rows] == [("M1", 'Doe, "J"'), ("M2", "Ann")]
    view = register_view(read_csv(spark, str(path)), "members_csv", {"phone": "tel"})
    assert "tel" in view.columns and spark.table("members_csv").count() == 2


def test_job_starters_run_to_completion(spark, sf01, scratch):
    from eventlens.plans import words
    from eventlens.streaming import jobs

    for name, col in [("order_messages", "msg_offset"), ("behavior_lines", "line_no"), ("text_lines", "line_no"),
                      ("sensor_lines", "line_no")]:
        split_topic(sf01, name, col, scratch, 2)
    once = {"availableNow": True}
    for q in jobs.order_window_sums(spark, scratch, f"{scratch}/ow", f"{scratch}/oq", trigger=once):
        q.awaitTermination()
    bad = spark.read.parquet(f"{scratch}/oq")
    assert rows_of_spark(bad) == rows_of_spark(orders.order_bad_messages(spark, sf01))
    assert spark.read.parquet(f"{scratch}/ow").count() > 0
    q = jobs.behavior_ingest(spark, scratch, f"{scratch}/bi", f"{scratch}/bq")
    q.processAllAvailable()
    q.stop()
    good = spark.read.parquet(f"{scratch}/bi").drop("batch_id")
    assert rows_of_spark(good) == rows_of_spark(clickstream.behavior_ingest(spark, sf01))
    jobs.running_word_count(spark, scratch, f"{scratch}/wc", once).awaitTermination()
    got = TableSet(spark, f"{scratch}/wc").read("rows")
    assert rows_of_spark(got) == rows_of_spark(words.running_word_count(spark, sf01))
    jobs.sensor_rolling_reduce(spark, scratch, f"{scratch}/sr", once).awaitTermination()
    got = TableSet(spark, f"{scratch}/sr").read("rows")
    assert rows_of_spark(got) == rows_of_spark(sensors.sensor_rolling_reduce(spark, sf01))


def test_top_two_on_a_stream_flushes_when_the_window_closes(spark, scratch):
    from eventlens.streaming.stateful import top_values_stream

    folder = Path(scratch) / "temps.parquet"
    folder.mkdir()
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up readings: user 1 sends 5, 9 and 9 in the first 5 s window,
    # user 2 one value; later readings move the watermark past that window.
    batches = [[(1, 0, 5), (1, 1, 9), (2, 2, 5)], [(1, 3, 9), (3, 30, 1)], [(3, 60, 1)]]
    for i, rows in enumerate(batches):
        part = folder / f"part-{i}"
        data = [(u, base + dt.timedelta(seconds=s), t) for u, s, t in rows]
        spark.createDataFrame(data, "user_id long, ts timestamp, temperature long").coalesce(1).write.parquet(str(part))
        for f in part.iterdir():
            os.utime(f, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    stream = spark.readStream.schema("user_id long, ts timestamp, temperature long").option(
        "maxFilesPerTrigger", 1
    ).parquet(str(folder / "part-*"))
    w = F.window("ts", "5 seconds")
    windowed = stream.withWatermark("ts", "5 seconds").select(
        "user_id", "ts", w.start.alias("window_start"), w.end.alias("window_end"), "temperature"
    )
    out = top_values_stream(windowed, ["user_id", "window_start"], "temperature", "window_end")
    q = to_append(out, "parquet", f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True})
    q.awaitTermination()
    got = sorted((r["user_id"], r["rank"], r["temperature"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert (1, 1, 9) in got and (1, 2, 9) in got and (2, 1, 5) in got
    assert all(u != 1 or t == 9 for u, _, t in got)


def test_gapped_windows_on_a_stream(spark, scratch):
    from eventlens.operators.windows import gapped_window_aggregate

    T = 1512057600
    # Made-up clicks: three items in the window [T, T+5), two in the gap,
    # and a far later click that moves the watermark past the first window.
    rows = [(665, T), (266, T), (665, T + 2), (266, T + 3), (267, T + 4), (666, T + 8), (668, T + 9),
            (669, T + 400)]
    data = [(i, item, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for i, (item, t) in enumerate(rows)]
    folder = Path(scratch) / "clicks"
    spark.createDataFrame(data, "line_no long, item_id long, t timestamp").coalesce(1).write.parquet(str(folder))
    stream = spark.readStream.schema("line_no long, item_id long, t timestamp").parquet(str(folder))
    counts = gapped_window_aggregate(stream, "t", ["item_id"], [F.count(F.lit(1)).alias("cnt")], 5, 10,
                                     lateness=(["line_no"], 1))
    q = to_append(counts, "parquet", f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True})
    q.awaitTermination()
    got = {(r["item_id"], r["window_end_ms"]): r["cnt"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    end = (T + 5) * 1000
    assert got == {(266, end): 2, (665, end): 2, (267, end): 1}


@pytest.mark.parametrize("size, slide", [(30, 15), (5, 10)])
def test_item_window_job_resumes_and_emits_each_window_once(spark, sf01, scratch, size, slide):
    from eventlens.streaming import jobs

    files = split_topic(sf01, "behavior_lines", "line_no", scratch, 4)

    def run():
        started = jobs.item_window_counts(
            spark, scratch, f"{scratch}/out", f"{scratch}/bad", size, slide, trigger={"availableNow": True}
        )
        for query in started:
            query.awaitTermination()

    show = hide(files[2:])
    run()
    show()
    run()
    counts = spark.read.parquet(f"{scratch}/out")
    assert counts.count() == counts.select("item_id", "window_end_ms").distinct().count() > 0
    assert counts.where(f"window_end_ms - window_start_ms <> {size * 1000} or window_start_ms % {slide * 1000} <> 0").count() == 0
    bad = rows_of_spark(spark.read.parquet(f"{scratch}/bad"))
    assert bad == rows_of_spark(clickstream.behavior_bad_lines(spark, sf01))


def test_ingest_jobs_write_typed_and_quarantined_rows(spark, sf01, scratch):
    from eventlens.operators import envelopes
    from eventlens.plans import hospital
    from eventlens.streaming import jobs

    for name, col in [("sensor_lines", "line_no"), ("order_messages", "msg_offset"), ("his_envelopes", "msg_offset")]:
        split_topic(sf01, name, col, scratch, 2)
    cases = [
        (jobs.sensor_ingest, sensors.sensor_ingest, sensors.sensor_bad_lines),
        (jobs.order_ingest, orders.order_ingest, orders.order_bad_messages),
    ]
    for i, (job, good, bad) in enumerate(cases):
        query = job(spark, scratch, f"{scratch}/good{i}", f"{scratch}/bad{i}")
        query.processAllAvailable()
        query.stop()
        for path, want in [(f"{scratch}/good{i}", good(spark, sf01)), (f"{scratch}/bad{i}", bad(spark, sf01))]:
            assert rows_of_spark(spark.read.parquet(path).select(*want.columns)) == rows_of_spark(want)
    once = {"availableNow": True}
    for query in jobs.hospital_records(
        spark, scratch, envelopes.SETTLEMENT, f"{scratch}/records", f"{scratch}/reasons", once
    ):
        query.awaitTermination()
    want = hospital.unnest_settlements(spark, sf01)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/records").select(*want.columns)) == rows_of_spark(want)
    reasons = spark.read.parquet(f"{scratch}/reasons").select("msg_offset", "reason")
    assert rows_of_spark(reasons) == rows_of_spark(hospital.envelope_quarantine(spark, sf01))


def test_copied_topic_starts_at_an_offset_and_resumes(spark, sf01, scratch):
    from eventlens.plans import hospital
    from eventlens.streaming import jobs

    files = split_topic(sf01, "his_envelopes", "msg_offset", scratch, 4)
    show = hide(files[2:])
    for go_on in (show, None):
        jobs.copy_topic(
            spark, scratch, "his_envelopes", f"{scratch}/copy", 100, trigger={"availableNow": True}
        ).awaitTermination()
        if go_on:
            go_on()
    want = hospital.topic_read_from_offset(spark, sf01, 100)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/copy")) == rows_of_spark(want)
