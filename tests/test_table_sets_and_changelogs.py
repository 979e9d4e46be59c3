"""Continuous jobs that keep several tables or a keyed list current: stopped at
any moment and fed in any order, they end with the batch job's result."""

from __future__ import annotations

import json
import random
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators import envelopes as E
from eventlens.operators.ordering import OrderBuckets, next_of_key
from eventlens.plans import clickstream, hospital, members, sensors, words
from eventlens.sinks.commits import TableSet
from eventlens.sources.tables import read_table
from eventlens.streaming import checkpoints, jobs
from eventlens.streaming.carried import KeyedTable
from eventlens.streaming.latest import change, current_entries

from .conftest import rows_of_spark
from .test_streaming import FileHashFactory, hide, read_hashes, split_topic

ALL = {"availableNow": True}


@pytest.fixture(autouse=True)
def own_checkpoints(monkeypatch, scratch):
    """Every test starts its queries from the beginning."""
    monkeypatch.setattr(checkpoints, "checkpoint_root", lambda spark: f"{scratch}/progress")


class Stop(Exception):
    """Stands for a job that is ended at an awkward moment."""


class Unwritable:
    @property
    def write(self):
        raise Stop


def run_until_done(start):
    """Start a query again after each stop; how often it stopped."""
    for stops in range(10):
        try:
            start().awaitTermination()
            return stops
        except Exception as error:
            if "Stop" not in str(error):
                raise
    raise AssertionError("never finished")


def test_hospital_tables_survive_stops(spark, odd, scratch, monkeypatch):
    split_topic(odd, "his_envelopes", "msg_offset", scratch, 4)
    append, stopped = TableSet.append, set()

    def stopping(self, tables, batch_id):
        """Stop once between two tables and once right after the commit."""
        if batch_id == 1 and "between" not in stopped:
            stopped.add("between")
            tables = {**tables, "prescriptions": Unwritable()}
        done = append(self, tables, batch_id)
        if batch_id == 2 and "after" not in stopped:
            stopped.add("after")
            raise Stop
        return done

    monkeypatch.setattr(TableSet, "append", stopping)
    out = f"{scratch}/tables"
    start = lambda: jobs.hospital_tables(spark, scratch, out, trigger=ALL, max_files_per_trigger=1)
    assert run_until_done(start) == 2
    assert run_until_done(start) == 0

    loaded, topic = TableSet(spark, out), read_table(spark, odd, "his_envelopes")
    for code, name in jobs.HOSPITAL_TABLES.items():
        assert rows_of_spark(loaded.read(name)) == rows_of_spark(E.typed_records(topic, code))
    monkeypatch.undo()
    assert rows_of_spark(loaded.read("ledger")) == rows_of_spark(hospital.hospital_tables_load(spark, odd))
    bad = loaded.read("quarantine").join(topic.select("msg_offset", F.col("value").alias("sent")), "msg_offset")
    assert bad.where("value = sent").count() == hospital.envelope_quarantine(spark, odd).count() > 0


def test_table_set_shows_committed_batches_only(spark, scratch):
    tables = TableSet(spark, f"{scratch}/set")
    some = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert tables.commits().count() == 0
    with pytest.raises(Stop):
        tables.append({"a": some(1), "b": Unwritable()}, 0)
    assert tables.read("a").count() == 0
    assert tables.append({"a": some(1), "b": some(1, 2)}, 0) and tables.append({"a": some(), "b": some(3)}, 1)
    assert not tables.append({"a": some(9), "b": some(9)}, 1)
    assert [sorted(r.id for r in tables.read(name).collect()) for name in "ab"] == [[1], [1, 2, 3]]
    assert [r.id for r in tables.read("b", [1]).collect()] == [3]


def in_any_order(base: str, name: str, dest: str, parts: int = 3) -> None:
    """Copy a table into files that each hold rows from all over it."""
    folder = Path(dest) / f"{name}.parquet"
    folder.mkdir()
    for part in range(parts):
        duckdb.sql(
            f"COPY (SELECT t.* FROM '{base}/{name}.parquet' t WHERE hash(t) % {parts} = {part} ORDER BY hash(t)) "
            f"TO '{folder}/{part}.parquet' (FORMAT parquet)"
        )


def test_abandoned_carts_stay_current_with_late_rows(spark, odd, scratch):
    in_any_order(odd, "user_behavior", scratch)
    out = f"{scratch}/carts"
    jobs.abandoned_carts(spark, scratch, out, trigger=ALL, max_files_per_trigger=1).awaitTermination()
    changes = spark.read.parquet(out)
    assert changes.where("not is_add").count() > 0
    assert rows_of_spark(current_entries(changes)) == rows_of_spark(clickstream.abandoned_carts(spark, odd))


def corrected_records(dest: str) -> None:
    """Made-up hospital messages with many versions of few records: amounts and
    hospitals that change, deletions, returns and missing fields."""
    draw = random.Random(9)
    messages = []
    for offset in range(300):
        code = draw.choice(list(E.ROUTES))
        record = {
            E.VERSIONED[code][0]: draw.choice([1, 2, "3", 4, 5, None]), "hospitalSoid": draw.choice([7, 8, None]),
            "ts": 86_400_000 * draw.choice([1, 2]) + offset, "isDel": draw.choice([0, 0, 1, None]),
            E.VERSIONED[code][1] or "x": draw.choice([1.25, "-3.1234567", None, "n/a"]),
        }
        value = json.dumps({"input": {"type": code}, "message": {E.ROUTES[code]: [record, record | {"ts": None}][: draw.choice([1, 1, 2])]}})
        messages.append((offset, offset, value))
    draw.shuffle(messages)
    folder = Path(dest) / "his_envelopes.parquet"
    folder.mkdir()
    for part in range(3):
        columns = zip(*messages[part::3])
        pq.write_table(pa.table(dict(zip(("msg_offset", "arrival_ms", "value"), map(list, columns)))), folder / f"{part}.parquet")


def test_daily_close_takes_old_versions_back(spark, scratch):
    corrected_records(scratch)
    out = f"{scratch}/close"
    jobs.hospital_daily_close(spark, scratch, out, trigger=ALL, max_files_per_trigger=1).awaitTermination()
    changes = spark.read.parquet(out)
    assert changes.where("not is_add").count() > 0
    want = rows_of_spark(hospital.hospital_daily_close(spark, scratch))
    assert want and rows_of_spark(E.daily_figures(changes, change())) == want


def test_sliding_windows_go_on_after_stops(spark, sf01, scratch, monkeypatch):
    split_topic(sf01, "sensor_lines", "line_no", scratch, 4)
    append, stopped = TableSet.append, []

    def stopping(self, tables, batch_id):
        done = append(self, tables, batch_id)
        if batch_id == 1 and not stopped:
            stopped.append(True)
            raise Stop
        return done

    monkeypatch.setattr(TableSet, "append", stopping)
    out = f"{scratch}/windows"
    start = lambda: jobs.sensor_sliding_count_windows(spark, scratch, out, trigger=ALL, max_files_per_trigger=1)
    assert run_until_done(start) == 1
    want = rows_of_spark(sensors.sensor_sliding_count_windows(spark, sf01))
    assert rows_of_spark(TableSet(spark, out).read("windows")) == want
    assert TableSet(spark, out).read("open", [3]).count() == 100


@pytest.mark.parametrize("job, topic, order, table, batch_job", [
    (jobs.running_word_count, "text_lines", "line_no", "rows", words.running_word_count),
    (jobs.sensor_rolling_reduce, "sensor_lines", "line_no", "rows", sensors.sensor_rolling_reduce),
    (jobs.late_click_lines, "behavior_lines", "line_no", "late", clickstream.late_click_lines),
])
def test_rows_go_on_where_a_stop_left_them(spark, odd, scratch, job, topic, order, table, batch_job):
    files = split_topic(odd, topic, order, scratch, 5)
    out = f"{scratch}/out"
    show = hide(files[3:])
    job(spark, scratch, out, ALL, 1).awaitTermination()
    show()
    job(spark, scratch, out, ALL, 1).awaitTermination()
    assert rows_of_spark(TableSet(spark, out).read(table)) == rows_of_spark(batch_job(spark, odd))


def test_counts_stay_current(spark, odd, scratch):
    in_any_order(odd, "user_behavior", scratch, 5)
    split_topic(odd, "sensor_lines", "line_no", scratch, 2)
    jobs.category_event_counts(spark, scratch, f"{scratch}/c", ALL, 1).awaitTermination()
    jobs.reading_counts_by_id(spark, scratch, f"{scratch}/r", ALL, 1).awaitTermination()
    for out, key, batch_job in (("c", "category_id", clickstream.category_event_counts), ("r", "id", sensors.reading_counts_by_id)):
        counts = KeyedTable(TableSet(spark, f"{scratch}/{out}"), "counts", [key])
        assert rows_of_spark(counts.current().select(key, "cnt")) == rows_of_spark(batch_job(spark, odd))


def test_topics_have_each_row_once(spark, odd, scratch):
    split_topic(odd, "sensor_lines", "line_no", scratch, 3)
    split_topic(odd, "member_lines", "line_no", scratch, 2)
    jobs.sensor_to_topic(spark, scratch, f"{scratch}/s", ALL, 1).awaitTermination()
    jobs.member_profiles_publish(spark, scratch, f"{scratch}/m", ALL, 1).awaitTermination()
    sent = [[tuple(r) for r in TableSet(spark, f"{scratch}/{t}").read("messages").orderBy("msg_offset").collect()] for t in "sm"]
    readings = sensors.sensor_to_topic(spark, odd).orderBy("line_no").collect()
    assert sent[0] == [(i, r.value) for i, r in enumerate(readings)]
    profiles = members.member_profiles_publish(spark, odd).orderBy("line_no").drop("line_no").collect()
    want = [{k: v for k, v in r.asDict().items() if v is not None} for r in profiles]
    assert [(i, json.loads(value)) for i, value in sent[1]] == list(enumerate(want))


def test_hash_keeps_the_newest_temperatures(spark, odd, scratch):
    split_topic(odd, "sensor_lines", "line_no", scratch, 3)
    folder = Path(scratch) / "hash"
    folder.mkdir()
    for _ in range(2):
        jobs.sensor_latest_hash(spark, scratch, FileHashFactory(str(folder)), ALL, 1).awaitTermination()
    want = {r.id: r.temperature for r in sensors.sensor_latest_hash(spark, odd).collect()}
    assert read_hashes(folder) == {"sensor": want}


# Small ranges cut every key into many pieces.
RANGES = OrderBuckets(0, 7, 30)


@pytest.fixture(scope="module")
def busy():
    """Made-up rows ``(key, ts, line_no, item, temperature)`` with one key that
    has most of them, a NULL key, equal times and times out of range."""
    draw = random.Random(6)
    keys = ["busy"] * 8 + ["a", "b", None]
    return [
        (draw.choice(keys), draw.choice([draw.randint(-5, 220), draw.randint(50, 60)]), i, draw.randint(1, 6), draw.choice([1.0, 20.0, 20.5, 30.0, 31.0]))
        for i in range(2000)
    ]


def by_key(rows):
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    return [(key, list(own)) for key, own in groupby(ordered, key=lambda r: r[0])]


def test_next_of_key_across_ranges(spark, busy):
    rows = spark.createDataFrame(busy, "k string, ts long, line_no long, item int, t double")
    got = next_of_key(rows, ["k"], ["ts", "line_no"], {"then": "item", "at": "line_no"}, RANGES)
    want = [(a[2], b and b[3], b and b[2]) for _, own in by_key(busy) for a, b in zip(own, [*own[1:], None])]
    assert sorted(map(tuple, got.select("line_no", "then", "at").collect())) == sorted(want)


def test_high_spells_across_ranges(spark, busy):
    rows = spark.createDataFrame(busy, "id string, timestamp long, line_no long, item int, temperature double")
    got = sensors.high_spells(rows, RANGES).select("id", "first_line_no", "start_ts", "end_ts", "readings", "max_temperature")
    want = []
    for key, own in by_key(busy):
        for high, spell in groupby(own, key=lambda r: r[4] > 20):
            spell = list(spell)
            if high:
                want.append((key, spell[0][2], spell[0][1], spell[-1][1], len(spell), max(r[4] for r in spell)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
