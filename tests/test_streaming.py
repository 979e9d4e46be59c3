"""Streams resume from their checkpoints and agree with the batch jobs;
sinks deliver exactly what the jobs compute."""

from __future__ import annotations

import json
import os
import time
import uuid
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from eventlens.operators.changelog import apply_changelog
from eventlens.operators.ingest import parse_behavior_lines, parse_sensor_lines, split_valid
from eventlens.operators.ranking import top_n
from eventlens.plans import clickstream, hospital, sensors
from eventlens.sinks.writers import RowSink, deliver, hash_commands, keyed_table_upsert, write_hashes
from eventlens.sources.tables import read_table_stream
from eventlens.streaming.changelog import SnapshotChangelog

from .conftest import rows_of_spark


def split_topic(base: str, name: str, order_col: str, dest: str, parts: int) -> list[Path]:
    """Copy a table into ``parts`` Parquet files of consecutive ranges of
    ``order_col`` under ``dest/<name>.parquet/``; returns the file paths."""
    folder = Path(dest) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    con = duckdb.connect()
    lo, hi = con.sql(f"SELECT min({order_col}), max({order_col}) FROM '{base}/{name}.parquet'").fetchall()[0]
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        f = folder / f"part-{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * FROM '{base}/{name}.parquet' WHERE {order_col} >= {lo + i * step} "
            f"AND {order_col} < {lo + (i + 1) * step} ORDER BY {order_col}) TO '{f}' (FORMAT parquet)"
        )
        # The file source takes files in modification-time order; make it the arrival order.
        os.utime(f, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        files.append(f)
    return files


def hide(files):
    """Move files aside so a stream does not see them yet; returns a function
    that brings them back."""
    moved = []
    for f in files:
        target = f.with_name("_" + f.name)
        os.rename(f, target)
        moved.append((target, f))
    return lambda: [os.rename(a, b) for a, b in moved]


def run_available(df, fmt_path, checkpoint, mode="append", fn=None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    q = w.foreachBatch(fn).start() if fn else w.format("parquet").start(fmt_path)
    q.awaitTermination()
    return q


def test_topic_read_resumes_without_repeats(spark, sf01, scratch):
    files = split_topic(sf01, "his_envelopes", "msg_offset", scratch, 4)
    start = 100
    show = hide(files[2:])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream = read_table_stream(spark, scratch, "his_envelopes", max_files_per_trigger=1).where(
        F.col("msg_offset") >= start
    )
    run_available(stream, out, ckpt)
    show()
    stream = read_table_stream(spark, scratch, "his_envelopes", max_files_per_trigger=1).where(
        F.col("msg_offset") >= start
    )
    run_available(stream, out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.select("msg_offset").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(hospital.topic_read_from_offset(spark, sf01, start))


def test_top2_upsert_stream_deletes_and_resumes(spark, sf01, scratch):
    files = split_topic(sf01, "behavior_lines", "line_no", scratch, 3)
    table: dict[int, int] = {}
    applied: list[int] = []

    def apply(rows, keys, batch_id):
        if applied and batch_id <= applied[-1]:
            return
        wanted = {r["category_id"]: r["cnt"] for r in rows}
        for k in list(table):
            if k not in wanted:
                del table[k]
        table.update(wanted)
        applied.append(batch_id)

    def top2(batch):
        return top_n(batch, 2, [F.col("cnt").desc(), F.col("category_id").asc()]).select("category_id", "cnt")

    sink = keyed_table_upsert(apply, ["category_id"], top2)

    def counts():
        good, _ = split_valid(parse_behavior_lines(read_table_stream(spark, scratch, "behavior_lines", 1)))
        return good.groupBy("category_id").agg(F.count(F.lit(1)).alias("cnt"))

    show = hide(files[1:])
    run_available(counts(), None, f"{scratch}/ckpt", "complete", sink)
    first = dict(table)
    show()
    run_available(counts(), None, f"{scratch}/ckpt", "complete", sink)
    want = {r["category_id"]: r["cnt"] for r in clickstream.category_top2_upsert(spark, sf01).collect()}
    assert table == want and len(table) == 2
    assert len(applied) >= 2 and first  # the table was kept current along the way
    sink(spark.createDataFrame([(1, 1)], "category_id int, cnt bigint"), applied[-1])
    assert table == want  # a replayed batch changes nothing


class FileHashClient:
    """Stand-in for a key-value store client: appends each HSET to a file."""

    def __init__(self, folder: str):
        # Files are replayed in name order, which is the order they were opened.
        self.path = Path(folder) / f"{time.time_ns():020d}-{uuid.uuid4().hex}.jsonl"
        self.fh = open(self.path, "a")

    def hset(self, key, mapping):
        self.fh.write(json.dumps({"key": key, "mapping": mapping}) + "\n")

    def close(self):
        self.fh.close()


class FileHashFactory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return FileHashClient(self.folder)


def read_hashes(folder: str) -> dict:
    state: dict = {}
    for p in sorted(Path(folder).glob("*.jsonl")):
        for line in p.read_text().splitlines():
            cmd = json.loads(line)
            state.setdefault(cmd["key"], {}).update(cmd["mapping"])
    return state


def test_kpi_hashes_written_and_replay_is_harmless(spark, sf01, scratch):
    commands = hospital.kpi_hash_fields(spark, sf01)
    want: dict = {}
    for r in commands.collect():
        want.setdefault(r["key"], {})[r["field"]] = r["value"]
    folder = f"{scratch}/hashes"
    os.makedirs(folder)
    write_hashes(commands, FileHashFactory(folder))
    assert read_hashes(folder) == want
    write_hashes(commands, FileHashFactory(folder))
    assert read_hashes(folder) == want
    board = {r["metric"]: r for r in hospital.hospital_kpi_board(spark, sf01).collect()}
    assert {k: int(v["count"]) for k, v in want.items()} == {k: r["count"] for k, r in board.items()}


def test_sensor_hash_holds_latest_temperatures(spark, sf01, scratch):
    folder = f"{scratch}/hash"
    os.makedirs(folder)
    write_hashes(sensors.sensor_hash_commands(spark, sf01), FileHashFactory(folder))
    got = read_hashes(folder)["sensor"]
    want = {r["id"]: r["temperature"] for r in sensors.sensor_latest_hash(spark, sf01).collect()}
    assert got == want


def test_hash_commands_shape(spark):
    df = spark.createDataFrame([("chargeIndex", 3, None)], "metric string, count bigint, sum decimal(38,6)")
    rows = hash_commands(df, "metric", {"count": "count", "sum": "sum"}).collect()
    assert [(r.key, r.field, r.value) for r in rows] == [("chargeIndex", "count", "3"), ("chargeIndex", "sum", "null")]


def test_batch_changelogs_rebuild_final_results(spark, sf01):
    log = clickstream.category_top2_changelog(spark, sf01)
    assert rows_of_spark(apply_changelog(log).select("category_id", "cnt")) == rows_of_spark(
        clickstream.category_top2_upsert(spark, sf01)
    )
    kpi = hospital.kpi_board_changelog(spark, sf01)
    assert rows_of_spark(apply_changelog(kpi)) == rows_of_spark(hospital.hospital_kpi_board(spark, sf01))
    per_batch = kpi.groupBy("batch", "metric").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] in (1, 2) for r in per_batch)


def test_stream_changelog_matches_snapshots(spark, sf01, scratch):
    files = split_topic(sf01, "his_envelopes", "msg_offset", scratch, 3)
    recs = hospital.E.metric_records(read_table_stream(spark, scratch, "his_envelopes", 1))
    board = recs.groupBy("metric").agg(F.count(F.lit(1)).alias("count"))
    sink = SnapshotChangelog(f"{scratch}/snaps", f"{scratch}/log")
    run_available(board, None, f"{scratch}/ckpt", "complete", sink)
    log = spark.read.parquet(f"{scratch}/log")
    final = apply_changelog(log.withColumnRenamed("batch", "b"), "b")
    want = hospital.hospital_kpi_board(spark, sf01).select("metric", "count")
    assert rows_of_spark(final.select("metric", "count")) == rows_of_spark(want)
    assert len(files) == 3


def test_custom_source_batch_and_stream(spark, sf01, scratch):
    batch = sensors.sensor_custom_source(spark, sf01)
    want = sensors.sensor_ingest(spark, sf01).drop("arrival_ms")
    assert rows_of_spark(batch) == rows_of_spark(want)
    good, _ = split_valid(parse_sensor_lines(sensors.sensor_feed(spark, sf01, streaming=True, partitions=3)))
    run_available(good.select(*want.columns), f"{scratch}/out", f"{scratch}/ckpt")
    assert rows_of_spark(spark.read.parquet(f"{scratch}/out")) == rows_of_spark(want)


def test_custom_source_cuts_by_rows_not_by_gaps(spark, scratch):
    """Line numbers with wide gaps give no more ranges than close ones."""
    from eventlens.sources.custom import ParquetTableFeed

    # Made-up sensor lines: ten blocks of 100 lines, far apart.
    rows = spark.range(1000).selectExpr(
        "floor(id / 100) * 1000000000000 + id % 100 AS line_no", "'file' AS channel", "id AS arrival_ms",
        "concat('s', id, ' 1547718199 35.8') AS line",
    )
    rows.repartitionByRange(5, "line_no").write.parquet(f"{scratch}/sensor_lines.parquet")
    feed = ParquetTableFeed({"path": f"{scratch}/sensor_lines.parquet"})
    start, end = feed.earliest_offset(), feed.latest_offset()
    ranges = feed.split(start, end, 4)
    assert 4 <= len(ranges) <= 8
    assert [r.start for r in ranges] + [end] == [start] + [r.end for r in ranges]
    assert feed.split(end, end, 4) == []
    got = sensors.sensor_feed(spark, scratch, partitions=4)
    assert rows_of_spark(got) == rows_of_spark(rows)


class FileRowSink(RowSink):
    """A user sink that writes each row it receives to a file per partition."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        self.fh = open(Path(self.folder) / f"p{partition_id}-e{epoch_id}-{uuid.uuid4().hex}.jsonl", "w")
        return True

    def process(self, row):
        self.fh.write(json.dumps(row.asDict()) + "\n")

    def close(self, error):
        self.fh.close()


def test_custom_sink_receives_every_row(spark, sf01, scratch):
    folder = f"{scratch}/sink"
    os.makedirs(folder)
    df = sensors.sensor_custom_sink(spark, sf01)
    deliver(df, FileRowSink(folder))
    got = sorted(
        tuple(json.loads(l).values()) for p in Path(folder).glob("*.jsonl") for l in p.read_text().splitlines()
    )
    assert got == sorted(tuple(r) for r in df.collect())


def test_kpi_board_job_resumes_and_sets_hashes(spark, sf01, scratch):
    from eventlens.streaming import jobs

    files = split_topic(sf01, "his_envelopes", "msg_offset", scratch, 3)
    folder = f"{scratch}/hashes"
    os.makedirs(folder)
    show = hide(files[1:])
    for restart in range(2):
        for q in jobs.kpi_board(spark, scratch, FileHashFactory(folder), f"{scratch}/quarantine",
                                {"availableNow": True}):
            q.awaitTermination()
        if restart == 0:
            show()
    want: dict = {}
    for r in hospital.kpi_hash_fields(spark, sf01).collect():
        want.setdefault(r["key"], {})[r["field"]] = r["value"]
    assert read_hashes(folder) == want
    got_bad = spark.read.parquet(f"{scratch}/quarantine")
    assert rows_of_spark(got_bad) == rows_of_spark(hospital.envelope_quarantine(spark, sf01))


def test_top2_upsert_job(spark, sf01, scratch):
    from eventlens.streaming import jobs

    split_topic(sf01, "behavior_lines", "line_no", scratch, 2)
    table: dict = {}

    def apply(rows, keys, batch_id):
        table.clear()
        table.update({r["category_id"]: r["cnt"] for r in rows})

    for q in jobs.category_top2_upsert(spark, scratch, apply, f"{scratch}/q", {"availableNow": True}):
        q.awaitTermination()
    want = {r["category_id"]: r["cnt"] for r in clickstream.category_top2_upsert(spark, sf01).collect()}
    assert table == want


def test_upsert_statements_are_standard_sql():
    from eventlens.sinks.writers import jdbc_progress_statements, jdbc_upsert_statements

    merge, delete = jdbc_upsert_statements("top2", "top2_staging", ["category_id", "cnt"], ["category_id"])
    assert merge.startswith("MERGE INTO top2 t USING top2_staging s ON t.\"category_id\" = s.\"category_id\"")
    assert 'WHEN MATCHED THEN UPDATE SET "cnt" = s."cnt"' in merge
    assert 'INSERT ("category_id", "cnt") VALUES (s."category_id", s."cnt")' in merge
    assert delete.startswith("DELETE FROM top2 WHERE NOT EXISTS")
    check, _, insert = jdbc_progress_statements("progress", "top2", 7)
    assert "max(\"batch_id\")" in check and insert.endswith("('top2', 7)")


def test_custom_sink_on_a_stream(spark, sf01, scratch):
    split_topic(sf01, "sensor_lines", "line_no", scratch, 2)
    folder = f"{scratch}/sink"
    os.makedirs(folder)
    raw = read_table_stream(spark, scratch, "sensor_lines", 1)
    good, _ = split_valid(parse_sensor_lines(raw))
    rows = good.select("line_no", "id", "timestamp", "temperature")
    q = deliver(rows, FileRowSink(folder), f"{scratch}/ckpt")
    q.processAllAvailable()
    q.stop()
    got = sorted(
        tuple(json.loads(l).values()) for p in Path(folder).glob("*.jsonl") for l in p.read_text().splitlines()
    )
    assert got == sorted(tuple(r) for r in sensors.sensor_custom_sink(spark, sf01).collect())


def test_retried_micro_batches_do_not_duplicate(spark, scratch):
    from eventlens.sinks.writers import quarantine_batch_writer

    sink = SnapshotChangelog(f"{scratch}/snaps", f"{scratch}/log")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    second = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n bigint")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same micro-batch run again after a failure
    log = spark.read.parquet(f"{scratch}/log")
    assert sorted((r["batch"], r["k"], r["n"], r["is_add"]) for r in log.collect()) == [
        (0, "a", 1, True), (0, "b", 2, True), (1, "b", 2, False), (1, "b", 3, True)
    ]

    # Made-up parsed rows for the test: one valid, one invalid.
    parsed = spark.createDataFrame([(1, "x", True), (2, "y", False)], "line_no long, line string, valid boolean")
    write = quarantine_batch_writer(["line_no"], ["line_no", "line"], f"{scratch}/good", f"{scratch}/bad")
    write(parsed, 0)
    write(parsed, 0)  # retried
    assert spark.read.parquet(f"{scratch}/good").count() == 1
    assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_versioned_merge_statements_keep_absent_keys():
    from eventlens.sinks.writers import jdbc_upsert_statements

    stmts = jdbc_upsert_statements(
        "settlements", "settlements_staging", ["settlement_id", "msg_offset", "is_del"], ["settlement_id"],
        delete_missing=False, newer_than="msg_offset",
    )
    assert len(stmts) == 1
    assert 'WHEN MATCHED AND s."msg_offset" >= t."msg_offset" THEN UPDATE' in stmts[0]


def test_settlement_merge_job_keeps_latest_versions(spark, sf01, scratch, monkeypatch):
    from eventlens.sinks import writers
    from eventlens.streaming import jobs

    table: dict = {}

    def merge(df, url, name, keys, properties, batch_id, progress_table, delete_missing, newer_than):
        # Stand-in for the database: the same versioned merge, in memory.
        assert not delete_missing and newer_than == "msg_offset"
        for r in df.collect():
            old = table.get(r["settlement_id"])
            if old is None or r["msg_offset"] >= old[0]:
                table[r["settlement_id"]] = tuple(r[c] for c in df.columns[1:])
        return True

    monkeypatch.setattr(writers, "jdbc_upsert", merge)
    files = split_topic(sf01, "his_envelopes", "msg_offset", scratch, 3)
    show = hide(files[1:])
    for restart in range(2):
        jobs.settlement_latest_upsert(spark, scratch, "jdbc:none", "settlements",
                                      trigger={"availableNow": True}).awaitTermination()
        if restart == 0:
            show()
    want = {r[0]: tuple(r[1:]) for r in hospital.settlement_latest_upsert(spark, sf01).collect()}
    assert table == want
