"""Plain writers: text lines, named tables, topic values and the console."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import sensors
from eventlens.sinks.writers import insert_into, topic_messages, write_console, write_text
from eventlens.sources.tables import from_rows, read_lines


def test_text_round_trip(spark, scratch):
    df = from_rows(spark, [(1, "a", None), (2, "b", 2.5)], "id int, s string, x double")
    write_text(df, f"{scratch}/text")
    lines = sorted(r["value"] for r in read_lines(spark, f"{scratch}/text").collect())
    assert lines == ["1,a,null", "2,b,2.5"]


def test_insert_into_named_table(spark):
    spark.sql("DROP TABLE IF EXISTS sink_counts")
    spark.sql("CREATE TABLE sink_counts (category_id INT, cnt BIGINT) USING parquet")
    df = from_rows(spark, [(1, 5), (2, 3)], "category_id int, cnt bigint")
    insert_into(df, "sink_counts")
    insert_into(df, "sink_counts")
    assert spark.table("sink_counts").count() == 4


def test_topic_values_match_sensor_job(spark, sf01):
    readings = sensors.readings(spark, sf01, "file").select(
        "line_no", "id", F.col("temperature").alias("t")
    )
    from eventlens.functions.text import java_double_text

    values = topic_messages(readings.withColumn("t", java_double_text("t")), ["id", "t"])
    got = sorted(r["value"] for r in values.collect())
    assert got == sorted(r["value"] for r in sensors.sensor_to_topic(spark, sf01).collect())


def test_console(spark, capsys):
    write_console(from_rows(spark, [(i, None) for i in range(50)], "x int, y string"), "label")
    assert capsys.readouterr().out.splitlines() == ["label", *[f"{i},null" for i in range(50)]]


def test_mysql_upsert_statements():
    from eventlens.sinks.writers import jdbc_progress_statements, jdbc_upsert_statements

    upsert, delete = jdbc_upsert_statements("top2", "staging", ["id", "cnt"], ["id"], dialect="mysql")
    assert upsert == (
        "INSERT INTO top2 (`id`, `cnt`) SELECT s.`id`, s.`cnt` FROM staging s "
        "ON DUPLICATE KEY UPDATE top2.`cnt` = s.`cnt`"
    )
    assert delete == "DELETE FROM top2 WHERE NOT EXISTS (SELECT 1 FROM staging s WHERE s.`id` = top2.`id`)"
    (guarded,) = jdbc_upsert_statements(
        "t", "staging", ["id", "version", "x"], ["id"], False, newer_than="version", dialect="mysql"
    )
    newer = "s.`version` >= t.`version`"
    assert guarded.endswith(
        f"UPDATE t.`x` = IF({newer}, s.`x`, t.`x`), t.`version` = IF({newer}, s.`version`, t.`version`)"
    )
    assert '"' not in "".join(jdbc_progress_statements("progress", "top2", 7, "mysql"))
