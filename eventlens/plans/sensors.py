"""Sensor feed jobs: parsing, rolling folds, splits and merges, tumbling,
sliding and count windows, and per-sensor latest values.

``sensor_lines`` interleaves three channels: ``file`` (``id timestamp
temperature``), ``csv`` (``id,timestamp,temperature``) and ``tagged``
(``id@code@temperature``), each line with an arrival position ``line_no``
and an arrival clock ``arrival_ms``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import field, java_double_text, split_fields, strict_integer
from eventlens.functions.time import epoch_to_timestamp
from eventlens.operators.ingest import parse_sensor_lines, split_valid
from eventlens.operators.merge import co_map, select_branch, split_tags, union_all
from eventlens.operators.ordering import OrderBuckets, global_ordinal, plan_buckets, running_occurrence
from eventlens.operators.windows import count_windows, numbered_windows, window_aggregate
from eventlens.sinks.writers import RowSink, delivered
from eventlens.sources.tables import read_table
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Readings strictly above this temperature form the ``high`` branch.
HIGH_ABOVE = 20.0


def _raw(spark: SparkSession, base: str, *channels: str) -> DataFrame:
    df = read_table(spark, base, "sensor_lines", ["line_no", "channel", "arrival_ms", "line"])
    return df.where(F.col("channel").isin(*channels)) if channels else df


def _line_buckets(spark: SparkSession, base: str) -> OrderBuckets:
    """Arrival ranges planned on the raw ``line_no`` column."""
    return plan_buckets(read_table(spark, base, "sensor_lines", ["line_no"]), "line_no")


def readings(spark: SparkSession, base: str, *channels: str) -> DataFrame:
    """Valid readings of the given channels (all channels by default)."""
    good, _ = split_valid(parse_sensor_lines(_raw(spark, base, *channels)))
    return good


def sensor_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of every valid line of all three channels."""
    return readings(spark, base).select("line_no", "channel", "id", "timestamp", "temperature", "arrival_ms")


def sensor_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of any channel that fail parsing, for quarantine."""
    _, bad = split_valid(parse_sensor_lines(_raw(spark, base)))
    return bad.select("line_no", "channel", "line")


def sensor_union_all(spark: SparkSession, base: str) -> DataFrame:
    """The space- and comma-separated feeds merged into one, repeats kept."""
    cols = ["line_no", "channel", "id", "timestamp", "temperature"]
    return union_all([readings(spark, base, "file").select(cols), readings(spark, base, "csv").select(cols)])


def tag_high_low(df: DataFrame) -> DataFrame:
    """Add ``tag``: ``high`` above the threshold, else ``low`` (20.0 is low)."""
    return df.withColumn("tag", F.when(F.col("temperature") > F.lit(HIGH_ABOVE), "high").otherwise("low"))


def sensor_high_low_split(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the ``file`` feed tagged ``high`` or ``low``."""
    return tag_high_low(readings(spark, base, "file")).select("line_no", "id", "timestamp", "temperature", "tag")


def _to_id(df: DataFrame) -> DataFrame:
    return df.select("line_no", "id")


def sensor_co_map_merge(spark: SparkSession, base: str) -> DataFrame:
    """Split the ``file`` feed into high and low branches, map both to the
    sensor id and merge them again."""
    t = F.col("temperature")
    tagged = split_tags(readings(spark, base, "file"), {"high": t > HIGH_ABOVE, "low": t <= HIGH_ABOVE})
    high, low = select_branch(tagged, "high"), select_branch(tagged, "low")
    return co_map(high, low, _to_id, _to_id)


# Output of the rolling fold from a reading's number and its sensor's first time.
ROLLED = ("line_no", "id", "first_ts + reading - 1 AS timestamp", "temperature")


def rolling_first_time_plus_steps(df: DataFrame, buckets: OrderBuckets | None = None) -> DataFrame:
    """Per sensor, fold readings in arrival order: the k-th reading emits the
    first reading's timestamp plus ``k - 1`` and its own temperature.

    The fold is closed-form, so it runs as a per-key occurrence number and
    the key's first timestamp, both computed per (sensor, arrival range)
    piece, so a busy sensor is spread over many tasks.
    """
    return running_occurrence(df, ["id"], ["line_no"], "reading", buckets, first_of={"first_ts": "timestamp"}).selectExpr(*ROLLED)


def sensor_rolling_reduce(spark: SparkSession, base: str) -> DataFrame:
    """The rolling fold over the ``file`` feed, one output per reading."""
    rows = readings(spark, base, "file").select("line_no", "id", "timestamp", "temperature")
    return rolling_first_time_plus_steps(rows, _line_buckets(spark, base))


def reading_tumbling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 10 s windows of arrival time (``tagged`` feed)."""
    rows = readings(spark, base, "tagged").select(
        F.col("id").cast("int").alias("id"), epoch_to_timestamp("arrival_ms", "ms").alias("arrival_time")
    )
    counts = window_aggregate(rows, "arrival_time", ["id"], [F.count(F.lit(1)).alias("cnt")], 10)
    return counts.select("id", F.col("window.start").alias("window_start"), "cnt")


def reading_counts_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Running number of readings per sensor id of the ``tagged`` feed."""
    return tagged_reading_counts(_raw(spark, base))


def tagged_reading_counts(lines: DataFrame) -> DataFrame:
    """Readings per sensor id among raw lines of the ``tagged`` feed."""
    good, _ = split_valid(parse_sensor_lines(lines.where(F.col("channel") == "tagged")))
    return good.groupBy(F.col("id").cast("int").alias("id")).agg(F.count(F.lit(1)).alias("cnt"))


def sensor_window_counts_end(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 10 s event-time windows labelled by their end;
    a row is late when its window ended at or before the largest earlier
    timestamp (a watermark with no delay)."""
    rows = readings(spark, base, "csv").select(
        "line_no", "id", epoch_to_timestamp("timestamp", "s").alias("event_time")
    )
    counts = window_aggregate(
        rows,
        "event_time",
        ["id"],
        [F.count(F.lit(1)).alias("cnt")],
        10,
        lateness=(["line_no"], 0),
        buckets=_line_buckets(spark, base),
    )
    return counts.select("id", F.col("window.end").alias("window_end"), "cnt")


def leading_integers(lines: DataFrame) -> DataFrame:
    """``csv`` lines whose first field is a base-10 INT, with that integer."""
    raw = lines.where(F.col("channel") == "csv")
    lead = strict_integer(field(split_fields(F.col("line"), ","), 0), "int")
    return raw.select("line_no", "arrival_ms", lead.alias("lead")).where(F.col("lead").isNotNull())


def sensor_global_window_sum(spark: SparkSession, base: str) -> DataFrame:
    """Unkeyed sum of the leading integers in 10 s windows of arrival time
    sliding every 2 s."""
    rows = leading_integers(_raw(spark, base)).withColumn("arrival_time", epoch_to_timestamp("arrival_ms", "ms"))
    sums = window_aggregate(rows, "arrival_time", [], [F.sum("lead").alias("id_sum")], 10, 2)
    return sums.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "id_sum"
    )


def sensor_count_windows(spark: SparkSession, base: str, size: int = 100) -> DataFrame:
    """Sum of the leading integers of each full block of ``size`` lines in
    arrival order."""
    return count_windows(
        leading_integers(_raw(spark, base)),
        ["line_no"],
        size,
        [
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.sum("lead").alias("id_sum"),
        ],
        buckets=_line_buckets(spark, base),
    )


def sensor_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Message values ``id-temperature`` for the ``file`` feed."""
    return reading_messages(_raw(spark, base))


def reading_messages(lines: DataFrame) -> DataFrame:
    """``line_no`` and the message of each valid raw line of the ``file`` feed."""
    good, _ = split_valid(parse_sensor_lines(lines.where(F.col("channel") == "file")))
    return good.select("line_no", F.concat_ws("-", "id", java_double_text("temperature")).alias("value"))


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor id (compared as text across channels), the temperature of
    its newest valid line, as written."""
    return latest_temperatures(readings(spark, base))


def latest_temperatures(rows: DataFrame) -> DataFrame:
    """Per sensor id, the temperature of its newest reading, as written."""
    return rows.groupBy("id").agg(F.max_by("temperature_text", "line_no").alias("temperature"))


# Columns of a raw sensor line as the feed delivers them.
SENSOR_LINE_SCHEMA = "line_no bigint, channel string, arrival_ms bigint, line string"


def sensor_feed(spark: SparkSession, base: str, streaming: bool = False, partitions: int | None = None) -> DataFrame:
    """Raw sensor lines read through the pluggable offset-feed source, cut
    into ``partitions`` line ranges read in parallel (one range set per
    micro-batch when streaming)."""
    from eventlens.sources.custom import register_feed_source
    from eventlens.sources.tables import table_path

    register_feed_source(spark)
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("offset_feed")
        .option("feed", "parquet_table")
        .option("path", table_path(base, "sensor_lines"))
        .option("offsetColumn", "line_no")
        .option("schema", SENSOR_LINE_SCHEMA)
        .option("partitions", partitions or spark.sparkContext.defaultParallelism)
        .load()
    )


def sensor_custom_source(spark: SparkSession, base: str) -> DataFrame:
    """Readings parsed from the lines the plugged-in feed delivers."""
    good, _ = split_valid(parse_sensor_lines(sensor_feed(spark, base)))
    return good.select("line_no", "channel", "id", "timestamp", "temperature")


class DeliveryLog(RowSink):
    """A sink that logs how many readings each partition delivered."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition, self.taken = partition_id, 0
        return True

    def process(self, row) -> None:
        self.taken += 1

    def close(self, error) -> None:
        logging.getLogger("eventlens.delivery").info("partition %d: %d readings", self.partition, self.taken)


def sensor_custom_sink(spark: SparkSession, base: str, sink: RowSink | None = None) -> DataFrame:
    """Deliver the readings of every channel to a user's sink and return those
    it has taken."""
    rows = readings(spark, base).select("line_no", "id", "timestamp", "temperature")
    return delivered(rows, sink or DeliveryLog())


def sensor_hash_commands(spark: SparkSession, base: str, hash_name: str = "sensor") -> DataFrame:
    """``(key, field, value)`` rows that set each sensor's newest temperature
    in one hash: the sensor id is the field, the temperature the value."""
    return latest_commands(readings(spark, base), hash_name)


def latest_commands(rows: DataFrame, hash_name: str = "sensor") -> DataFrame:
    """:func:`sensor_hash_commands` for given readings."""
    latest = latest_temperatures(rows)
    return latest.select(F.lit(hash_name).alias("key"), F.col("id").alias("field"), F.col("temperature").alias("value"))


def sensor_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor id and UTC day of the reading's own timestamp (``file`` and
    ``csv`` feeds): readings, lowest, highest and mean temperature, and how
    many readings were above the high threshold."""
    from eventlens.functions.time import day_start

    rows = readings(spark, base, "file", "csv")
    t = F.col("temperature")
    return rows.groupBy("id", day_start("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.round(F.avg(t), 6).alias("mean_temperature"),
        F.count(F.when(t > F.lit(HIGH_ABOVE), F.lit(1))).alias("high_readings"),
    )


def id_sum_windows(numbered: DataFrame, size: int = 100, slide: int = 20) -> DataFrame:
    """After every ``slide`` lines, the sum of the leading integers of the last
    ``size``, over lines with their 0-based ``number``; windows count from 1."""
    windows = numbered_windows(
        numbered, "number", size,
        [
            F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).alias("lines"), F.sum("lead").alias("id_sum"),
        ],
        slide=slide,
    )
    return windows.select((F.col("window_no") + 1).alias("window_no"), "first_line_no", "last_line_no", "lines", "id_sum")


def sensor_sliding_count_windows(spark: SparkSession, base: str) -> DataFrame:
    """After every 20 lines of the ``csv`` feed in arrival order, the sum of
    the leading integers of the last 100 (all of them while there are fewer)."""
    lines = leading_integers(_raw(spark, base))
    return id_sum_windows(global_ordinal(lines, ["line_no"], "number", _line_buckets(spark, base)))


def high_spells(rows: DataFrame, buckets: OrderBuckets | None = None) -> DataFrame:
    """Unbroken spells of readings above the threshold per sensor, in order of
    ``timestamp`` and ``line_no``.

    The readings of a spell have the same number of low readings before them,
    and that number is a running total that long sensor histories share out
    over many tasks."""
    marked = rows.withColumn("_low", F.when(F.col("temperature") > HIGH_ABOVE, 0).otherwise(1))
    counted = running_occurrence(marked, ["id"], ["timestamp", "line_no"], "_lows", buckets, summed="_low")
    return counted.where(F.col("_low") == 0).groupBy("id", "_lows").agg(
        F.min_by("line_no", F.struct("timestamp", "line_no")).alias("first_line_no"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature"),
    ).drop("_lows")


def sensor_high_spells(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor of the ``file`` and ``csv`` feeds, each spell of readings
    above 20 degrees with its start, end and peak."""
    return high_spells(readings(spark, base, "file", "csv").select("line_no", "id", "timestamp", "temperature"))


def anomalies(rows: DataFrame, recent: int = 50, times: int = 3, block: int = 100_000, buckets: OrderBuckets | None = None) -> DataFrame:
    """Readings that differ from the mean of the ``recent`` readings of their
    sensor before them by more than ``times`` their standard deviation.

    Each sensor's readings are numbered and cut into blocks; the last ones of a
    block also go to the next, so every reading finds those before it in one
    place and a busy sensor is spread over many tasks.  Sums are exact."""
    numbered = running_occurrence(rows, ["id"], ["timestamp", "line_no"], "number", buckets)
    place = F.col("number") - 1
    own = F.floor(place / block)
    dealt = numbered.withColumn("own", own).withColumn(
        "block", F.explode(F.when(place % block >= block - recent, F.array(own, own + 1)).otherwise(F.array(own)))
    )
    before = Window.partitionBy("id", "block").orderBy("number").rowsBetween(-recent, -1)
    value = F.col("temperature_text").cast("decimal(18,6)")
    sums = dealt.withColumns({
        "value": value, "total": F.sum(value).over(before), "squares": F.sum((value * value).cast("decimal(34,12)")).over(before)
    }).where((F.col("own") == F.col("block")) & (F.col("number") > recent))
    # All sides are multiplied by the number of readings, which leaves no
    # fraction to round.
    total = F.col("total").cast("decimal(18,6)")
    spread = (F.col("squares") * recent).cast("decimal(38,12)") - (total * total).cast("decimal(38,12)")
    off = (F.col("value") * recent).cast("decimal(18,6)") - total
    far = (off * off).cast("decimal(38,12)") > spread * (times * times)
    return sums.where(far).select(
        "line_no", "id", "timestamp", "temperature", (total.cast("double") / recent).alias("recent_mean"),
        (F.sqrt(spread.cast("double")) / recent).alias("recent_deviation"),
    )


def sensor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the ``file`` and ``csv`` feeds far from their sensor's recent
    level."""
    return anomalies(readings(spark, base, "file", "csv").select("line_no", "id", "timestamp", "temperature", "temperature_text"))
