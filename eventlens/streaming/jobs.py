"""Continuous forms of the jobs.

Each function starts Structured Streaming queries over a topic (a Parquet
topic snapshot folder here, or Kafka through ``read_kafka``) and returns
them.  Progress lives in the checkpoint folder, so a stopped job resumes
after the last committed micro-batch without repeating or losing output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import plain_decimal_text
from eventlens.functions.time import epoch_to_timestamp
from eventlens.operators import envelopes as E
from eventlens.operators.ingest import parse_behavior_lines, parse_order_messages, parse_sensor_lines, split_valid
from eventlens.operators.ordering import global_ordinal
from eventlens.operators.ranking import top_n, top_values
from eventlens.operators.windows import gapped_window_aggregate, window_aggregate
from eventlens.plans.activity import DELAY_S, WINDOW_S, open_window_rows, typed_activity
from eventlens.plans.clickstream import cart_steps, category_counts, late_lines
from eventlens.plans.members import PROFILE_FIELDS, parse_member_lines
from eventlens.plans.orders import windowed_amounts
from eventlens.plans.sensors import (
    ROLLED,
    id_sum_windows,
    latest_commands,
    leading_integers,
    reading_messages,
    tagged_reading_counts,
)
from eventlens.plans.words import tokenize
from eventlens.sinks.commits import TableSet
from eventlens.sinks.writers import hash_commands, keyed_table_upsert, write_hashes, write_with_quarantine
from eventlens.sources.tables import read_table_stream
from eventlens.streaming.carried import kept, publish, running_counts, running_rows, start_batches
from eventlens.streaming.checkpoints import checkpoint_for
from eventlens.streaming.latest import keyed_state, newest_changelog


def _start(df: DataFrame, name: str, fmt: str, path: str, mode: str = "append", trigger: dict | None = None):
    spark = df.sparkSession
    w = df.writeStream.queryName(name).outputMode(mode).format(fmt).option(
        "checkpointLocation", checkpoint_for(spark, name)
    )
    return (w.trigger(**trigger) if trigger else w).start(path)


def order_window_sums(
    spark: SparkSession,
    topic_base: str,
    out: str,
    quarantine: str,
    size_s: float = 2,
    slide_s: float | None = None,
    delay_s: float = 2,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Amount per user, product and window, each window appended once when
    the watermark passes its end; invalid messages go to ``quarantine``."""
    parsed = parse_order_messages(read_table_stream(spark, topic_base, "order_messages"))
    good, _ = split_valid(parsed)
    timed = good.withColumn("event_time", epoch_to_timestamp("rowtime", "ms"))
    sums = windowed_amounts(timed, size_s, slide_s, delay_s)
    bad = parsed.where(~F.col("valid")).select("msg_offset", "value")
    return [
        _start(sums, f"order_windows_{int(size_s * 1000)}", "parquet", out, trigger=trigger),
        _start(bad, "order_quarantine", "parquet", quarantine, trigger=trigger),
    ]


def item_window_counts(
    spark: SparkSession,
    topic_base: str,
    out: str,
    quarantine: str,
    size_s: int = 30,
    slide_s: int = 15,
    delay_s: int = 1,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Clickstream events per item and window, each window appended once when
    the watermark passes its end; invalid lines go to ``quarantine``.

    Windows start every ``slide_s`` seconds: they overlap if that is less than
    ``size_s``, and leave gaps, whose events aren't counted, if it is more."""
    parsed = parse_behavior_lines(read_table_stream(spark, topic_base, "behavior_lines"))
    good, _ = split_valid(parsed)
    timed = good.withColumn("event_time", epoch_to_timestamp("ts", "s"))
    counted, late = [F.count(F.lit(1)).alias("cnt")], (["line_no"], delay_s)
    if slide_s > size_s:
        counts = gapped_window_aggregate(timed, "event_time", ["item_id"], counted, size_s, slide_s, late)
    else:
        counts = window_aggregate(timed, "event_time", ["item_id"], counted, size_s, slide_s, late).select(
            "item_id", F.unix_millis("window.start").alias("window_start_ms"),
            F.unix_millis("window.end").alias("window_end_ms"), "cnt",
        )
    name = f"item_windows_{size_s}_{slide_s}"
    bad = parsed.where(~F.col("valid")).select("line_no", "line")
    return [
        _start(counts, name, "parquet", out, trigger=trigger),
        _start(bad, f"{name}_quarantine", "parquet", quarantine, trigger=trigger),
    ]


def kpi_board(
    spark: SparkSession,
    topic_base: str,
    client_factory: Callable[[], object],
    quarantine: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """The KPI board from one read of the hospital topic: after every
    micro-batch the per-metric hashes get the current ``count`` and ``sum``
    (replaying a batch sets the same values again); messages that cannot be
    routed are written with their offset and reason."""
    topic = read_table_stream(spark, topic_base, "his_envelopes")
    totals = E.metric_records(topic).groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("exact_sum")
    )
    summed = [m for m, f in E.METRICS.values() if f]

    def publish(batch: DataFrame, batch_id: int) -> None:
        cmds = hash_commands(batch, "metric", {"count": "count", "sum": plain_decimal_text("exact_sum")})
        write_hashes(cmds.where((F.col("field") == "count") | F.col("key").isin(summed)), client_factory)

    name = "kpi_board"
    board = (
        totals.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_for(spark, name))
    )
    bad = E.route(topic).where(F.col("status").isin("not_json", "no_type", "no_array")).select(
        "msg_offset", F.col("status").alias("reason")
    )
    return [
        (board.trigger(**trigger) if trigger else board).start(),
        _start(bad, "kpi_quarantine", "parquet", quarantine, trigger=trigger),
    ]


def category_top2_upsert(
    spark: SparkSession,
    topic_base: str,
    apply: Callable[[list, list, int], None],
    quarantine: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep a keyed table equal to the two categories with most valid raw
    clickstream events: complete-mode counts per category, ranked after each
    micro-batch and handed to ``apply(rows, keys, batch_id)``, which upserts
    and deletes categories that left the top two."""
    parsed = parse_behavior_lines(read_table_stream(spark, topic_base, "behavior_lines"))
    good, _ = split_valid(parsed)
    counts = good.groupBy("category_id").agg(F.count(F.lit(1)).alias("cnt"))

    def top2(batch: DataFrame) -> DataFrame:
        return top_n(batch, 2, [F.col("cnt").desc(), F.col("category_id").asc()]).select("category_id", "cnt")

    name = "category_top2"
    upsert = (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(keyed_table_upsert(apply, ["category_id"], top2))
        .option("checkpointLocation", checkpoint_for(spark, name))
    )
    return [
        (upsert.trigger(**trigger) if trigger else upsert).start(),
        _start(parsed.where(~F.col("valid")).select("line_no", "line"), "behavior_quarantine", "parquet",
               quarantine, trigger=trigger),
    ]


def behavior_ingest(spark: SparkSession, topic_base: str, out: str, quarantine: str) -> StreamingQuery:
    """Typed clickstream rows and quarantined lines, both written per
    micro-batch by one query."""
    parsed = parse_behavior_lines(read_table_stream(spark, topic_base, "behavior_lines"))
    return write_with_quarantine(
        parsed.withColumn("ts", epoch_to_timestamp("ts", "s")),
        ["line_no", "user_id", "item_id", "category_id", "behavior", "ts"],
        ["line_no", "line"],
        out,
        quarantine,
        checkpoint_for(spark, "behavior_ingest"),
    )


def sensor_ingest(spark: SparkSession, topic_base: str, out: str, quarantine: str) -> StreamingQuery:
    """Typed readings of all sensor channels and quarantined lines, both
    written per micro-batch by one query."""
    return write_with_quarantine(
        parse_sensor_lines(read_table_stream(spark, topic_base, "sensor_lines")),
        ["line_no", "channel", "id", "timestamp", "temperature", "arrival_ms"],
        ["line_no", "channel", "line"],
        out,
        quarantine,
        checkpoint_for(spark, "sensor_ingest"),
    )


def order_ingest(spark: SparkSession, topic_base: str, out: str, quarantine: str) -> StreamingQuery:
    """Typed orders and quarantined messages, both written per micro-batch by
    one query."""
    return write_with_quarantine(
        parse_order_messages(read_table_stream(spark, topic_base, "order_messages")),
        ["msg_offset", "user", "product", "amount", "rowtime"],
        ["msg_offset", "value"],
        out,
        quarantine,
        checkpoint_for(spark, "order_ingest"),
    )


def hospital_records(
    spark: SparkSession, topic_base: str, type_code: int, out: str, quarantine: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """The typed records of one message type as a table; messages that cannot
    be routed go to ``quarantine`` with their offset, reason and text."""
    topic = read_table_stream(spark, topic_base, "his_envelopes")
    bad = E.route(topic).where(F.col("status").isin("not_json", "no_type", "no_array"))
    name = f"hospital_records_{type_code}"
    return [
        _start(E.typed_records(topic, type_code), name, "parquet", out, trigger=trigger),
        _start(bad.select("msg_offset", F.col("status").alias("reason"), "value"), f"{name}_quarantine", "parquet",
               quarantine, trigger=trigger),
    ]


def copy_topic(
    spark: SparkSession,
    topic_base: str,
    topic: str,
    out: str,
    start: int = 0,
    offset_col: str = "msg_offset",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a topic's messages from offset ``start`` on, unchanged, to a
    table.  A restart goes on after the last message written."""
    messages = read_table_stream(spark, topic_base, topic).where(F.col(offset_col) >= F.lit(start))
    return _start(messages, f"copy_{topic}", "parquet", out, trigger=trigger)


def running_word_count(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """One row per non-empty token occurrence with its word's running count, in
    ``rows`` of the table set at ``out``."""
    return running_rows(
        read_table_stream(spark, topic_base, "text_lines", max_files_per_trigger), "running_word_count", out,
        lambda lines: tokenize(lines).where(F.col("word") != ""),
        ["word"], ["line_no", "position"], "cnt", ["line_no", "position", "word", "cnt"], trigger=trigger,
    )


def sensor_rolling_reduce(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The per-sensor rolling fold over the space-separated feed, in ``rows`` of
    the table set at ``out``."""
    return running_rows(
        read_table_stream(spark, topic_base, "sensor_lines", max_files_per_trigger), "sensor_rolling_reduce", out,
        lambda lines: split_valid(parse_sensor_lines(lines.where(F.col("channel") == "file")))[0],
        ["id"], ["line_no"], "reading", ROLLED, {"first_ts": "timestamp"}, trigger,
    )


def category_event_counts(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the events per category current (``counts`` of the table set at
    ``out``, see :func:`~eventlens.streaming.carried.running_counts`)."""
    events = read_table_stream(spark, topic_base, "user_behavior", max_files_per_trigger)
    return running_counts(events, "category_event_counts", out, category_counts, ["category_id"], trigger)


def reading_counts_by_id(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the readings per sensor of the ``tagged`` feed current, likewise."""
    lines = read_table_stream(spark, topic_base, "sensor_lines", max_files_per_trigger)
    return running_counts(lines, "reading_counts_by_id", out, tagged_reading_counts, ["id"], trigger)


def late_click_lines(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Valid clickstream lines behind the watermark, in ``late`` of the table
    set at ``out``.  The largest time seen so far is carried on, so every line
    meets the same watermark as in the batch job, whatever the micro-batches."""
    tables = TableSet(spark, out)

    def judge(batch: DataFrame, batch_id: int) -> None:
        seen = tables.read("seen", [batch_id - 1]).first()[0] if batch_id else None
        with kept(split_valid(parse_behavior_lines(batch))[0]) as lines:
            newest = lines.agg(F.greatest(F.max(F.try_multiply("ts", F.lit(1000))), F.lit(seen)).cast("long").alias("ms"))
            tables.append({"late": late_lines(lines, seen_ms=seen), "seen": newest}, batch_id)

    return start_batches(read_table_stream(spark, topic_base, "behavior_lines", max_files_per_trigger), "late_click_lines",
                         judge, trigger)


def top2_temperatures(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The two highest temperatures per user and 5 s window.  Of the table set
    at ``out``, ``closed`` gets each window once no message can change it any
    more, and ``open`` has the best values of the others after each
    micro-batch.  Late messages count as long as their window is open."""
    tables, group = TableSet(spark, out), ["user_id", "window_start"]

    def rank(batch: DataFrame, batch_id: int) -> None:
        seen = tables.read("seen", [batch_id - 1]).first()[0] if batch_id else None
        with kept(typed_activity(batch)) as rows:
            newest = rows.agg(F.greatest(F.max(F.unix_millis("ts")), F.lit(seen)).cast("long").alias("ms"))
            values = open_window_rows(rows, seen_ms=seen)
            if batch_id:
                values = values.unionByName(tables.read("open", [batch_id - 1]).drop("rank"))
            reached = newest.first()[0]
            closes = F.unix_millis("window_start") + WINDOW_S * 1000
            shut = F.coalesce(closes <= F.lit(reached) - DELAY_S * 1000, F.lit(False))
            with kept(top_values(values, 2, "temperature", group)) as best:
                best = best.select(*group, "rank", "temperature")
                tables.append({"closed": best.where(shut), "open": best.where(~shut), "seen": newest}, batch_id)

    return start_batches(read_table_stream(spark, topic_base, "activity_messages", max_files_per_trigger),
                         "top2_temperatures", rank, trigger)


def sensor_to_topic(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Publish each reading of the space-separated feed as ``id-temperature``
    (see :func:`~eventlens.streaming.carried.publish`)."""
    lines = read_table_stream(spark, topic_base, "sensor_lines", max_files_per_trigger)
    return publish(lines, "sensor_to_topic", out, reading_messages, "line_no", trigger)


def member_profiles_publish(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Publish the profile of each member line as one JSON message."""
    def messages(lines: DataFrame) -> DataFrame:
        return parse_member_lines(lines).select("line_no", F.to_json(F.struct(*PROFILE_FIELDS)).alias("value"))

    lines = read_table_stream(spark, topic_base, "member_lines", max_files_per_trigger)
    return publish(lines, "member_profiles_publish", out, messages, "line_no", trigger)


def sensor_latest_hash(
    spark: SparkSession, topic_base: str, client_factory: Callable[[], object], trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep one hash of each sensor's newest temperature.  Lines arrive in
    order, so a micro-batch's newest readings replace earlier ones, and
    replaying it sets the same values."""
    def publish_latest(batch: DataFrame, batch_id: int) -> None:
        write_hashes(latest_commands(split_valid(parse_sensor_lines(batch))[0]), client_factory)

    lines = read_table_stream(spark, topic_base, "sensor_lines", max_files_per_trigger)
    return start_batches(lines, "sensor_latest_hash", publish_latest, trigger)


def settlement_latest_upsert(
    spark: SparkSession,
    topic_base: str,
    url: str,
    table: str,
    properties: dict | None = None,
    progress_table: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a database table of settlements keyed by settlement id holding
    the latest delivered version: each micro-batch's latest version per id
    (largest offset, then array position) is merged in, replacing a row only
    when its offset is not older, so replayed messages change nothing; ids
    absent from a micro-batch stay."""
    from eventlens.functions import json as J
    from eventlens.sinks.writers import jdbc_upsert

    recs = E.record_maps(E.unnest(E.route(read_table_stream(spark, topic_base, "his_envelopes"))
                                  .where(F.col("type") == E.SETTLEMENT)))
    fields = {
        "settlement_id": ("settlementId", E.ID),
        "self_paying_amount": ("settlementSelfPayingAmount", E.MONEY),
        "is_del": ("isDel", "smallint"),
        "hospital_soid": ("hospitalSoid", E.ID),
    }
    typed = recs.select(
        "msg_offset",
        "position",
        *[E.typed_value(J.record_text(F.col("_m"), src), t).alias(n) for n, (src, t) in fields.items()],
    ).where(F.col("settlement_id").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("settlement_id").agg(
            F.max_by(
                F.struct("msg_offset", "self_paying_amount", "is_del", "hospital_soid"),
                F.struct("msg_offset", "position"),
            ).alias("v")
        ).select("settlement_id", "v.*")
        jdbc_upsert(latest, url, table, ["settlement_id"], properties, batch_id, progress_table,
                    delete_missing=False, newer_than="msg_offset")

    name = "settlement_latest"
    w = typed.writeStream.queryName(name).foreachBatch(merge).option("checkpointLocation", checkpoint_for(spark, name))
    return (w.trigger(**trigger) if trigger else w).start()


# Tables that a load of the hospital topic fills, by message type.
HOSPITAL_TABLES = {E.REGISTRATION: "registrations", E.SETTLEMENT: "settlements", E.PRESCRIPTION: "prescriptions"}


def hospital_tables(
    spark: SparkSession, topic_base: str, out: str, name: str = "hospital_tables", trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load the hospital topic into typed tables from one read: registrations,
    settlements, prescriptions, a ``quarantine`` of invalid messages and a
    ``ledger`` of the rows that each message added to its table.

    All five take a micro-batch together (see
    :class:`~eventlens.sinks.commits.TableSet`, which also reads them), so a
    stop at any moment neither loses nor repeats rows."""
    tables = TableSet(spark, out)
    target = F.coalesce(
        *[F.when((F.col("status") == "ok") & (F.col("type") == code), F.lit(t)) for code, t in HOSPITAL_TABLES.items()],
        F.lit("quarantine"),
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and kept while the five tables are written.
        with kept(E.route(batch).where(F.col("status") != "other").drop("envelope")) as routed:
            tables.append(
                {t: E.typed_routed(routed, code) for code, t in HOSPITAL_TABLES.items()}
                | {
                    "quarantine": routed.where(F.col("status") != "ok").select(
                        "msg_offset", F.col("status").alias("reason"), "value"
                    ),
                    "ledger": routed.select(
                        "msg_offset", target.alias("target"),
                        F.when(F.col("status") == "ok", F.size("records")).otherwise(1).cast("bigint").alias("rows_written"),
                    ),
                },
                batch_id,
            )

    return start_batches(read_table_stream(spark, topic_base, "his_envelopes", max_files_per_trigger), name, load, trigger)


def abandoned_carts(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The changelog of items left in carts: an entry is added when a visitor
    puts an item in the cart and taken back when they buy it or put it there
    again.  :func:`eventlens.streaming.latest.current_entries` of ``out`` is
    the current list, equal to the batch job's."""
    steps = cart_steps(read_table_stream(spark, topic_base, "user_behavior", max_files_per_trigger))
    changes = newest_changelog(
        steps.withColumn("last_cart_ts", F.col("ts")).withColumn("open", ~F.col("bought")),
        ["user_id", "item_id"], ["ts", "bought"], ["last_cart_ts"], "open",
    )
    with keyed_state(spark):
        return _start(changes, "abandoned_carts", "parquet", out, trigger=trigger)


def hospital_daily_close(
    spark: SparkSession, topic_base: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The changelog of what each hospital record adds to its day: a newer
    version takes back what the one before added, and a deletion adds nothing
    new.  :func:`eventlens.operators.envelopes.daily_figures` of ``out``, with
    :func:`eventlens.streaming.latest.change` as sign, gives the current
    figures."""
    versions = E.record_versions(read_table_stream(spark, topic_base, "his_envelopes", max_files_per_trigger))
    changes = newest_changelog(
        versions, ["type", "id"], ["msg_offset", "position"], ["hospital_soid", "day_start_ms", "amount"], "counted"
    )
    with keyed_state(spark):
        return _start(changes, "hospital_daily_close", "parquet", out, trigger=trigger)


def sensor_sliding_count_windows(
    spark: SparkSession, topic_base: str, out: str, size: int = 100, slide: int = 20, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sliding count windows over the comma feed.  ``windows`` of the table set
    at ``out`` gets each window once it closes; ``open`` keeps the rows that
    later windows need, at most ``size`` per micro-batch.

    Rows are numbered across all tasks, and both tables take a micro-batch
    together, so a restart goes on with the open window."""
    tables = TableSet(spark, out)

    def advance(batch: DataFrame, batch_id: int) -> None:
        earlier = tables.read("open", [batch_id - 1]) if batch_id else None
        seen = earlier.agg(F.max("number")).first()[0] if earlier else None
        seen = -1 if seen is None else seen
        numbered = global_ordinal(leading_integers(batch).select("line_no", "lead"), ["line_no"], "number")
        rows = numbered.withColumn("number", F.col("number") + (seen + 1))
        if earlier:
            rows = rows.unionByName(earlier)
        with kept(rows) as rows:
            newest = rows.agg(F.max("number")).first()[0]
            closed = id_sum_windows(rows, size, slide).where(F.col("window_no") * slide > seen + 1)
            tables.append({"windows": closed, "open": rows.where(F.col("number") > (newest or 0) - size)}, batch_id)

    topic = read_table_stream(spark, topic_base, "sensor_lines", max_files_per_trigger)
    return start_batches(topic, "sensor_sliding_count_windows", advance, trigger)
