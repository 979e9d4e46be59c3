"""Hospital topic jobs: routing, quarantine, unnesting, running KPIs, the
per-metric hashes they feed, windowed counts and a latest-version table.

``his_envelopes`` holds one JSON envelope per message.  The KPI board reads
the topic once: each message is parsed once, routed by its type code and
its records exploded once, and one grouped aggregation produces all three
metrics.  Amounts are summed as exact decimals and rounded half up to six
places at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import json as J
from eventlens.functions.text import plain_decimal_text
from eventlens.functions.time import epoch_to_timestamp, floor_to
from eventlens.operators import envelopes as E
from eventlens.operators.changelog import changelog_from_snapshots, snapshots_by_arrival
from eventlens.operators.ordering import plan_buckets
from eventlens.operators.windows import with_watermark_column
from eventlens.sinks.commits import TableSet
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from eventlens.streaming.checkpoints import checkpoint_root

TOPIC = "his_envelopes"


def _topic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC, ["msg_offset", "arrival_ms", "value"])


def route_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose ``input.type`` is one of the routed codes."""
    routed = E.route(_topic(spark, base))
    return routed.where(F.col("type").isin(list(E.ROUTES))).select(
        "msg_offset", F.col("type").cast("int").alias("type")
    )


def envelope_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot be routed and unnested, with the first reason:
    ``not_json``, ``no_type`` or ``no_array``."""
    routed = E.route(_topic(spark, base))
    bad = routed.where(F.col("status").isin("not_json", "no_type", "no_array"))
    return bad.select("msg_offset", F.col("status").alias("reason"))


def envelope_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and records per type code (NULL type for unparseable ones);
    records count the elements of every array directly under ``message``."""
    msgs = J.with_parsed(_topic(spark, base), "v", "value")
    parts = F.map_values(F.try_variant_get(F.col("v"), "$.message", "map<string,variant>"))
    records = F.aggregate(
        F.coalesce(parts, F.array().cast("array<variant>")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.coalesce(F.array_size(F.try_variant_get(x, "$", "array<variant>")), F.lit(0)),
    )
    typed = msgs.select(J.integer_at(F.col("v"), "$.input.type", "bigint").alias("type"), records.alias("n"))
    return typed.groupBy("type").agg(F.count(F.lit(1)).alias("messages"), F.sum("n").alias("records"))


def metric_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per routed record: ``msg_offset``, ``metric``, ``amount``."""
    return E.metric_records(_topic(spark, base))


def kpi_totals(records: DataFrame) -> DataFrame:
    """Count and exact amount total per metric (unrounded)."""
    return records.groupBy("metric").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("exact_sum"))


def hospital_kpi_board(spark: SparkSession, base: str) -> DataFrame:
    """The three running KPIs from one read of the topic, one row per metric
    that has records."""
    totals = kpi_totals(metric_records(spark, base))
    return totals.select("metric", "count", E.round_money(F.col("exact_sum")).alias("sum"))


def _single_kpi(spark: SparkSession, base: str, code: int) -> DataFrame:
    metric = E.METRICS[code][0]
    recs = metric_records(spark, base).where(F.col("metric") == metric)
    return recs.agg(F.count(F.lit(1)).alias("count"), E.round_money(F.sum("amount")).alias("sum"))


def registration_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Running count of registration records."""
    return _single_kpi(spark, base, E.REGISTRATION).select("count")


def charge_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Running count of settlement records and sum of the self-paid amount."""
    return _single_kpi(spark, base, E.SETTLEMENT)


def prescription_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Running count of herb prescription records and sum of their amount."""
    return _single_kpi(spark, base, E.PRESCRIPTION)


def kpi_hash_fields(spark: SparkSession, base: str) -> DataFrame:
    """The ``(key, field, value)`` strings written to the per-metric hashes:
    ``count`` for every metric, ``sum`` for the summed ones (exact, plain
    text, ``null`` when nothing was summed)."""
    totals = kpi_totals(metric_records(spark, base))
    summed = [m for m, f in E.METRICS.values() if f]
    fields = totals.select(
        F.col("metric").alias("key"),
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("field"), F.col("count").cast("string").alias("value")),
                F.when(
                    F.col("metric").isin(summed),
                    F.struct(
                        F.lit("sum").alias("field"),
                        F.coalesce(plain_decimal_text("exact_sum"), F.lit("null")).alias("value"),
                    ),
                ),
            )
        ).alias("f"),
    )
    return fields.where(F.col("f").isNotNull()).select("key", "f.field", "f.value")


def kpi_board_changelog(spark: SparkSession, base: str, batches: int = 64) -> DataFrame:
    """Changelog of the KPI board as the topic arrives in ``batches`` offset
    ranges: when a metric changes, its old row is retracted (``is_add``
    false) and the new row added."""
    recs = metric_records(spark, base)
    raw = read_table(spark, base, TOPIC, ["msg_offset"]).agg(F.min("msg_offset"), F.max("msg_offset")).first()
    snaps, last = snapshots_by_arrival(
        recs,
        "msg_offset",
        ["metric"],
        [F.count(F.lit(1)).alias("count"), F.sum("amount").alias("exact_sum")],
        batches,
        value_cols=["count", "exact_sum"],
        bounds=(raw[0], raw[1]),
    )
    board = snaps.select("batch", "metric", "count", E.round_money(F.col("exact_sum")).alias("sum"))
    return changelog_from_snapshots(board, "batch", last)


def unnest_registrations(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per registration record."""
    return E.typed_records(_topic(spark, base), E.REGISTRATION)


def unnest_settlements(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per settlement record."""
    return E.typed_records(_topic(spark, base), E.SETTLEMENT)


def unnest_prescriptions(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per herb prescription record."""
    return E.typed_records(_topic(spark, base), E.PRESCRIPTION)


def _records_with(spark: SparkSession, base: str, code: int, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Records of one type with a few typed fields (read by name, any spelling)."""
    recs = E.record_maps(E.unnest(E.route(_topic(spark, base)).where(F.col("type") == code)))
    cols = [E.typed_value(J.record_text(F.col("_m"), src), t).alias(name) for name, (src, t) in fields.items()]
    return recs.select("msg_offset", "position", *cols)


def registrations_per_10min(spark: SparkSession, base: str, delay_s: int = 20) -> DataFrame:
    """Registrations per hospital in 10-minute windows of the record time,
    late records dropped with a 20 s watermark in (offset, position) order."""
    recs = _records_with(
        spark, base, E.REGISTRATION, {"ts": ("ts", "bigint"), "hospital_soid": ("HospitalSoid", E.ID)}
    ).where(F.col("ts").isNotNull() & F.col("hospital_soid").isNotNull())
    buckets = plan_buckets(read_table(spark, base, TOPIC, ["msg_offset"]), "msg_offset")
    marked = with_watermark_column(recs, ["msg_offset", "position"], "ts", delay_s, buckets)
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(600_000))
    kept = marked.withColumn("_start", start).where(
        F.col("watermark_ms").isNull() | (F.col("_start") + F.lit(600_000) > F.col("watermark_ms"))
    )
    return kept.groupBy("hospital_soid", epoch_to_timestamp("_start", "ms").alias("window_start")).agg(
        F.count(F.lit(1)).alias("registrations")
    )


def hospital_hourly_charges(spark: SparkSession, base: str) -> DataFrame:
    """Settlement count and self-paid total per hospital and UTC hour of the
    record time."""
    recs = _records_with(
        spark,
        base,
        E.SETTLEMENT,
        {
            "ts": ("ts", "bigint"),
            "hospital_soid": ("hospitalSoid", E.ID),
            "amount": ("settlementSelfPayingAmount", E.EXACT_AMOUNT),
        },
    ).where(F.col("ts").isNotNull() & F.col("hospital_soid").isNotNull())
    hour = epoch_to_timestamp(floor_to("ts", 3_600_000), "ms")
    return recs.groupBy("hospital_soid", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("settlements"), E.round_money(F.sum("amount")).alias("self_paid")
    )


def settlement_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per settlement id, the record delivered last (largest offset, then
    array position): a partial aggregate, so a busy id is combined before
    the shuffle."""
    recs = _records_with(
        spark,
        base,
        E.SETTLEMENT,
        {
            "settlement_id": ("settlementId", E.ID),
            "self_paying_amount": ("settlementSelfPayingAmount", E.MONEY),
            "is_del": ("isDel", "smallint"),
            "hospital_soid": ("hospitalSoid", E.ID),
        },
    ).where(F.col("settlement_id").isNotNull())
    latest = recs.groupBy("settlement_id").agg(
        F.max_by(
            F.struct("msg_offset", "self_paying_amount", "is_del", "hospital_soid"),
            F.struct("msg_offset", "position"),
        ).alias("v")
    )
    return latest.select("settlement_id", "v.msg_offset", "v.self_paying_amount", "v.is_del", "v.hospital_soid")


def settlement_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Final state of the settlements table keyed by settlement id."""
    return settlement_latest_versions(spark, base)


def topic_read_from_offset(spark: SparkSession, base: str, start: int | None = None) -> DataFrame:
    """Every message with ``msg_offset >= start`` (all messages by default),
    unchanged; the streaming form records progress in its checkpoint."""
    msgs = _topic(spark, base)
    return msgs if start is None else msgs.where(F.col("msg_offset") >= F.lit(start))


def hospital_daily_prescriptions(spark: SparkSession, base: str) -> DataFrame:
    """Herb prescription count and amount per hospital and UTC day of the
    record time (records with a time and a hospital); amounts are exact and
    rounded half up to six decimals, NULL when none could be summed."""
    recs = _records_with(
        spark,
        base,
        E.PRESCRIPTION,
        {
            "ts": ("ts", "bigint"),
            "hospital_soid": ("hospitalSoid", E.ID),
            "amount": ("recipeAmount", E.EXACT_AMOUNT),
        },
    ).where(F.col("ts").isNotNull() & F.col("hospital_soid").isNotNull())
    day = epoch_to_timestamp(floor_to("ts", 86_400_000), "ms")
    return recs.groupBy("hospital_soid", day.alias("day")).agg(
        F.count(F.lit(1)).alias("prescriptions"), E.round_money(F.sum("amount")).alias("amount")
    )


def hospital_daily_close(spark: SparkSession, base: str) -> DataFrame:
    """Records and exact amounts per hospital and UTC day of the record time,
    each record counted once in its latest version and not if that is
    deleted."""
    entry = F.struct("counted", "hospital_soid", "day_start_ms", "amount")
    latest = E.record_versions(_topic(spark, base)).groupBy("type", "id").agg(
        F.max_by(entry, F.struct("msg_offset", "position")).alias("v")
    )
    return E.daily_figures(latest.where("v.counted").select("type", "v.*"), F.lit(1))


def hospital_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the whole topic into a new set of typed tables below the
    checkpoint folder (:func:`eventlens.streaming.jobs.hospital_tables`) and
    return its ledger: per message, its table and the rows it added there."""
    name = f"hospital-tables-{uuid.uuid4().hex}"
    out = f"{checkpoint_root(spark)}/{name}-data"
    jobs.hospital_tables(spark, base, out, name, {"availableNow": True}).awaitTermination()
    return TableSet(spark, out).read("ledger")
