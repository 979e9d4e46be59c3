"""Order topic jobs: parsing, tumbling, hopping and session sums, late
orders and product totals.

``order_messages`` mixes ``user@product@amount`` lines (stamped with their
arrival time) and JSON orders carrying their own ``rowtime`` (epoch ms).
Windowed sums replay the topic in ``msg_offset`` order with a bounded-delay
watermark; on a stream the same functions use Spark's watermark.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_to_timestamp
from eventlens.operators.ingest import parse_order_messages, split_valid
from eventlens.operators.ordering import OrderBuckets, plan_buckets
from eventlens.operators.windows import session_aggregate, window_aggregate, with_watermark_column
from eventlens.sources.tables import read_table, task_count


def parsed_orders(spark: SparkSession, base: str) -> DataFrame:
    return parse_order_messages(read_table(spark, base, "order_messages", ["msg_offset", "arrival_ms", "value"]))


def orders(spark: SparkSession, base: str) -> DataFrame:
    """Valid orders: ``msg_offset, user, product, amount, rowtime``."""
    good, _ = split_valid(parsed_orders(spark, base))
    return good.select("msg_offset", "user", "product", "amount", "rowtime")


def order_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed order rows of every valid message."""
    return orders(spark, base)


def order_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that are not valid orders, for quarantine."""
    _, bad = split_valid(parsed_orders(spark, base))
    return bad.select("msg_offset", "value")


def _offset_buckets(spark: SparkSession, base: str) -> OrderBuckets:
    """Arrival ranges planned on the raw ``msg_offset`` column."""
    return plan_buckets(read_table(spark, base, "order_messages", ["msg_offset"]), "msg_offset")


def _timed(spark: SparkSession, base: str) -> DataFrame:
    return orders(spark, base).withColumn("event_time", epoch_to_timestamp("rowtime", "ms"))


def windowed_amounts(
    df: DataFrame, size_s: float, slide_s: float | None, delay_s: float, buckets: OrderBuckets | None = None
) -> DataFrame:
    """Amount per user, product and window, late rows dropped per window."""
    sums = window_aggregate(
        df,
        "event_time",
        ["user", "product"],
        [F.sum("amount").alias("amount_sum")],
        size_s,
        slide_s,
        lateness=(["msg_offset"], delay_s),
        buckets=buckets,
    )
    return sums.select("user", "product", F.col("window.start").alias("window_start"), "amount_sum")


def order_tumbling_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount per user and product in 2 s windows with a 2 s watermark."""
    return windowed_amounts(_timed(spark, base), 2, None, 2, _offset_buckets(spark, base))


def order_hopping_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount per user and product in 10 s windows sliding every 5 s."""
    return windowed_amounts(_timed(spark, base), 10, 5, 2, _offset_buckets(spark, base))


def order_session_sums(spark: SparkSession, base: str, gap_s: float = 12) -> DataFrame:
    """Amount per user and product in sessions closed by ``gap_s`` of silence."""
    sessions = session_aggregate(
        _timed(spark, base), "event_time", ["user", "product"], {"amount_sum": F.col("amount")}, gap_s,
        tasks=task_count(spark, base, "order_messages"),
    )
    return sessions.select(
        "user",
        "product",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "amount_sum",
    )


def late_order_rows(spark: SparkSession, base: str, delay_ms: int = 3500) -> DataFrame:
    """Orders whose rowtime is below the watermark (largest earlier rowtime
    minus ``delay_ms``) when they arrive."""
    marked = with_watermark_column(
        orders(spark, base), ["msg_offset"], "rowtime", delay_ms / 1000, _offset_buckets(spark, base)
    )
    late = marked.where(F.col("rowtime") < F.col("watermark_ms"))
    return late.select(
        "msg_offset",
        "rowtime",
        F.col("watermark_ms").alias("watermark"),
        (F.col("watermark_ms") - F.col("rowtime")).alias("lag_ms"),
    )


def order_product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order count and amount per product over the whole topic."""
    return (
        orders(spark, base)
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_sum"))
    )


def order_product_sets(spark: SparkSession, base: str, one_in: int = 50) -> DataFrame:
    """Sets of products that at least one in ``one_in`` baskets holds, with the
    number of these baskets.  A basket is what one user orders on one UTC day."""
    day = F.floor(F.col("rowtime") / 86_400_000)
    baskets = orders(spark, base).groupBy("user", day.alias("day")).agg(F.collect_set("product").alias("items"))
    total = baskets.count()
    # The share is a fraction that binary numbers miss, so it is met exactly
    # in whole numbers afterwards.
    sets = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets
    return sets.where(F.col("freq") * one_in >= total).select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))
