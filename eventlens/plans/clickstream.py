"""Clickstream jobs: counts, rankings, hopping and gapped windows, sessions,
duplicates and approximate distinct counts.

Two inputs carry the clickstream: ``user_behavior`` (typed rows, epoch
seconds in ``ts``) and ``behavior_lines`` (raw CSV text with an arrival
position ``line_no``).  Every function takes ``(spark, base)`` where ``base``
is the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import day_start, epoch_to_timestamp, hour_start
from eventlens.operators.changelog import changelog_from_snapshots, snapshots_by_arrival
from eventlens.operators.ingest import parse_behavior_lines, split_valid
from eventlens.operators.ordering import OrderBuckets, next_of_key, plan_buckets
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import (
    contending_panes,
    gapped_window_aggregate,
    pane_counts,
    session_aggregate,
    sum_panes,
    window_aggregate,
    with_watermark_column,
)
from eventlens.sources.tables import read_table, task_count

# Sketch size for approximate distinct counts: 2^14 registers (about 0.8%
# relative standard error); small sets are kept exactly by the sketch.
HLL_LG_K = 14

VIEW = "pv"


def _behavior(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "user_behavior", cols or None)


def _behavior_by(spark: SparkSession, base: str, keys: list[str], *others: str) -> DataFrame:
    """Rows with equal ``keys`` in one task.  Where nearly every row has keys of
    its own, combining them before the shuffle saves nothing, and a task's memory
    grows with its share of the table; so there are more tasks for more rows."""
    return _behavior(spark, base, *keys, *others).repartition(task_count(spark, base, "user_behavior"), *keys)


def behavior_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw clickstream lines parsed into typed columns plus ``valid``."""
    return parse_behavior_lines(read_table(spark, base, "behavior_lines", ["line_no", "line"]))


def category_counts(events: DataFrame) -> DataFrame:
    """Events per category; the NULL category is one row with count 0."""
    return events.groupBy("category_id").agg(F.count("category_id").alias("cnt"))


def top_categories(events: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` categories with most events (ties to the smaller id)."""
    counts = category_counts(events.where(F.col("category_id").isNotNull()))
    return top_n(counts, n, [F.col("cnt").desc(), F.col("category_id").asc()])


def category_top2_ranked(spark: SparkSession, base: str) -> DataFrame:
    """The two categories with most events over all rows, with their rank."""
    ranked = top_categories(_behavior(spark, base, "category_id"), 2)
    return ranked.select("rownum", "category_id", "cnt")


def category_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per category (a streaming frame gives the same running counts
    in update or complete mode)."""
    return category_counts(_behavior(spark, base, "category_id"))


def item_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views (behavior exactly ``pv``) per item."""
    views = _behavior(spark, base, "item_id", "behavior").where(F.col("behavior") == VIEW)
    return views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))


def hot_items(events: DataFrame, n: int = 3, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Top ``n`` viewed items per hopping window, ranked by count then item."""
    views = events.where(F.col("behavior") == VIEW)
    panes = contending_panes(pane_counts(views, "ts", ["item_id"], slide_s), "item_id", n, size_s, slide_s)
    counts = sum_panes(panes, ["item_id"], size_s, slide_s)
    counts = counts.withColumn("window_end_ms", (F.col("window_start_s") + F.lit(size_s)) * F.lit(1000))
    ranked = top_n(counts, n, [F.col("cnt").desc(), F.col("item_id").asc()], partition_by=["window_end_ms"])
    return ranked.select("window_end_ms", "rownum", "item_id", "cnt")


def hot_items_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Every five minutes, the three most viewed items of the last hour."""
    return hot_items(_behavior(spark, base, "item_id", "behavior", "ts"))


def hourly_unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct visitors per UTC hour (HLL sketch per hour)."""
    rows = _behavior(spark, base, "user_id", "ts")
    return rows.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("visitors")
    )


def daily_distinct_items_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct viewed items per UTC day (HLL sketch per day)."""
    views = _behavior(spark, base, "item_id", "behavior", "ts").where(F.col("behavior") == VIEW)
    return views.groupBy(day_start("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", HLL_LG_K)).alias("items")
    )


def duplicate_click_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered more than once (all columns equal, NULLs equal)."""
    cols = ["user_id", "item_id", "category_id", "behavior", "ts"]
    counted = _behavior_by(spark, base, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def item_behavior_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per item and UTC day: all events and events of each behavior."""
    rows = _behavior(spark, base, "item_id", "behavior", "ts")
    b = F.col("behavior")
    per = {k: F.count(F.when(b == k, F.lit(1))).alias(k) for k in ("pv", "cart", "fav", "buy")}
    return rows.groupBy("item_id", day_start("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), *per.values()
    )


def user_click_sessions(spark: SparkSession, base: str, gap_s: int = 1800) -> DataFrame:
    """Per visitor, sessions separated by more than ``gap_s`` without events."""
    rows = _behavior(spark, base, "user_id", "behavior", "ts").withColumn("event_time", epoch_to_timestamp("ts", "s"))
    sessions = session_aggregate(
        rows,
        "event_time",
        ["user_id"],
        {"events": F.lit(1), "views": F.when(F.col("behavior") == VIEW, 1).otherwise(0)},
        gap_s,
        tasks=task_count(spark, base, "user_behavior"),
    )
    return sessions.select(
        "user_id",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "events",
        "views",
    )


# ---------------------------------------------------------------- raw lines


def behavior_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the valid raw clickstream lines."""
    good, _ = split_valid(behavior_lines(spark, base))
    return good.select(
        "line_no", "user_id", "item_id", "category_id", "behavior", epoch_to_timestamp("ts", "s").alias("ts")
    )


def behavior_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw clickstream lines that fail validation, unchanged."""
    _, bad = split_valid(behavior_lines(spark, base))
    return bad.select("line_no", "line")


def _line_buckets(spark: SparkSession, base: str) -> OrderBuckets:
    """Arrival ranges planned on the raw ``line_no`` column (one narrow scan)."""
    return plan_buckets(read_table(spark, base, "behavior_lines", ["line_no"]), "line_no")


def _line_bounds(spark: SparkSession, base: str) -> tuple[int, int]:
    r = read_table(spark, base, "behavior_lines", ["line_no"]).agg(F.min("line_no"), F.max("line_no")).first()
    return r[0], r[1]


def _valid_lines(spark: SparkSession, base: str) -> DataFrame:
    good, _ = split_valid(behavior_lines(spark, base))
    return good.select("line_no", "item_id", "category_id", "behavior", "ts")


def late_click_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid lines whose event time is behind the watermark when they arrive."""
    return late_lines(_valid_lines(spark, base), _line_buckets(spark, base))


def late_lines(
    lines: DataFrame, buckets: OrderBuckets | None = None, seen_ms: int | None = None, delay_s: int = 1
) -> DataFrame:
    """Valid lines (``line_no``, ``ts``) behind the watermark of the lines
    before them, and of earlier ones with times up to ``seen_ms``."""
    timed = lines.withColumn("ts_ms", F.try_multiply(F.col("ts"), F.lit(1000)))
    marked = with_watermark_column(timed, ["line_no"], "ts_ms", delay_s, buckets, seen_ms)
    wm = (F.col("watermark_ms") / 1000).cast("long")
    late = marked.where(F.col("ts_ms") < F.col("watermark_ms"))
    return late.select("line_no", "ts", wm.alias("watermark"), (wm - F.col("ts")).alias("lag_s"))


def item_hopping_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per item in 30 s windows sliding every 15 s, late rows dropped
    per window with a one-second watermark in arrival order."""
    rows = _valid_lines(spark, base).withColumn("event_time", epoch_to_timestamp("ts", "s"))
    counts = window_aggregate(
        rows,
        "event_time",
        ["item_id"],
        [F.count(F.lit(1)).alias("cnt")],
        30,
        15,
        lateness=(["line_no"], 1),
        buckets=_line_buckets(spark, base),
    )
    return counts.select("item_id", F.col("window.start").alias("window_start"), "cnt")


def item_gapped_window_counts(
    spark: SparkSession, base: str, size_s: int = 5, slide_s: int = 10, delay_s: int = 1
) -> DataFrame:
    """Events per item in windows ``[k*slide, k*slide + size)`` (rows in the
    gaps belong to no window), window end in epoch ms, late rows dropped."""
    rows = _valid_lines(spark, base).withColumn("event_time", epoch_to_timestamp("ts", "s"))
    counts = gapped_window_aggregate(
        rows,
        "event_time",
        ["item_id"],
        [F.count(F.lit(1)).alias("cnt")],
        size_s,
        slide_s,
        lateness=(["line_no"], delay_s),
        buckets=_line_buckets(spark, base),
    )
    return counts.select("item_id", "window_end_ms", "cnt")


def category_top2_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Final state of the keyed table holding the two categories with most
    valid raw events (what the upsert sink keeps in the database)."""
    return top_categories(_valid_lines(spark, base), 2).select("category_id", "cnt")


def category_top2_changelog(spark: SparkSession, base: str, batches: int = 64) -> DataFrame:
    """Changelog of the top-two categories as the raw lines arrive, cut into
    ``batches`` arrival ranges: after each range, rows that left the top two
    are retracted (``is_add`` false) and rows that entered are added."""
    rows = _valid_lines(spark, base)
    snaps, last = snapshots_by_arrival(
        rows,
        "line_no",
        ["category_id"],
        [F.count(F.lit(1)).alias("cnt")],
        batches,
        value_cols=["cnt"],
        bounds=_line_bounds(spark, base),
    )
    ranked = top_n(snaps, 2, [F.col("cnt").desc(), F.col("category_id").asc()], partition_by=["batch"])
    return changelog_from_snapshots(ranked.select("batch", "rownum", "category_id", "cnt"), "batch", last)



def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views (behavior exactly ``pv``) per UTC hour of event time; the
    hour is given by its start in epoch milliseconds."""
    views = _behavior(spark, base, "behavior", "ts").where(F.col("behavior") == VIEW)
    hour_ms = (F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))) * F.lit(1000)
    return views.groupBy(hour_ms.alias("hour_start_ms")).agg(F.count(F.lit(1)).alias("views"))


def category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category, how many distinct visitors viewed, carted, favoured and
    bought, and the share of viewers who bought.

    Exact distinct counts in two aggregations: first one row per (category,
    visitor) with a flag per step, then the flags are summed per category.
    """
    rows = _behavior_by(spark, base, ["category_id", "user_id"], "behavior").where(F.col("category_id").isNotNull())
    b = F.col("behavior")
    steps = {"pv": "viewers", "cart": "carters", "fav": "favourers", "buy": "buyers"}
    per_user = rows.groupBy("category_id", "user_id").agg(
        *[F.max((b == k).cast("int")).alias(k) for k in steps]
    )
    funnel = per_user.groupBy("category_id").agg(
        *[F.sum(F.coalesce(F.col(k), F.lit(0))).alias(name) for k, name in steps.items()],
        F.sum(F.when((F.col("pv") == 1) & (F.col("buy") == 1), 1).otherwise(0)).alias("viewer_buyers"),
    )
    return funnel.select(
        "category_id",
        *steps.values(),
        F.when(F.col("viewers") > 0, F.round(F.col("viewer_buyers") / F.col("viewers"), 6)).alias("view_to_buy"),
    )


def cart_steps(events: DataFrame) -> DataFrame:
    """Cart and purchase rows with ``bought``.  Of one visitor and item, the
    row with the largest ``(ts, bought)`` tells whether the item is still in
    the cart: a purchase in the same second settles it."""
    steps = events.where(F.col("behavior").isin("cart", "buy"))
    return steps.select("user_id", "item_id", "ts", (F.col("behavior") == "buy").alias("bought"))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Items that visitors put in the cart and haven't bought since, with the
    time they last put them there."""
    last = cart_steps(_behavior(spark, base, "user_id", "item_id", "behavior", "ts")).groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "bought")).alias("last")
    )
    return last.where(~F.col("last.bought")).select("user_id", "item_id", F.col("last.ts").alias("last_cart_ts"))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the visitors first seen on each UTC day (``cohort_day``, days since
    1970), how many were seen again ``day_no`` days later.

    Each visitor's distinct days are combined before and after one shuffle, so
    a busy visitor ships a few days per task, and the first of them is the
    cohort: no join is needed."""
    day = F.floor(F.col("ts") / 86_400).cast("bigint")
    days = _behavior(spark, base, "user_id", "ts").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    seen = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    return seen.groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("day_no")).agg(
        F.count(F.lit(1)).alias("visitors")
    )


def next_views(views: DataFrame, n: int = 3, buckets: OrderBuckets | None = None) -> DataFrame:
    """For each item, the ``n`` others that the same visitor most often views
    next, over ``views`` (``user_id``, ``item_id``, ``ts``, ``line_no``)."""
    steps = next_of_key(views, ["user_id"], ["ts", "line_no"], {"next_item_id": "item_id"}, buckets)
    counts = steps.where(F.col("next_item_id") != F.col("item_id")).groupBy("item_id", "next_item_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    ranked = top_n(counts, n, [F.col("cnt").desc(), F.col("next_item_id").asc()], partition_by=["item_id"])
    return ranked.select("item_id", "rownum", "next_item_id", "cnt")


def next_viewed_items(spark: SparkSession, base: str) -> DataFrame:
    """For each item, the three items that visitors most often view next."""
    good, _ = split_valid(behavior_lines(spark, base))
    return next_views(good.where(F.col("behavior") == VIEW).select("user_id", "item_id", "ts", "line_no"))


def purchase_journeys(spark: SparkSession, base: str) -> DataFrame:
    """For each purchase of an item by a visitor, the views and the last cart
    since their purchase of it before: ``first_view_ts``, ``views`` (distinct
    seconds with a view) and ``last_cart_ts``.

    Rows of one second are combined first, so a visitor who calls up one item
    all day is one row per second at most."""
    b = F.col("behavior")
    steps = _behavior(spark, base, "user_id", "item_id", "behavior", "ts").where(b.isin(VIEW, "cart", "buy"))
    seconds = steps.groupBy("user_id", "item_id", "ts").agg(
        *[F.max(b == behavior).alias(name) for behavior, name in ((VIEW, "viewed"), ("cart", "carted"), ("buy", "bought"))]
    )
    ts = F.col("ts")
    onward = Window.partitionBy("user_id", "item_id").orderBy("ts").rowsBetween(0, Window.unboundedFollowing)
    journeys = seconds.withColumn("buy_ts", F.min(F.when(F.col("bought"), ts)).over(onward))
    return journeys.where(F.col("buy_ts").isNotNull()).groupBy("user_id", "item_id", "buy_ts").agg(
        F.min(F.when(F.col("viewed"), ts)).alias("first_view_ts"), F.count(F.when(F.col("viewed"), 1)).alias("views"),
        F.max(F.when(F.col("carted"), ts)).alias("last_cart_ts"),
    )


def visitor_segments(spark: SparkSession, base: str, segments: int = 5) -> DataFrame:
    """Visitors in ``segments`` groups of similar behavior, numbered from those
    who view least, with their counts of each behavior.

    Visitors with equal counts are one weighted point of the clustering, so
    its input grows with the different counts, not with the visitors."""
    b, kinds = F.col("behavior"), [VIEW, "cart", "fav", "buy"]
    visitors = _behavior(spark, base, "user_id", "behavior").groupBy("user_id").agg(
        *[F.count(F.when(b == kind, 1)).alias(kind) for kind in kinds]
    )
    counts = visitors.groupBy(*kinds).agg(F.count(F.lit(1)).cast("double").alias("visitors"))
    points = counts.withColumn("point", array_to_vector(F.array(*[F.log1p(kind) for kind in kinds])))
    if points.limit(segments + 1).count() <= segments:
        placed = points.withColumn("cluster", F.row_number().over(Window.orderBy(*kinds)))
    else:
        # The points differ, so as many random ones give as many centres.
        placed = KMeans(
            k=segments, initMode="random", featuresCol="point", predictionCol="cluster", weightCol="visitors",
            maxIter=200, tol=1e-9, seed=1,
        ).fit(points).transform(points)
    # One row per cluster.
    viewing = F.sum(F.log1p(VIEW) * F.col("visitors")) / F.sum("visitors")
    means = placed.groupBy("cluster").agg(viewing.alias("mean"))
    numbers = means.select("cluster", F.row_number().over(Window.orderBy("mean", "cluster")).alias("segment"))
    return visitors.join(placed.join(F.broadcast(numbers), "cluster"), kinds).select("user_id", *[visitors[k] for k in kinds], "segment")
