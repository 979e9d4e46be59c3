"""Event-time windows: tumbling, hopping, gapped, session and count windows.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch.  The
same functions take batch or streaming frames:

* on a stream, lateness is Spark's own: ``withWatermark`` plus a windowed
  ``groupBy``; Spark drops rows behind the micro-batch watermark and, in
  append mode, emits each window once when the watermark passes its end;
* on a batch replay of a topic, lateness is evaluated per row in arrival
  order (:func:`with_watermark_column`), which is what a bounded-delay
  source that advances its watermark after every record would drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordering import OrderBuckets, global_ordinal, prior_max

WATERMARK = "watermark_ms"


def _ms(duration_s: float) -> int:
    return int(round(duration_s * 1000))


def _interval(seconds: float) -> str:
    return f"{_ms(seconds)} milliseconds"


def with_watermark_column(
    df: DataFrame,
    order_cols: Sequence[str],
    time_ms_col: str,
    delay_s: float,
    buckets: OrderBuckets | None = None,
    seen_ms: int | None = None,
) -> DataFrame:
    """Add ``watermark_ms``: the largest ``time_ms_col`` of earlier rows in
    arrival order minus ``delay_s`` (NULL before the first timed row).
    ``buckets`` may be planned on the raw input's arrival column to spare a
    pass over the parsed rows; ``seen_ms`` is the largest time of rows that came
    before all of these."""
    out = prior_max(df, order_cols, time_ms_col, "_seen_max", buckets, seen_ms)
    return out.withColumn(WATERMARK, F.col("_seen_max") - F.lit(_ms(delay_s))).drop("_seen_max")


def keep_open_windows(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Drop each (row, window) pair whose window end is at or before the
    row's watermark; rows without a watermark are kept."""
    end_ms = F.unix_millis(F.col(f"{window_col}.end"))
    return df.where(F.col(WATERMARK).isNull() | (end_ms > F.col(WATERMARK)))


def window_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    size_s: float,
    slide_s: float | None = None,
    lateness: tuple[Sequence[str], float] | None = None,
    buckets: OrderBuckets | None = None,
) -> DataFrame:
    """Aggregate ``aggs`` per ``keys`` and window over timestamp ``time_col``.

    ``slide_s`` makes the windows hop (a row lies in ``size/slide`` windows).
    ``lateness=(order_cols, delay_s)`` drops late rows: on a stream through
    ``withWatermark(time_col, delay)``; on a batch frame per row in
    ``order_cols`` order.  The result has a ``window`` struct column.
    """
    slide = _interval(slide_s) if slide_s else None
    if df.isStreaming:
        if lateness is not None:
            df = df.withWatermark(time_col, _interval(lateness[1]))
        w = F.window(time_col, _interval(size_s), slide) if slide else F.window(time_col, _interval(size_s))
        return df.groupBy(*keys, w.alias("window")).agg(*aggs)
    if lateness is not None:
        order_cols, delay = lateness
        df = with_watermark_column(df.withColumn("_t_ms", F.unix_millis(time_col)), order_cols, "_t_ms", delay, buckets)
    w = F.window(time_col, _interval(size_s), slide) if slide else F.window(time_col, _interval(size_s))
    out = df.withColumn("window", w)
    if lateness is not None:
        out = keep_open_windows(out)
    return out.groupBy(*keys, "window").agg(*aggs)


def pane_counts(df: DataFrame, time_s_col: str, keys: Sequence[str], slide_s: int) -> DataFrame:
    """Rows (``_n``) per key and pane of ``slide_s`` (``_pane``, its start),
    with the panes of a key in one partition.  A key has at most one row per
    pane, so even a hot key is small here."""
    t = F.col(time_s_col)
    panes = df.groupBy(*keys, (t - F.pmod(t, F.lit(slide_s))).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    return panes.repartition(*keys) if keys else panes


def paned_hopping_count(
    df: DataFrame,
    time_s_col: str,
    keys: Sequence[str],
    size_s: int,
    slide_s: int,
    out_col: str = "cnt",
) -> DataFrame:
    """Row counts per key in hopping windows, computed from slide-sized panes.

    Rows are first counted per key and pane (``floor(t / slide)``) with
    map-side partial aggregation; only the pane counts are copied into the
    ``size / slide`` windows that contain them.  This keeps the expansion off
    the raw rows when the ratio is large (an hour sliding every five minutes
    copies each row twelve times), and the copies are summed where the
    panes of a key already are, without another shuffle.  Returns
    ``window_start_s`` (epoch seconds) with ``keys`` and ``out_col``.
    """
    return sum_panes(pane_counts(df, time_s_col, keys, slide_s), keys, size_s, slide_s, out_col)


def sum_panes(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int, out_col: str = "cnt") -> DataFrame:
    """The hopping windows of :func:`paned_hopping_count` from its panes."""
    if size_s % slide_s:
        raise ValueError("paned windows need a size that is a multiple of the slide")
    first = F.col("_pane") - F.lit(size_s - slide_s)
    expanded = panes.select(
        *keys, "_n", F.explode(F.sequence(first, F.col("_pane"), F.lit(slide_s).cast("long"))).alias("window_start_s")
    )
    return expanded.groupBy(*keys, "window_start_s").agg(F.sum("_n").alias(out_col))


def contending_panes(panes: DataFrame, key: str, n: int, size_s: int, slide_s: int) -> DataFrame:
    """``panes`` of :func:`pane_counts` without those that can't matter for the
    ``n`` keys with the largest counts of any window (ties to the smaller key,
    NULL first).

    Every window with a pane counts at least as much for the pane's own first
    ``n`` keys.  A key whose rows in all windows with that pane together don't
    reach the last of them is in none of these windows' first ``n``.
    """
    def rank(count: str) -> Column:
        return F.struct(F.col(count).alias("n"), F.col(key).isNull().alias("none"), F.bitwise_not(F.col(key)).alias("key"))

    order = Window.partitionBy("_pane").orderBy(F.col("_n").desc(), F.col(key).asc())
    ranked = panes.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    # One row per pane.
    least = ranked.where(F.col("_rank") == n).select("_pane", rank("_n").alias("_least"))
    reach = size_s - slide_s
    near = Window.partitionBy(key).orderBy("_pane").rangeBetween(-reach, reach)
    joined = panes.withColumn("_near", F.sum("_n").over(near)).join(F.broadcast(least), "_pane", "left")
    return joined.where(F.col("_least").isNull() | (rank("_near") >= F.col("_least"))).select(*panes.columns)


def gapped_window_start_ms(time_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Start (epoch ms) of the window of a row for windows shorter than their
    slide: windows are ``[k*slide, k*slide + size)``; rows in the gaps get NULL."""
    offset = F.pmod(time_ms, F.lit(slide_ms))
    return F.when(offset < F.lit(size_ms), time_ms - offset)


def gapped_window_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    size_s: float,
    slide_s: float,
    lateness: tuple[Sequence[str], float] | None = None,
    buckets: OrderBuckets | None = None,
) -> DataFrame:
    """Aggregate per key over windows ``[k*slide, k*slide + size)`` that are
    shorter than their slide; rows in the gaps belong to no window.  The
    result has ``window_start_ms`` and ``window_end_ms`` (epoch ms).

    Batch: late rows are judged per row in ``order_cols`` order, every row
    (gap rows included) moving the watermark.  Stream: Spark's ``window``
    needs a slide no longer than the size, so rows are tumbled by the size
    and those in the gaps dropped; the filter reads the event-time column, so
    it stays above the watermark and gap rows still advance it.  Each window
    is emitted once, when the watermark passes its end.  The slide must be a
    multiple of the size for that.
    """
    size_ms, slide_ms = _ms(size_s), _ms(slide_s)
    t_ms = F.unix_millis(time_col)
    in_window = F.pmod(t_ms, F.lit(slide_ms)) < F.lit(size_ms)
    if df.isStreaming:
        if slide_ms % size_ms:
            raise ValueError("on a stream, the slide must be a multiple of the size")
        if lateness is not None:
            df = df.withWatermark(time_col, _interval(lateness[1]))
        out = df.where(in_window).groupBy(*keys, F.window(time_col, _interval(size_s)).alias("_w")).agg(*aggs)
        start = F.unix_millis("_w.start")
        return out.select(
            *keys, start.alias("window_start_ms"), (start + F.lit(size_ms)).alias("window_end_ms"),
            *[c for c in out.columns if c not in (*keys, "_w")],
        )
    rows = df.withColumn("_t_ms", t_ms)
    if lateness is not None:
        rows = with_watermark_column(rows, lateness[0], "_t_ms", lateness[1], buckets)
    start = gapped_window_start_ms(F.col("_t_ms"), size_ms, slide_ms)
    rows = rows.withColumn("window_start_ms", start).where(F.col("window_start_ms").isNotNull())
    rows = rows.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    if lateness is not None:
        rows = rows.where(F.col(WATERMARK).isNull() | (F.col("window_end_ms") > F.col(WATERMARK)))
    return rows.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)


def session_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    sums: dict[str, Column],
    gap_s: float,
    bucket_s: float | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per key and session, the sums of the given per-row columns; a session
    closes after ``gap_s`` without rows (rows exactly one gap apart share a
    session).  Returns ``keys``, ``session_window`` (``start`` = first row,
    ``end`` = last row plus the gap) and one column per sum.

    A batch frame is sessionized in two steps so that no task holds all rows
    of one key: sessions are first built within (key, time bucket of
    ``bucket_s``, default an hour or four gaps) with Spark's
    ``session_window``, which shuffles by key and bucket; the much smaller
    table of partial sessions is then merged across bucket edges with a
    per-key window.  Both steps run in ``tasks`` tasks (default: as many as
    Spark chooses), which bounds the memory of each.  A stream uses
    ``session_window`` directly.
    """
    keys = list(keys)
    if df.isStreaming:
        return df.groupBy(*keys, F.session_window(time_col, _interval(gap_s)).alias("session_window")).agg(
            *[F.sum(c).alias(n) for n, c in sums.items()]
        )
    gap_us = _ms(gap_s) * 1000
    bucket_us = _ms(bucket_s or max(3600.0, 4 * gap_s)) * 1000
    t = F.col(time_col)
    rows = df.where(t.isNotNull()).select(
        *keys, t.alias("_t"), *[c.alias(n) for n, c in sums.items()]
    ).withColumn("_tb", F.floor(F.unix_micros("_t") / F.lit(bucket_us)))
    if tasks:
        rows = rows.repartition(tasks, *keys, "_tb")
    partial = rows.groupBy(*keys, "_tb", F.session_window("_t", _interval(gap_s)).alias("_sw")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), *[F.sum(n).alias(n) for n in sums]
    )
    if tasks:
        partial = partial.repartition(tasks, *keys)
    w = Window.partitionBy(*keys).orderBy("_first")
    prev_last = F.lag("_last").over(w)
    starts = prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(gap_us))
    numbered = partial.withColumn("_start", starts.cast("int")).withColumn(
        "_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), *[F.sum(n).alias(n) for n in sums]
    )
    window = F.struct(
        F.col("_first").alias("start"), F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("end")
    )
    return merged.select(*keys, window.alias("session_window"), *sums)


def count_windows(
    df: DataFrame,
    order_cols: Sequence[str],
    size: int,
    aggs: Sequence[Column],
    keep_partial: bool = False,
    buckets: OrderBuckets | None = None,
    slide: int | None = None,
) -> DataFrame:
    """Unkeyed count windows: after every ``slide`` rows (default ``size``)
    in ``order_cols`` order, aggregate the last ``size`` rows; the first
    windows hold what there is.  Rows left over at the end form windows only
    with ``keep_partial``.  Numbering is distributed (see
    :func:`eventlens.operators.ordering.global_ordinal`)."""
    numbered = global_ordinal(df, order_cols, "_ordinal", buckets)
    return numbered_windows(numbered, "_ordinal", size, aggs, keep_partial, slide)


def numbered_windows(
    numbered: DataFrame,
    ordinal: str,
    size: int,
    aggs: Sequence[Column],
    keep_partial: bool = False,
    slide: int | None = None,
) -> DataFrame:
    """:func:`count_windows` over rows that already have their 0-based
    ``ordinal``."""
    slide = slide or size
    place = F.col(ordinal)
    first, last = F.floor(place / F.lit(slide)), F.floor((place + F.lit(size)) / F.lit(slide)) - 1
    if slide == size:
        placed = numbered.withColumn("window_no", first)
    else:
        placed = numbered.where(first <= last).withColumn("window_no", F.explode(F.sequence(first, last)))
    windows = placed.groupBy("window_no").agg(F.max(ordinal).alias("_last"), *aggs)
    if not keep_partial:
        windows = windows.where(F.col("_last") == (F.col("window_no") + 1) * F.lit(slide) - 1)
    return windows.drop("_last")
