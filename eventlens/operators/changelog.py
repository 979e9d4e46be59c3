"""Changelogs of continuously updated results.

A changing result (running counts, a top-N) is observed as a sequence of
snapshots, one per batch of arrivals.  The changelog between consecutive
snapshots retracts rows that disappeared (``is_add`` false) and adds rows
that appeared (``is_add`` true).  Applying the changelog in order rebuilds
every snapshot.

Both steps are aggregations: snapshots are cumulative sums of per-batch
partial aggregates, and the diff is a ``groupBy`` over the union of each
snapshot with its predecessor, so neither needs a join or a driver loop.
The work grows with ``keys x batches``, not with the number of input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH = "batch"


def arrival_batches(
    df: DataFrame, order_col: str, batches: int, bounds: tuple[int, int] | None = None
) -> tuple[Column, int]:
    """An expression numbering ``batches`` equal arrival ranges of
    ``order_col`` (0-based), and the number of ranges actually used.
    ``bounds`` (smallest and largest arrival position) default to one
    aggregate over ``df``."""
    if bounds is None:
        stats = df.agg(F.min(order_col), F.max(order_col)).first()
        bounds = (stats[0], stats[1])
    low, high = bounds
    if low is None:
        return F.lit(0).cast("long"), 1
    span = int(high) - int(low) + 1
    width = max(1, math.ceil(span / batches))
    used = math.ceil(span / width)
    return ((F.col(order_col) - F.lit(int(low))) / F.lit(width)).cast("long"), used


def snapshots_by_arrival(
    df: DataFrame,
    order_col: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    batches: int,
    value_cols: Sequence[str],
    bounds: tuple[int, int] | None = None,
) -> tuple[DataFrame, int]:
    """Cumulative value of additive aggregates (counts, sums) per key after
    each arrival batch, for every batch from the key's first one onwards.

    Returns a frame of ``batch``, ``keys`` and ``value_cols``, and the last
    batch number.
    """
    batch_expr, used = arrival_batches(df, order_col, batches, bounds)
    partial = df.groupBy(*keys, batch_expr.alias(BATCH)).agg(*aggs)
    running = Window.partitionBy(*keys).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*keys).orderBy(BATCH)
    cum = partial.select(
        *keys,
        BATCH,
        *[F.sum(c).over(running).alias(c) for c in value_cols],
        F.coalesce(F.lead(BATCH).over(nxt) - 1, F.lit(used - 1).cast("long")).alias("_until"),
    )
    filled = cum.withColumn(BATCH, F.explode(F.sequence(F.col(BATCH), F.col("_until")))).drop("_until")
    return filled, used - 1


def changelog_from_snapshots(
    snapshots: DataFrame, version_col: str = BATCH, last: int | None = None
) -> DataFrame:
    """Retractions and additions between consecutive snapshot versions.

    ``snapshots`` holds the full result rows of each version (versions are
    consecutive integers starting at the first one present).  Output:
    ``version_col``, ``is_add`` and the row's columns; within a version all
    retractions come before additions when sorted by ``is_add``.  ``last``
    is the final version (computed from the snapshots when not given).
    """
    cols = [c for c in snapshots.columns if c != version_col]
    if last is None:
        last = snapshots.agg(F.max(version_col)).first()[0]
    if last is None:
        return snapshots.select(version_col, F.lit(True).alias("is_add"), *cols).limit(0)
    cur = snapshots.withColumn("_side", F.lit(1))
    prev = snapshots.where(F.col(version_col) < F.lit(last)).select(
        (F.col(version_col) + 1).alias(version_col), *cols, F.lit(2).alias("_side")
    )
    both = cur.unionByName(prev).groupBy(version_col, *cols).agg(
        F.max(F.col("_side") == 1).alias("_in_cur"), F.max(F.col("_side") == 2).alias("_in_prev")
    )
    changed = both.where(F.col("_in_cur") != F.col("_in_prev"))
    return changed.select(version_col, F.col("_in_cur").alias("is_add"), *cols)


def apply_changelog(changelog: DataFrame, version_col: str = BATCH, upto: int | None = None) -> DataFrame:
    """Rebuild the snapshot after version ``upto`` (default: the last) by
    netting additions against retractions per row."""
    cols = [c for c in changelog.columns if c not in (version_col, "is_add")]
    log = changelog if upto is None else changelog.where(F.col(version_col) <= F.lit(upto))
    net = log.groupBy(*cols).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("_net"))
    return net.where(F.col("_net") > 0).drop("_net")
