"""Order-dependent operators that scale out.

Streams carry an arrival position (a line number or topic offset).  Several
jobs need a quantity defined over *all earlier rows* in that order: the
running watermark (largest event time seen so far), a global row ordinal for
count windows, a per-key occurrence number for running counts, or the next row
of the same key.  A Spark
``Window`` without ``partitionBy`` would pull every row into one task, and a
window partitioned by a hot key would do the same for that key.

All operators here use the same two-level plan instead:

1. cut the arrival order into contiguous *range buckets* (one small
   aggregate over the order column decides the bucket width; sparse
   positions are balanced with a bounded histogram);
2. compute the quantity inside each bucket (or each key and bucket) with a
   partitioned window;
3. aggregate each bucket to one row, take the prefix over buckets (a table
   with at most ``max_buckets`` rows, so broadcasting it is bounded), and
   combine it with the in-bucket value.

Dense arrival positions get equal-width ranges; sparse or clustered ones
get ranges of about equal row counts.  A hot key is split across buckets
like any other key, so no task ever holds more than one bucket of one key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BUCKET = "_order_bucket"
CELL = "_order_cell"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
DEFAULT_MAX_BUCKETS = 262_144
# Resolution of the position histogram used when positions are sparse, and
# the total number of sub-cells that crowded cells are split into.
DEFAULT_CELLS = 1 << 19
DEFAULT_SUBCELLS = 1 << 19


@dataclass(frozen=True, eq=False)
class OrderBuckets:
    """Contiguous ranges over an integer order column.

    Positions are cut into cells ``width`` wide.  Without ``cells`` each cell
    is a bucket.  ``cells`` is a table of bounded size with one row for each
    cell from 0 to ``count - 1``, empty ones included: ``_order_cell`` and
    ``_buckets``, the bucket of each of its equal-width sub-cells.  Every
    position has a bucket, also one that wasn't there at planning time;
    positions outside the planned range go to the nearest one.
    """

    low: int
    width: int
    count: int
    cells: DataFrame | None = None

    def cell_of(self, order: Column) -> Column:
        cell = (self._offset(order) / F.lit(self.width)).cast("long")
        return cell if self.cells is None else F.least(cell, F.lit(self.count - 1))

    def part_of(self, order: Column, cell: Column, parts: Column) -> Column:
        """The sub-cell, from 0, of a cell cut into ``parts``."""
        inside = self._offset(order) - cell * F.lit(self.width)
        return F.least(inside / F.lit(self.width) * parts, parts - 1).cast("int")

    def _offset(self, order: Column) -> Column:
        # Missing positions come first, as in a window's order.
        return F.greatest(order, F.lit(self.low)) - F.lit(self.low)


def plan_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
    min_buckets: int | None = None,
    cells: int = DEFAULT_CELLS,
) -> OrderBuckets:
    """Choose bucket ranges for an order column.

    One aggregate (min, max, count) decides the number of buckets (at least
    ``min_buckets``, default the cluster's parallelism, so small inputs still
    spread over every core).  Dense positions (line numbers, offsets) get
    equal-width ranges.  Sparse or clustered positions, where equal widths
    could put most rows into one range, get ranges cut from a histogram so
    that each holds about the same number of rows: positions fall into
    ``cells`` equal-width cells, cells holding more than one bucket's worth
    of rows are split further, and the resulting table maps each cell to its
    buckets.  Rows that arrive after planning get a bucket as well.
    """
    stats = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    low, high, n = stats[0], stats[1], stats[2]
    if n == 0 or low is None:
        return OrderBuckets(0, DEFAULT_ROWS_PER_BUCKET, 1)
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(min_buckets, math.ceil(n / rows_per_bucket))
    wanted = max(1, min(wanted, max_buckets))
    span = int(high) - int(low) + 1
    if span <= 4 * n:
        width = max(1, math.ceil(span / wanted))
        return OrderBuckets(int(low), width, math.ceil(span / width))
    width = max(1, math.ceil(span / min(cells, span)))
    target = max(1, math.ceil(n / wanted))
    grid = df.sparkSession.range(math.ceil(span / width)).withColumnRenamed("id", CELL)
    plan = OrderBuckets(int(low), width, math.ceil(span / width), grid)
    order = F.col(order_col)
    coarse = df.groupBy(plan.cell_of(order).alias(CELL)).agg(F.count(F.lit(1)).alias("_rows"))
    crowded = coarse.where(F.col("_rows") > F.lit(target))
    parts = min(width, max(1, DEFAULT_SUBCELLS // max(1, crowded.count())))
    split = crowded.select(CELL, F.lit(parts).alias("_parts"))
    placed = df.select(order, plan.cell_of(order).alias(CELL)).join(F.broadcast(split), CELL)
    fine = placed.groupBy(CELL, plan.part_of(order, F.col(CELL), F.col("_parts")).alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    rest = coarse.where(F.col("_rows") <= F.lit(target)).select(CELL, F.lit(0).alias("_part"), "_rows")
    every = grid.join(split, CELL, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    )
    hist = every.join(fine.union(rest), [CELL, "_part"], "left")
    before = F.sum("_rows").over(Window.orderBy(CELL, "_part").rowsBetween(Window.unboundedPreceding, -1))
    bucket = (F.coalesce(before, F.lit(0)) / F.lit(target)).cast("long")
    mapping = hist.select(CELL, F.struct("_part", bucket.alias("bucket")).alias("_at")).groupBy(CELL).agg(
        F.sort_array(F.collect_list("_at"))["bucket"].alias("_buckets")
    )
    return OrderBuckets(int(low), width, plan.count, mapping)


def _with_bucket(df: DataFrame, order_cols: Sequence[str], buckets: OrderBuckets) -> DataFrame:
    order = F.col(order_cols[0])
    keyed = df.withColumn(BUCKET if buckets.cells is None else CELL, buckets.cell_of(order))
    if buckets.cells is None:
        return keyed
    part = buckets.part_of(order, F.col(CELL), F.size("_buckets"))
    mapped = keyed.join(F.broadcast(buckets.cells), CELL, "left")
    return mapped.withColumn(BUCKET, F.get("_buckets", part)).drop(CELL, "_buckets")


def prior_max(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    buckets: OrderBuckets | None = None,
    earlier_max: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows strictly before
    each row in ``order_cols`` order (NULL for the first row, NULLs ignored).
    ``earlier_max`` stands for rows that came before all of these.

    ``order_cols`` must order rows totally; the first one must be an integer
    arrival position.  This is the per-row watermark of a bounded-delay
    source replayed in arrival order.
    """
    order_cols = list(order_cols)
    if buckets is None:
        buckets = plan_buckets(df, order_cols[0])
    b = _with_bucket(df, order_cols, buckets)
    per_bucket = b.groupBy(BUCKET).agg(F.max(value_col).alias("_bucket_max"))
    earlier = per_bucket.select(
        BUCKET,
        F.max("_bucket_max")
        .over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier_max"),
    )
    inside = Window.partitionBy(BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = b.withColumn("_inside_max", F.max(value_col).over(inside)).join(
        F.broadcast(earlier), BUCKET, "left"
    )
    return out.withColumn(out_col, F.greatest("_inside_max", "_earlier_max", F.lit(earlier_max))).drop(
        BUCKET, "_inside_max", "_earlier_max"
    )


def global_ordinal(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    buckets: OrderBuckets | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order_cols``
    order over the whole input (``order_cols`` must order rows totally)."""
    order_cols = list(order_cols)
    if buckets is None:
        buckets = plan_buckets(df, order_cols[0])
    b = _with_bucket(df, order_cols, buckets)
    per_bucket = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = per_bucket.select(
        BUCKET,
        F.coalesce(
            F.sum("_bucket_rows").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_earlier_rows"),
    )
    inside = Window.partitionBy(BUCKET).orderBy(*order_cols)
    out = b.withColumn("_inside_no", F.row_number().over(inside)).join(F.broadcast(earlier), BUCKET, "left")
    return out.withColumn(out_col, F.col("_earlier_rows") + F.col("_inside_no") - 1).drop(
        BUCKET, "_inside_no", "_earlier_rows"
    )


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a NULL-free copy plus a NULL flag, so that plain
    equality on the copies matches NULL keys too and a window and a join on
    them share one hash partitioning."""
    cols = {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        cols[f"_key{i}"] = F.coalesce(F.col(k), default)
        cols[f"_null{i}"] = F.col(k).isNull()
    return df.withColumns(cols), list(cols)


def running_occurrence(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    buckets: OrderBuckets | None = None,
    first_of: dict[str, str] | None = None,
    summed: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: for each row, how many rows of its key come at or
    before it in ``order_cols`` order (1 for a key's first row), or the total
    of their column ``summed``.

    Equivalent to ``row_number()`` over ``partitionBy(keys)``, but a key
    holding a large share of all rows is processed as many (key, range)
    pieces whose offsets come from a per-key prefix sum of piece sizes.
    ``first_of`` maps output columns to value columns whose value at the
    key's first row (in ``order_cols`` order) is added to every row of the
    key (``earlier`` holds ``keys``, ``out_col`` and these columns for rows that
    came before all of these); it travels with the piece offsets, so no join on the bare key (which
    a hot key would skew) is needed.  The rows are shuffled once, by key and
    range; the piece offsets join them there.
    """
    keys, order_cols = list(keys), list(order_cols)
    first_of = dict(first_of or {})
    if buckets is None:
        buckets = plan_buckets(df, order_cols[0])
    b, skeys = _null_safe_keys(_with_bucket(df, order_cols, buckets), keys)
    order_key = F.struct(*order_cols)
    pieces = b.groupBy(*skeys, BUCKET).agg(
        F.sum(F.col(summed) if summed else F.lit(1)).alias("_piece_rows"),
        *[F.min_by(v, order_key).alias(f"_piece_{o}") for o, v in first_of.items()],
    )
    if earlier is not None:
        known, _ = _null_safe_keys(earlier, keys)
        pieces = pieces.unionByName(known.select(
            *skeys, F.lit(-1).cast("long").alias(BUCKET), F.col(out_col).alias("_piece_rows"),
            *[F.col(o).alias(f"_piece_{o}") for o in first_of],
        ))
    per_key = Window.partitionBy(*skeys).orderBy(BUCKET)
    offsets = pieces.select(
        *skeys,
        BUCKET,
        F.coalesce(
            F.sum("_piece_rows").over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_piece_offset"),
        *[F.first(f"_piece_{o}").over(per_key).alias(o) for o in first_of],
    )
    inside = Window.partitionBy(*skeys, BUCKET).orderBy(*order_cols)
    so_far = F.sum(summed).over(inside.rowsBetween(Window.unboundedPreceding, 0)) if summed else F.row_number().over(inside)
    numbered = b.withColumn("_inside_no", so_far)
    joined = numbered.join(offsets, [*skeys, BUCKET], "inner")
    return joined.withColumn(out_col, F.col("_piece_offset") + F.col("_inside_no")).drop(
        BUCKET, "_inside_no", "_piece_offset", *skeys
    )


def next_of_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    next_values: dict[str, str],
    buckets: OrderBuckets | None = None,
) -> DataFrame:
    """Add values of the row that follows each row of its key in
    ``order_cols`` order; ``next_values`` maps output columns to the columns
    they take.  They are NULL for a key's last row.

    Equivalent to ``lead()`` over ``partitionBy(keys)``, but a key is cut into
    ranges, and the first row of each range is handed to the one before it, so
    that a busy key is spread over many tasks.
    """
    keys, order_cols = list(keys), list(order_cols)
    if buckets is None:
        buckets = plan_buckets(df, order_cols[0])
    b, skeys = _null_safe_keys(_with_bucket(df, order_cols, buckets), keys)
    values = F.struct(*[F.col(v).alias(o) for o, v in next_values.items()])
    firsts = b.groupBy(*skeys, BUCKET).agg(F.min_by(values, F.struct(*order_cols)).alias("_first"))
    handed = firsts.select(
        *skeys, BUCKET, F.lead("_first").over(Window.partitionBy(*skeys).orderBy(BUCKET)).alias("_handed")
    )
    inside = Window.partitionBy(*skeys, BUCKET).orderBy(*order_cols)
    joined = b.withColumn("_next", F.lead(values).over(inside)).join(handed, [*skeys, BUCKET])
    following = F.coalesce("_next", "_handed")
    return joined.withColumns({o: following[o] for o in next_values}).drop(BUCKET, "_next", "_handed", *skeys)
