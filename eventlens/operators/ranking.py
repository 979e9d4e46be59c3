"""Top-N rankings.

Batch rankings use ``row_number`` with a rank filter, which Spark plans as a
``TakeOrderedAndProject`` when unpartitioned and as a ``WindowGroupLimit``
(local top-N before the shuffle) when partitioned, so a partition with many
candidates only ships its own top N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_col: str = "rownum",
) -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order_by`` order and add
    their 1-based rank.  ``order_by`` should end in a unique tie-breaker."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_values(
    df: DataFrame,
    n: int,
    value_col: str,
    partition_by: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` largest non-NULL values per group with ranks 1..n; equal
    values take consecutive ranks (a table aggregate that emits
    ``(value, rank)`` rows)."""
    vals = df.where(F.col(value_col).isNotNull())
    w = Window.partitionBy(*partition_by).orderBy(F.col(value_col).desc())
    return vals.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
