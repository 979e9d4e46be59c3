"""Column helpers that shape how Spark evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark's optimizer substitutes column definitions into later filters and
    projections, so an expensive expression (splitting a line, parsing a
    JSON document) that a validity filter and several derived columns refer
    to would be evaluated once per reference.  A one-row ``inline`` generator
    is an optimizer barrier: the expressions are evaluated once, in the same
    code-generated stage, and everything downstream reads their results.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
