"""Splitting and merging streams.

A split stream is one frame with a tag column; selecting a branch is a
filter on the tag.  Merging is ``unionByName``, which keeps duplicates and
works for batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge frames with the same columns, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def split_tags(df: DataFrame, selectors: dict[str, Column], tag_col: str = "tags") -> DataFrame:
    """Add ``tag_col``: the names of all selectors a row satisfies."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in selectors.items()]))
    return df.withColumn(tag_col, tags)


def select_branch(tagged: DataFrame, tag: str, tag_col: str = "tags") -> DataFrame:
    """The rows of one branch of a split stream."""
    return tagged.where(F.array_contains(tag_col, tag))


def co_map(
    left: DataFrame,
    right: DataFrame,
    map_left: Callable[[DataFrame], DataFrame],
    map_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map two streams (whose columns may differ) to one shape and merge them."""
    return map_left(left).unionByName(map_right(right))
