"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every linked id that isn't the smallest of its
    component, from links ``(a, b)``.

    Each round hangs every id's larger neighbours, then its smaller ones, on
    the smallest it knows (alternating large and small stars), so the number
    of rounds grows with the logarithm of a component's size.  Neighbour lists
    are never gathered, so a component may hold any number of ids.
    """
    edges = settled(_downward(links))
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _downward(both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select("b", "m").union(lowest.select("a", "m")).toDF("a", "b")
        edges = settled(_downward(small))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("id", "root")
        before = state


def _downward(links: DataFrame) -> DataFrame:
    a, b = links.columns
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
