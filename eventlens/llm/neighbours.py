"""Approximate nearest neighbours by collision-counting hashing.

Vectors are projected on random lines, each line's values kept as one sorted
array.  Around a query's own projections, windows open on all arrays and widen
step by step, which is the same as hashing anew with ever larger buckets.  A
vector that lies in the window of enough arrays is a likely neighbour, and only
such vectors are compared exactly.

Vectors and queries are cut into blocks of bounded size; every query block
meets every vector block, each time in one task, and the nearest of all blocks
are merged.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)


@dataclass(frozen=True)
class CollisionSearch:
    """``lines`` projections of unit vectors.  Windows reach ``width`` to both
    sides at first and widen by ``growth``.  A vector that collides on
    ``share`` of the lines is verified; a query's search in a block ends once
    ``verified`` of the block's vectors, and ``least`` of them, have been.

    The defaults find over nine in ten of the true neighbours even among
    independent random directions, which have no close neighbours at all.
    """

    lines: int = 64
    share: float = 0.7
    width: float = 0.7
    growth: float = 1.1
    verified: float = 0.25
    least: int = 400
    seed: int = 3

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """Arrays of query id, vector id and cosine: up to ``k`` vectors of
        this block for each query, the query's own row left out."""
        lengths, query_lengths = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
        axes = np.random.default_rng(self.seed).standard_normal((vectors.shape[1], self.lines))
        places = (vectors / lengths[:, None]) @ axes
        order = np.argsort(places, axis=0, kind="stable").T.copy()
        arrays = np.take_along_axis(places.T, order, axis=1)
        centres = (queries / query_lengths[:, None]) @ axes
        collisions = math.ceil(self.share * self.lines)
        wanted = min(len(ids), max(self.least, math.ceil(self.verified * len(ids))))
        windows: list[tuple[np.ndarray, np.ndarray]] = []

        def window(step: int) -> tuple[np.ndarray, np.ndarray]:
            """Where the windows of all queries start and end in each array."""
            while len(windows) <= step:
                reach = self.width * self.growth ** len(windows)
                sides = ((centres - reach, "left"), (centres + reach, "right"))
                windows.append(tuple(
                    np.stack([np.searchsorted(a, c, side) for a, c in zip(arrays, at.T)], axis=1).astype(np.int32) for at, side in sides
                ))
            return windows[step]

        found = []
        for q in range(len(queries)):
            hits = np.zeros(len(ids), np.int32)
            for step in itertools.count():
                low, high = (w[q] for w in window(step))
                before_low, before_high = (w[q] for w in window(step - 1)) if step else (high, high)
                for i, line in enumerate(order):
                    hits[line[low[i] : before_low[i]]] += 1
                    hits[line[before_high[i] : high[i]]] += 1
                near = np.nonzero(hits >= collisions)[0]
                if len(near) >= wanted:
                    break
            near = near[ids[near] != query_ids[q]]
            score = (vectors[near] * queries[q]).sum(axis=1) / (lengths[near] * query_lengths[q])
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_ids[q]), ids[near][best], score[best]))
        return [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 2 + [np.array([])]


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: CollisionSearch = CollisionSearch(),
    vector_block: int = 100_000,
    query_block: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest found for every query by cosine: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller id.

    Both tables hold ``vec_id`` and ``embedding``.  Vectors that are NULL,
    zero or not finite take no part, and only vectors of equal length are
    compared.  A query is never its own neighbour, other copies of it are.
    """
    vectors, queries = (d.select("vec_id", "embedding").where(usable(F.col("embedding"))) for d in (vectors, queries))
    rows, asked = vectors.count(), queries.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    vector_blocks = max(math.ceil(rows / vector_block), min(cores, math.ceil(rows / 4096)), 1)
    query_blocks = max(math.ceil(asked / query_block), 1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id", "embedding", F.size("embedding").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    def meet(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            found = [np.array([], np.int64), np.array([], np.int64), np.array([])]
        else:
            found = search.nearest(
                mine["vec_id"].to_numpy(), np.stack(mine["embedding"].to_numpy()).astype(np.float64),
                theirs["vec_id"].to_numpy(), np.stack(theirs["embedding"].to_numpy()).astype(np.float64), k,
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["dims", "v", "q"]
    local = (
        dealt(vectors, "v", vector_blocks, "q", query_blocks).groupBy(*keys)
        .cogroup(dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy(*keys))
        .applyInPandas(meet, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
