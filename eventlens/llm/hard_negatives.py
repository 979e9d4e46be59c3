"""Mine hard negatives: rows of another label that an anchor scores almost as
high as its positives.

Scores are inner products.  Where anchors meet a block of candidates, anchors
of similar direction form clusters, and each cluster sorts the candidates once
by an upper bound on their scores: a candidate's length times the cosine of its
angle to the cluster's centre, less the cluster's own width.  All members walk
this shared list.  A member stops once the bound proves that nothing further
down can enter its result, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import settled
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Anchors of a cluster, on average, and candidates scored between two tests of
# the bound.
CLUSTER = 128
STEP = 512
# Blocks of candidates and of anchors that meet in one task.
CANDIDATE_BLOCK = 20_000
ANCHOR_BLOCK = 10_000


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; a zero vector stays zero."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def clusters(directions: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of the unit vectors of each cluster (spherical k-means)."""
    count = math.ceil(len(directions) / CLUSTER)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(5):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = _directions(sums)[1]
    order = np.argsort(nearest, kind="stable")
    yield from np.split(order, np.nonzero(np.diff(nearest[order]))[0] + 1)


def shared_list(directions: np.ndarray, lengths: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by falling upper bound on the score with any member of unit
    length, and these bounds."""
    centre = _directions(members.sum(axis=0)[None])[1][0]
    # The margins outweigh rounding errors.
    width = np.arccos(np.clip(members @ centre, -1, 1)).max() + 1e-6
    angle = np.arccos(np.clip(directions @ centre, -1, 1))
    bound = lengths * np.cos(np.maximum(angle - width, 0))
    bound += np.abs(bound) * 1e-9
    order = np.argsort(-bound)
    return order, bound[order]


def walk(candidates: pd.DataFrame, asked: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """For each row of ``asked`` (``anchor``, ``label``, ``vector``, ``low``,
    ``high``), its ``k`` best candidates with a score from ``low`` to ``high``
    and the same or another label: ``row`` (the number of the asking row),
    ``id`` and ``score``."""
    vectors, theirs = (np.stack(t["vector"].to_numpy()).astype(np.float64) for t in (candidates, asked))
    ids, labels, wanted = (t.to_numpy() for t in (candidates["id"], candidates["label"], asked["label"]))
    low, high, anchor = (asked[c].to_numpy() for c in ("low", "high", "anchor"))
    (lengths, directions), (reach, own_directions) = _directions(vectors), _directions(theirs)
    # Rows of one anchor share their scores.
    _, first, product = np.unique(anchor, return_index=True, return_inverse=True)
    found = []
    for members in clusters(own_directions):
        order, bounds = shared_list(directions, lengths, own_directions[members])
        least = low[members].copy()
        row, score, place = np.array([], int), np.array([]), np.array([], int)
        walking = np.arange(len(members))
        for start in range(0, len(order), STEP):
            walking = walking[reach[members[walking]] * bounds[start] >= least[walking]]
            if not len(walking):
                break
            part, who = order[start : start + STEP], members[walking]
            distinct, again = np.unique(product[who], return_inverse=True)
            scores = (theirs[first[distinct]] @ vectors[part].T)[again]
            fits = (scores >= least[walking, None]) & (scores <= high[who, None]) & (ids[part] != anchor[who, None])
            fits &= (labels[part] == wanted[who, None]) == same_label
            new, at = np.nonzero(fits)
            if not len(new):
                continue
            row, score, place = (
                np.append(a, b) for a, b in ((row, walking[new]), (score, scores[new, at]), (place, part[at]))
            )
            by = np.lexsort((ids[place], -score, row))
            row, score, place = row[by], score[by], place[by]
            starts = np.nonzero(np.diff(row, prepend=-1))[0]
            rank = np.arange(len(row)) - np.repeat(starts, np.diff(np.append(starts, len(row))))
            row, score, place, rank = (c[rank < k] for c in (row, score, place, rank))
            full = rank == k - 1
            least[row[full]] = score[full]
        found.append((members[row], ids[place], score))
    return pd.DataFrame(dict(zip(("row", "id", "score"), map(np.concatenate, zip(*found)))))


def _best(asked: DataFrame, candidates: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates for every asking row, which ``keys`` identify,
    with ``rank`` from 1, ``id`` and ``score``.

    Every block of asking rows meets every block of candidates of equal vector
    length in one task, and the best of all blocks are merged."""
    rows, asking = candidates.count(), asked.count()
    blocks = {"theirs": max(1, math.ceil(rows / CANDIDATE_BLOCK)), "mine": max(1, math.ceil(asking / ANCHOR_BLOCK))}

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return df.select(
            "*", F.size("vector").alias("dims"), F.pmod(F.xxhash64(key), F.lit(blocks[own])).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other),
        ).groupBy("dims", "mine", "theirs")

    def meet(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return mine[keys].iloc[:0].assign(id=0, score=0.0)
        best = walk(theirs, mine, k, same_label)
        return mine[keys].iloc[best["row"]].assign(id=best["id"].to_numpy(), score=best["score"].to_numpy())

    types = dict(asked.dtypes)
    schema = ", ".join(f"{key} {types[key]}" for key in keys) + ", id long, score double"
    local = dealt(asked, "anchor", "mine", "theirs").cogroup(dealt(candidates, "id", "theirs", "mine")).applyInPandas(meet, schema)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; ``is_anchor``
    picks the anchors.  An anchor's positives are the ``positives`` other rows
    of its label with the highest scores.  The negatives of a positive are the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``percent`` of that.  Ties go to the smaller id.

    Returned are ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.  Rows without a
    label or vector, or with a component that is NULL or not finite, take no
    part.  Only vectors of equal length are compared.  Of rows that share a
    ``vec_id``, the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("vector"))).alias("row")
    rows = settled(usable.groupBy("vec_id").agg(one).select("vec_id", "row.*"))
    candidates = rows.toDF("id", "label", "vector")
    anchors = rows.where(is_anchor).toDF("anchor", "label", "vector")

    any_score = anchors.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    found = settled(_best(any_score, candidates, ["anchor"], positives, same_label=True))
    # A positive with a negative score has no negatives: most of it is more.
    chosen = found.where("score >= 0").select("anchor", F.col("id").alias("positive"), F.col("score").alias("high"))
    asked = anchors.join(chosen, "anchor").withColumn("low", F.col("high") * percent / 100)
    near = _best(asked, candidates, ["anchor", "positive", "high"], negatives, same_label=False)
    return near.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
