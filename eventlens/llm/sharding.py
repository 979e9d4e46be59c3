"""Shards by jump consistent hashing.

A stable key is sent to one of ``n`` shards without any table of shards: a
pseudo-random sequence seeded by the key names the shard counts at which the
key would move, and the key stays at the last one below ``n``.  Appending a
shard therefore moves only the rows that go into the new shard, about one in
``n + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.columns import compute_once

# Jumps made before the remaining ones are looked at.  A key jumps about
# ln(shards) times, so the second part practically never runs.
_USUAL_JUMPS = 64
# Pieces that one shard's rows are numbered in.
SLOT_PIECES = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (int, from 0) of ``key`` among ``shards``; NULL keys share
    the shard of one fixed hash value."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33)
        following = F.floor((state["next"] + 1) * (F.lit(2.0**31) / (draw + 1))).cast("long")
        moved = F.struct(state["next"].alias("shard"), following.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards > _USUAL_JUMPS:
        rest = F.sequence(F.lit(_USUAL_JUMPS + 1), F.lit(shards))
        state = F.aggregate(F.when(state["next"] < shards, rest).otherwise(F.array().cast("array<int>")), state, jump)
    return state["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its position in the shard, gapless from 0.

    Rows are numbered in pieces of a shard (by key hash), whose sizes add up
    to the pieces' first positions, so no task holds a whole shard.  Rows
    with equal keys go to the same shard; their order among each other is
    not defined.  An empty table stays empty.
    """
    own = "_key_piece"
    placed = compute_once(df, {
        shard: jump_shard(F.col(key), shards),
        own: F.pmod(F.xxhash64(F.lit("piece"), F.col(key)), F.lit(SLOT_PIECES)),
    })
    before = Window.partitionBy(shard).orderBy(own).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy(shard, own)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, own, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, own).orderBy(key))
    return (
        placed.withColumn("_inside", inside)
        .join(firsts, [shard, own])
        .withColumn(slot, F.col("_first") + F.col("_inside") - 1)
        .drop("_first", "_inside", own)
    )


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard (Parquet)."""
    df.write.partitionBy(shard).parquet(path)
