"""Helpers shared by the text operators."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Words are runs of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder the session names (``spark.checkpoint.dir``),
    which the driver and every executor can read.  Only a session without one,
    such as a local test, gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def gathered(cells: DataFrame, size: int, block: int = 8192) -> np.ndarray:
    """An array of ``size`` 64-bit numbers, which must be fixed, from rows of
    distinct ``place`` and ``number``; other places are 0.  Executors pack it
    into few binary rows, since the driver can't hold as many single ones."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(block, np.int64)
        part[rows["place"] % block] = rows["number"]
        return pd.DataFrame({"block": [rows["place"].iat[0] // block], "part": [part.tobytes()]})

    blocks = cells.groupBy(F.floor(F.col("place") / block)).applyInPandas(pack, "block long, part binary")
    found = np.zeros((-(-size // block), block), np.int64)
    for row in blocks.collect():
        found[row.block] = np.frombuffer(row.part, np.int64)
    return found.reshape(-1)[:size]


def free_shuffles(spark: SparkSession, wait_s: float = 0) -> None:
    """Let Spark delete the shuffle files of finished steps.  It does so once
    their owners are collected as garbage, which a driver with memory to spare
    puts off for long, while the executors' disks fill up.

    The JVM hears only within a second which frames Python has dropped.  Wait
    for it with ``wait_s`` where the last step's files are large; otherwise
    they go the next time."""
    gc.collect()
    time.sleep(wait_s)
    spark.sparkContext._jvm.System.gc()


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from its rows in the shared folder, so
    that they outlive a lost executor."""
    shared_folder(df.sparkSession)
    free_shuffles(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``settled``, as a Parquet table: smaller, and later steps read only
    the columns they need."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    free_shuffles(df.sparkSession)
    return df.sparkSession.read.parquet(path)
