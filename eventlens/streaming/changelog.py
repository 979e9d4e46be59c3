"""Changelogs of continuously updated streaming results.

Spark's update mode never reports that a row left a result (a category
dropping out of a top two).  :class:`SnapshotChangelog` is a
``foreachBatch`` function that compares each micro-batch's full result with
the previous one and writes retractions (``is_add`` false) and additions.
Snapshots are stored per batch id, so a retried batch recomputes the same
changelog and overwrites its own output instead of emitting it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SnapshotChangelog:
    """``foreachBatch`` function writing the changelog of ``result(batch)``.

    ``store`` is a folder (under the checkpoint location) for snapshots,
    ``out`` the folder of the changelog table, partitioned by ``batch``.
    ``result`` turns the micro-batch (for example complete-mode counts)
    into the full current result.
    """

    def __init__(self, store: str, out: str, result: Callable[[DataFrame], DataFrame] | None = None):
        self.store = store.rstrip("/")
        self.out = out.rstrip("/")
        self.result = result

    def _snapshot(self, spark, batch_id: int) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.store}/batch={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = self.result(batch) if self.result else batch
        current.write.mode("overwrite").parquet(f"{self.store}/batch={batch_id}")
        current = spark.read.parquet(f"{self.store}/batch={batch_id}")
        previous = self._snapshot(spark, batch_id - 1) if batch_id > 0 else None
        adds = current if previous is None else current.exceptAll(previous)
        log = adds.withColumn("is_add", F.lit(True))
        if previous is not None:
            log = previous.exceptAll(current).withColumn("is_add", F.lit(False)).unionByName(log)
        log.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")
