"""Several tables that take each batch together or not at all.

A job that fills several tables from one micro-batch can stop between two
writes.  :class:`TableSet` writes every table's part first and then one commit
record, a single small file, that makes all of them visible at once.  Readers
see committed parts only; a batch that is retried after its commit writes
nothing, and one that is retried before it writes new parts.  Nothing is ever
replaced, so parts of a stopped attempt stay behind unread.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableSet:
    """Parquet tables below ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> DataFrame:
        """``batch`` and ``part`` of every committed batch."""
        try:
            log = self.spark.read.schema("batch long, part string").parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "batch long, part string")
        return log.groupBy("batch").agg(F.min("part").alias("part"))

    def append(self, tables: Mapping[str, DataFrame], batch_id: int) -> bool:
        """Add one batch's rows to all ``tables``; False if that was done
        before.  Each batch must name the same tables."""
        if not self.commits().where(F.col("batch") == batch_id).isEmpty():
            return False
        part = f"{batch_id}-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{name}/part={part}")
        commit = self.spark.createDataFrame([(batch_id, part)], "batch long, part string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def read(self, name: str, batches: Sequence[int] | None = None) -> DataFrame:
        """The committed rows of a table, or those of some batches."""
        commits = self.commits()
        if batches is not None:
            commits = commits.where(F.col("batch").isin(list(batches)))
        return self.spark.read.parquet(f"{self.path}/{name}").join(commits.select("part"), "part", "left_semi").drop("part")
