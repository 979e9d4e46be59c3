"""Where streaming queries keep their progress.

Checkpoints and stored snapshots live under the shared folder the cluster
names in ``spark.checkpoint.dir``, so a query restarted on any machine
resumes from the last committed micro-batch.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Without one, a session on this machine
    alone gets a temporary folder, and a cluster raises an error."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before starting streaming queries")
    return root.rstrip("/")


def checkpoint_for(spark: SparkSession, name: str) -> str:
    """Checkpoint location of the query called ``name``."""
    return f"{checkpoint_root(spark)}/{name}"
