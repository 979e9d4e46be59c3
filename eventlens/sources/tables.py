"""Loading tables and topic snapshots.

Datasets are Parquet tables named ``<base>/<name>.parquet``.  A topic
snapshot (``msg_offset``, ``arrival_ms``, ``value``) can be read as a batch
frame, or as a stream that replays its files in order so that the same
transformations run incrementally with checkpointed progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``base``; selecting ``columns`` lets the scan
    read only those columns."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def task_count(spark: SparkSession, base: str, name: str, rows: int = 2_000_000) -> int:
    """How many tasks to spread the rows of table ``name`` over, so that none
    gets much more than ``rows`` of them however large the table is.  Counting
    takes no more than the files' footers."""
    return max(-(-read_table(spark, base, name).count() // rows), spark.sparkContext.defaultParallelism)


def read_table_stream(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name`` (schema taken from the table).

    New files appended to the table's folder are picked up by later
    triggers; progress is recorded in the writer's checkpoint.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take folders and patterns only; a pattern also fits a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One string column ``value`` per line of text files."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def from_rows(spark: SparkSession, rows: Sequence, schema) -> DataFrame:
    """Literal rows as a table."""
    return spark.createDataFrame(list(rows), schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    header: bool = True,
    columns: Sequence[str | int] | None = None,
) -> DataFrame:
    """CSV files with quoting (a doubled quote is one quote); ``columns``
    picks fields by header name or by 0-based position."""
    reader = spark.read.option("header", header).option("quote", '"').option("escape", '"')
    df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    if columns:
        df = df.select(*[df.columns[c] if isinstance(c, int) else c for c in columns])
    return df


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """Topic messages as ``msg_offset``, ``arrival_ms``, ``value`` (text),
    plus ``partition`` for ordering within a partition; needs Spark's Kafka
    connector on the classpath.  ``starting_offsets`` is ``earliest``,
    ``latest`` or Kafka's JSON offsets."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        F.col("value").cast("string").alias("value"),
        "partition",
    )


def register_view(df: DataFrame, name: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Expose a frame to SQL under ``name``, optionally renaming columns."""
    if renames:
        df = df.withColumnsRenamed(renames)
    df.createOrReplaceTempView(name)
    return df
