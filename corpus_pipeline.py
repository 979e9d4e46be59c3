"""From raw documents to token ids, in stages that each write a table.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, base)`` and
returns the documents it keeps, with the columns of ``documents``; the last one
adds token ids.  ``run`` applies them all and writes every stage's result as
Parquet, where the next stage finds it.

Rows that share a ``doc_id`` are one document: they stay, go and are repeated
together, and only line removal tells them apart.  NULL texts hold no words, so
the quality rules reject them.  Empty tables give empty results, and further
columns are passed on, whatever their names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import shared_folder, table
from eventlens.llm.line_dedup import dedup_lines
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.piece_encoding import encode_pieces
from eventlens.llm.quality_rules import judge_documents


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_documents(docs, table(spark, base, "labels")).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones; a document
    that has no other lines goes."""
    rest = dedup_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """As many copies of each document as its source's target asks for."""
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    # The row travels as one column, so that its names can't clash.
    rows = docs.select(F.struct("*").alias("row"))
    mixed = rows.join(taken.where("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return encode_pieces(docs, model)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def _finished(spark: SparkSession, path: str) -> list[str]:
    """The tables matching ``path`` that were written to their end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [mark.getPath().getParent().toString() for mark in found or []]


def run(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The result of all stages over the ``documents`` in ``base``.

    Stages write to ``folder``, by default a new one in the session's shared
    folder.  A rerun with the same ``folder`` goes on after the last stage that
    finished; what a broken run left behind is neither read nor removed.
    """
    docs = table(spark, base, "documents")
    folder = folder or f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        done = _finished(spark, f"{folder}/{number}-*")
        if not done:
            done = [f"{folder}/{number}-{uuid.uuid4().hex}"]
            stage(spark, docs, base).write.parquet(done[0])
        docs = spark.read.parquet(done[0])
    return docs
