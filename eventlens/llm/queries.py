"""The text operators over whole tables: ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import shared_folder, table
from eventlens.llm.line_dedup import surviving_lines
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.neighbours import nearest_vectors
from eventlens.llm.piece_encoding import encode_pieces
from eventlens.llm.quality_rules import judge_documents
from eventlens.llm.repeated_passages import remove_repeats
from eventlens.llm.shared_passages import remove_shared_passages
from eventlens.llm.sharding import assign_shards, jump_shard
from eventlens.llm.token_files import read_token_files, write_token_files


def _tokenizer_file(name: str, folder: str | None) -> Path:
    """A vocabulary file in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's word statistics and whether the quality rules keep it."""
    judged = judge_documents(table(spark, base, "documents"), table(spark, base, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from
    each document, with sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(table(spark, base, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def document_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """The shard and slot of each document, and its shard with one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the numbers of its lines that don't nearly repeat an
    earlier line of the corpus."""
    docs = table(spark, base, "documents")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version")).alias("rows")
    kept = surviving_lines(docs).alias("kept")
    same = F.col("rows.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("rows.version") == F.col("kept.version"))
    return rows.join(kept, same, "left").select(
        "rows.doc_id", F.coalesce("kept.lines", F.array().cast("array<int>")).alias("kept_lines")
    )


def token_files(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, and what reading them gives:
    where each document starts, its length and a checksum of its ids."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = _tokenizer_file("byte_bpe_50k.json", tokenizers).read_text()
    write_token_files(table(spark, base, "documents"), tokenizer, path)
    return read_token_files(spark, path, with_ids=False)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def piece_ids(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to it."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    encoded = encode_pieces(table(spark, base, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share most of their runs of three words."""
    return near_duplicates(table(spark, base, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the
    rest."""
    cleaned = remove_repeats(table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a
    digest of the rest."""
    cleaned = remove_shared_passages(table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
