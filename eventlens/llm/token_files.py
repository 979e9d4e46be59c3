"""Token ids of documents as compact, checked files.

Documents are put in order, encoded whole, and each is closed with an end id.
Their ids are cut into blocks, which are compressed on their own (``id_coder``)
and can be checked and decoded without their neighbours.

The files are Parquet.  A row holds some whole documents: ``part`` and ``at``
(the file part in document order, and the ids before the row in that part),
``doc_ids`` and ``sizes`` (the documents and how many ids each has, end id
included), and for each block of ``BLOCK_IDS`` ids, the last one shorter, its
``data`` and ``crcs`` (of the ids as little-endian 32-bit numbers).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.id_coder import decode_blocks, encode_blocks
from eventlens.llm.parts import PartEncoder, one_thread
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

END_ID = 0
BLOCK_IDS = 2048
# A row is closed once it has so many ids; rows are coded together until they
# have so many.
ROW_IDS = 32 * BLOCK_IDS
BATCH_IDS = 4_000_000
# Parts of texts whose ids a task remembers.
KNOWN_PARTS = 200_000
FILE_SCHEMA = "part int, at long, doc_ids array<long>, sizes array<int>, crcs array<long>, data array<binary>"
FILE_COLUMNS = pa.schema({
    "part": pa.int32(), "at": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()),
    "crcs": pa.list_(pa.int64()), "data": pa.list_(pa.binary()),
})


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _cut(ids: np.ndarray) -> list[np.ndarray]:
    return np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))


def part_encoder(tokenizer: Tokenizer) -> PartEncoder:
    """Encodes texts with a byte-level vocabulary, which writes spaces as ``Ġ``."""
    vocab = tokenizer.get_vocab()
    starts = np.zeros(max(vocab.values()) + 1, bool)
    starts[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
    return PartEncoder(
        lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], lead=" ",
        most=KNOWN_PARTS, starts=starts,
    )


def _rows(batches: Iterator[pa.RecordBatch], encode: PartEncoder) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Document ids and their arrays of token ids, a row at a time."""
    docs, arrays, size = [], [], 0
    end = np.array([END_ID], np.int32)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            for doc, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                docs.append(doc)
                arrays.append(np.append(ids, end))
                size += len(ids) + 1
                if size >= ROW_IDS:
                    yield docs, arrays
                    docs, arrays, size = [], [], 0
    if docs:
        yield docs, arrays


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path``.

    Where a text spells a special token, it gets that token's id, as the
    library does it; NULL and empty texts have the end id alone.  Rows may share a
    ``doc_id``.  The vocabulary must have at most 65,536 ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread()
        encode = part_encoder(Tokenizer.from_str(tokenizer_json))
        part, at, waiting, held = TaskContext.get().partitionId(), 0, [], 0

        def coded() -> pa.RecordBatch:
            nonlocal at
            ids = [np.concatenate(arrays) for _, arrays in waiting]
            starts = at + np.cumsum([0, *map(len, ids)])
            at = int(starts[-1])
            blocks = list(map(_cut, ids))
            data = iter(encode_blocks([b for own in blocks for b in own]))
            columns = [
                [part] * len(ids), starts[:-1].tolist(), [d for d, _ in waiting],
                [[len(a) for a in arrays] for _, arrays in waiting],
                [list(map(_crc, own)) for own in blocks], [[next(data) for _ in own] for own in blocks],
            ]
            return pa.RecordBatch.from_pydict(dict(zip(FILE_COLUMNS.names, columns)), FILE_COLUMNS)

        for row in _rows(batches, encode):
            waiting.append(row)
            held += sum(map(len, row[1]))
            if held >= BATCH_IDS:
                yield coded()
                waiting, held = [], 0
        if waiting:
            yield coded()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of files written by ``write_token_files``: ``doc_id``,
    ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32`` and,
    if asked for, ``ids``.  A block that fails its check raises an error."""
    files = spark.read.parquet(path)
    schema = "part int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                rows = batch.slice(first, 100).to_pydict()
                totals = [sum(sizes) for sizes in rows["sizes"]]
                lengths = [min(BLOCK_IDS, n - at) for n in totals for at in range(0, n, BLOCK_IDS)]
                blocks = iter(decode_blocks([data for own in rows["data"] for data in own], lengths))
                out = {name: [] for name in ("part", "doc_id", "at", "n_tokens", "ids_crc32", "ids")}
                for i, crcs in enumerate(rows["crcs"]):
                    found = [next(blocks) for _ in crcs]
                    if list(map(_crc, found)) != crcs:
                        raise ValueError(f"damaged block after {rows['at'][i]} ids of part {rows['part'][i]} in {path}")
                    ids = np.concatenate(found)
                    sizes = rows["sizes"][i]
                    ends = np.cumsum(sizes)
                    own = np.split(ids, ends[:-1])
                    out["part"] += [rows["part"][i]] * len(own)
                    out["doc_id"] += rows["doc_ids"][i]
                    out["at"] += (rows["at"][i] + ends - sizes).tolist()
                    out["n_tokens"] += sizes
                    out["ids_crc32"] += map(_crc, own)
                    out["ids"] += own if with_ids else []
                if not with_ids:
                    del out["ids"]
                types = [pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))

    # One row per file part: where it starts in the whole.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    docs = files.mapInArrow(run, schema).join(F.broadcast(parts), "part")
    return docs.select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
