"""Remove passages of words that an earlier document already has.

A run of ``length`` words that starts in two documents is removed from all but
the one with the smallest id.  The search seeds and extends:

1. Every run of ``length`` words has an anchor, the piece of ``ANCHOR`` words
   with the least digest (winnowing).  Equal runs have equal anchors, so
   documents that share a passage meet by joining on their anchors.
2. The words around an anchor, as far as its runs reach, are compared whole
   first: of the documents that agree on all of them, the earliest keeps them.
3. Where documents share an anchor but not all words around it, the anchor is
   extended to both sides step by step, and each extension of ``length`` words
   goes to the earliest document that has it.
4. Extensions that touch or overlap join into maximal repeats.

Nothing compares documents pair by pair: an anchor of a third of all documents
costs as much per document as one of two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventlens.llm.common import free_shuffles, settled
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

# Words of an anchor.
ANCHOR = 20
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


class Runs:
    """64-bit digests of any runs of a text's words."""

    def __init__(self, words: Sequence[bytes]):
        n = len(words)
        own = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
        self._sums = np.append(np.uint64(0), np.cumsum(own * np.cumprod(np.full(n, _BACK, np.uint64))))
        self._powers = np.cumprod(np.full(n + 1, _BASE, np.uint64))

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._powers[starts]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)
        return h ^ (h >> np.uint64(32))


def anchors(words: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's anchors: their digests, those of all the words their runs
    cover, and where the first and the last of these runs start."""
    if len(words) < length:
        return (np.array([], np.int64),) * 4
    runs = Runs(words)
    starts = np.arange(len(words) - ANCHOR + 1)
    pieces = runs.digests(starts, starts + ANCHOR)
    least = np.lib.stride_tricks.sliding_window_view(pieces, length - ANCHOR + 1).argmin(axis=1)
    least += np.arange(len(least))
    first = np.nonzero(np.diff(least, prepend=-1))[0]
    last = np.append(first[1:], len(least)) - 1
    return pieces[least[first]].view(np.int64), runs.digests(first, last + length).view(np.int64), first, last


def _table(names: str, types: Sequence[pa.DataType], columns: Sequence) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names.split())


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.split(), length) for text in batch.column(2).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            own = [batch.column(i).to_numpy(zero_copy_only=False)[rows] for i in (0, 1)]
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
            types = [pa.int64()] * 4 + [pa.int32()] * 2
            yield _table("doc_id copy anchor around first last", types, [*own, *columns])

    return texts.mapInArrow(run, "doc_id long, copy long, anchor long, around long, first int, last int")


def _extended(texts: DataFrame, length: int) -> DataFrame:
    """Every extension to ``length`` words of the anchors listed in
    ``places``, by its first word and digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, copy, text, places in zip(*(batch.column(i).to_pylist() for i in range(4))):
                low, high = (np.array([p[side] for p in places]) for side in ("first", "last"))
                sizes = high - low + 1
                starts = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                digests = Runs(text.split()).digests(starts, starts + length).view(np.int64)
                anchor = np.repeat(np.array([p["anchor"] for p in places], np.int64), sizes)
                columns = [np.full(len(starts), doc), np.full(len(starts), copy), anchor, digests, starts]
                yield _table("doc_id copy anchor digest start", [pa.int64()] * 4 + [pa.int32()], columns)

    return texts.mapInArrow(run, "doc_id long, copy long, anchor long, digest long, start int")


def shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``copy`` and ``spans``: stretches ``(start, end)`` of words,
    maybe overlapping, that an earlier document has.  ``texts`` holds
    ``doc_id``, ``copy`` (a digest of the text) and ``text`` as binary."""
    found = _anchored(texts, length)
    # What a join looks up is settled first: a side that is still being summed
    # up would keep Spark from splitting a frequent key of the other side.
    common = settled(found.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("around") < F.max("around")).alias("varied")
    ).where("low < high").select("anchor", "varied"))
    met = settled(found.join(common, "anchor"))
    earliest = settled(met.groupBy("anchor", "around").agg(F.min("doc_id").alias("earliest")))
    placed = met.join(earliest, ["anchor", "around"])
    whole = placed.where("earliest < doc_id").select("doc_id", "copy", "first", (F.col("last") + length).alias("end"))

    leading = placed.where("varied and earliest = doc_id").groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("places")
    )
    extended = settled(_extended(texts.join(leading, ["doc_id", "copy"]), length))
    owners = extended.groupBy("anchor", "digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = settled(owners.where("low < high").drop("high"))
    taken = extended.join(shared, ["anchor", "digest"]).where("low < doc_id").select(
        "doc_id", "copy", F.col("start").alias("first"), (F.col("start") + length).alias("end")
    )
    spans = F.collect_list(F.struct(F.col("first").alias("start"), "end"))
    return whole.union(taken).groupBy("doc_id", "copy").agg(spans.alias("spans"))


def remove_shared_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``removed`` (maximal runs ``(start, end)`` of
    removed words) and ``kept`` (the other words joined by single spaces, as
    UTF-8 bytes), one row per row of ``docs``.

    Runs never cross documents and are judged on the input, and texts shorter
    than ``length`` words stay whole.  NULL texts have no words.  Rows that
    share a ``doc_id`` don't remove each other's words, and rows without one
    stay whole and remove nothing.  Other columns are left out; an empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("copy"), text.cast("binary").alias("text"))
    spans = settled(shared_runs(texts.where("doc_id is not null"), length))
    free_shuffles(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = text.split()
                change = np.zeros(len(words) + 2, np.int32)
                for side, step in (("start", 1), ("end", -1)):
                    np.add.at(change, [s[side] + 1 for s in spans or []], step)
                edges = np.nonzero(np.diff(np.cumsum(change) > 0))[0].tolist()
                removed = list(zip(edges[::2], edges[1::2]))
                out[0].append(len(words))
                out[1].append([{"start": a, "end": b} for a, b in removed])
                kept = [words[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)])]
                out[2].append(b" ".join(word for part in kept for word in part))
            runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield _table("doc_id n_words removed kept", [pa.int64(), pa.int64(), runs, pa.binary()], [batch.column(0), *out])

    return texts.join(spans, ["doc_id", "copy"], "left").mapInArrow(
        run, "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept binary"
    )
