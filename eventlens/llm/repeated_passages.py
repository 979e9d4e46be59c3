"""Remove passages that an earlier document already has.

Texts are treated as bytes.  A string of ``length`` bytes that starts in two
documents is removed from all but the one with the smallest id.

The search is a suffix-array method, made to fit a cluster:

1. Every string of ``length`` bytes has a landmark, its piece with the least
   hash.  Equal strings have equal landmarks, so strings that share a landmark
   meet in one task, and a landmark that only one document has is dropped.
2. Neighbouring strings of one landmark form a short context.  Equal contexts
   are merged, before the shuffle and after it, and a task orders the suffixes of all its contexts.
3. On the Burrows-Wheeler transform of these, intervals of suffixes with a
   common prefix are extended backwards, breadth first, which finds all common
   prefixes by increasing length.  The search stops at ``length``: suffixes
   that are still together then start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import free_shuffles, gathered, settled, stored
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

PIECE = 20
# Bits of the filter for landmarks that several documents have; its size is
# fixed, and what it lets through by chance is sorted out later.
FILTER_WORDS = 1 << 20
# Bytes of contexts whose suffixes are ordered together.
CHUNK = 700_000
# Seconds after which the files of a finished shuffle can be freed.
_LET_GO_S = 1.5
_M = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 31) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _M
    return h ^ (h >> np.uint64(32))


def _windows(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join(left, right, width of right)`` over every run of ``size``
    values, by doubling."""
    width, out, total, at = 1, None, values, 0
    while size:
        if size & 1:
            part = total[at:]
            out = part if out is None else join(out[: len(part)], part[: len(out)], width)
            at += width
        total = join(total[:-width], total[width:], width) if size > 1 else total
        width, size = width * 2, size >> 1
    return out


def _hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * np.uint64(pow(int(_M), width, 1 << 64)) + right


def contexts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The landmark, first start and last start of every context of a text."""
    none = np.array([], np.int64)
    if len(text) < length:
        return none, none, none
    pieces = _mixed(_windows(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), PIECE, _hashes))
    # The place in the low bits makes the leftmost of equal pieces the least.
    placed = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    least = (_windows(placed, length - PIECE + 1, lambda a, b, _: np.minimum(a, b)) & _PLACE).astype(np.int64)
    first = np.nonzero(np.diff(least, prepend=-1))[0]
    return pieces[least[first]].view(np.int64), first, np.append(first[1:], len(least)) - 1


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` (small non-negative numbers, 0 at the end) in
    order, and for each whether it starts with other ``length`` symbols than
    the one before."""
    n = len(text)
    # Order by 7 symbols, then by twice as many each time.
    rank, depth = np.zeros(n, np.uint64), 7
    for i in range(depth):
        rank = rank << np.uint64(9) | np.append(text[i:], np.zeros(min(i, n), text.dtype)).astype(np.uint64)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        if depth > length:
            break
        rank = rank << np.uint64(32) | np.append(rank[depth:], np.zeros(min(depth, n), np.uint64))
        depth *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1].astype(np.int64)
    back = place[order - 1]
    split = np.zeros(n + 1, bool)
    split[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        # All suffixes of the open intervals, and the intervals one symbol
        # further back: one for every interval and preceding symbol.
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(owner)) + np.repeat(low - np.cumsum(size) + size, size)
        group, to = owner * 512 + before[at], back[at]
        by = np.argsort(group)
        group, to = group[by], to[by]
        start = np.nonzero(np.diff(group, prepend=-1))[0]
        low, high = np.minimum.reduceat(to, start), np.maximum.reduceat(to, start) + 1
        new = ~split[high]
        low, high = low[new], high[new]
        split[high] = True
        if not len(low):
            break
    return order, split[:n]


def _first_docs(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For contexts with their smallest document: stretches of starts (the
    context's number, first start, end) and the smallest document that any of
    the contexts with their strings has."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    text[ends - 1] = 0
    order, split = common_prefixes(text, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = ends[owner] - np.arange(len(text)) > length
    least = np.where(whole, docs[owner], np.iinfo(np.int64).max)[order]
    starts = np.nonzero(split)[0]
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(least, starts), np.diff(np.append(starts, len(text))))
    first, owner, at = first[whole], owner[whole], (np.arange(len(text)) - (ends - sizes)[owner])[whole]
    cut = np.nonzero((np.diff(first, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))[0]
    last = np.append(cut[1:], len(first)) - 1
    return owner[cut], at[cut], at[last] + 1, first[cut]


def _landmarks(docs: DataFrame, length: int) -> DataFrame:
    """``landmark`` of every context with the smallest and largest document
    that a batch has it in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts(t.as_py() or b"", length)[0] for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), list(map(len, found)))
            marks = np.concatenate([*found, np.array([], np.int64)])
            by = np.lexsort((ids, marks))
            marks, ids = marks[by], ids[by]
            start = np.nonzero(np.append(True, marks[1:] != marks[:-1]) if len(marks) else [])[0]
            end = np.append(start[1:], len(marks))[: len(start)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (marks[start], ids[start], ids[end])], names=["landmark", "low", "high"])

    return docs.mapInArrow(run, "landmark long, low long, high long")


def _shared_filter(docs: DataFrame, length: int) -> np.ndarray:
    """A bitmap of the landmarks that more than one document has."""
    shared = _landmarks(docs, length).groupBy("landmark").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("landmark").bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright("landmark", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    return gathered(shared.groupBy(word.alias("place")).agg(F.bit_or(bit).alias("number")), FILTER_WORDS)


def repeated_stretches(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``copy`` and ``spans``: stretches ``(start, end)`` of bytes, maybe
    overlapping, covered by strings that an earlier document has.  ``docs``
    holds ``doc_id``, ``text`` as binary and ``copy``, a digest of the text that
    tells rows of one ``doc_id`` apart."""
    spark = docs.sparkSession
    filled = spark.sparkContext.broadcast(_shared_filter(docs, length))
    free_shuffles(spark, _LET_GO_S)

    def shared(text: bytes) -> tuple[list[int], list[int], list[bytes]]:
        """Landmark, start and bytes of the contexts that the filter lets through."""
        marks, first, last = contexts(text, length)
        here = (filled.value[(marks >> 6) & (FILTER_WORDS - 1)] >> (marks & 63)) & 1 == 1
        first, last = first[here].tolist(), last[here].tolist()
        return marks[here].tolist(), first, [text[a : b + length] for a, b in zip(first, last)]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for doc, text, copy in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                marks, first, texts = shared(text.as_py() or b"")
                for column, values in zip(out, (marks, [doc] * len(marks), first, texts, [copy] * len(marks))):
                    column += values
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]
            names = ["landmark", "doc_id", "start", "context", "copy"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, types)], names=names)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each context of a batch once, with its smallest document."""
        for batch in batches:
            marks, docs = {}, {}
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for mark, _, context in zip(*shared(text.as_py() or b"")):
                    marks[context] = mark
                    docs[context] = min(doc, docs.get(context, doc))
            columns = [pa.array(marks.values(), pa.int64()), pa.array(docs.values(), pa.int64()), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["landmark", "doc_id", "context"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def compared() -> pa.RecordBatch:
            marks, names, first, texts = zip(*held)
            marks, names, first = (np.array(x, np.int64) for x in (marks, names, first))
            # A context that is alone with its landmark shares no string.
            same = marks[1:] == marks[:-1]
            met = np.append(False, same) | np.append(same, False)
            alone, met = np.nonzero(~met)[0], np.nonzero(met)[0]
            parts = [alone, np.zeros(len(alone), np.int64), np.array([len(t) for t in texts])[alone] - length + 1, first[alone]]
            if len(met):
                found = _first_docs([texts[i] for i in met], first[met], length)
                parts = [np.concatenate(p) for p in zip(parts, (met[found[0]], *found[1:]))]
            columns = [marks[parts[0]], names[parts[0]], parts[1].astype(np.int32), parts[2].astype(np.int32), parts[3]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["landmark", "name", "from", "to", "first"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                # Of equal contexts, the one with the smallest document leads.
                if held and row[:2] == held[-1][:2]:
                    continue
                # Contexts of one landmark stay together.
                if size > CHUNK and row[0] != held[-1][0]:
                    yield compared()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield compared()

    name = F.xxhash64("context").alias("name")
    once = docs.mapInArrow(merged, "landmark long, doc_id long, context binary").select("landmark", name, "doc_id", "context")
    # Stored, so that the contexts' shuffle is gone before the places are shuffled.
    judged = stored(once.repartition("landmark").sortWithinPartitions("landmark", "name", "doc_id").mapInArrow(
        compare, "landmark long, name long, `from` int, `to` int, first long"
    ))
    found = docs.mapInArrow(places, "landmark long, doc_id long, start int, context binary, copy long")
    pieces = found.select("landmark", name, "doc_id", "copy", "start").join(judged, ["landmark", "name"])
    return (
        pieces.where("first < doc_id").groupBy("doc_id", "copy")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("a"), (F.col("start") + F.col("to") + (length - 1)).alias("b"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (maximal runs ``(start, end)`` of
    removed bytes) and ``kept`` (the other bytes) per document.

    Matches never cross documents, strings are judged on the input, and texts
    shorter than ``length`` stay whole.  NULL texts count as empty; rows that
    share a ``doc_id`` don't remove each other's strings, and rows without one
    stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    raw = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.xxhash64(text).alias("copy"))
    spans = settled(repeated_stretches(raw.where("doc_id is not null"), length))
    free_shuffles(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                change = np.zeros(len(text) + 2, np.int32)
                for side, step in (("a", 1), ("b", -1)):
                    np.add.at(change, [s[side] + 1 for s in spans or []], step)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.nonzero(np.diff(gone, append=False))[0].tolist()
                out[0].append(len(text))
                out[1].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                out[2].append(np.frombuffer(text, np.uint8)[~gone[1:]].tobytes() if edges else text)
            runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            arrays = [pa.array(x, t) for x, t in zip(out, (pa.int64(), runs, pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_bytes", "removed", "kept"])

    return raw.join(spans, ["doc_id", "copy"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    )
