"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its word shingles.  Several trees branch the documents
recursively: at every node, one of a document's minwise tokens (chosen by the
node) names the branch it takes, so similar documents tend to stay together.  A
branch ends when few documents are left in it, and those are compared
exhaustively: first by their tokens, then on their full sets.  Independent
trees repeat this, so that hardly any similar pair is separated in all of them.

Equal sets count as one document.  A node that stays large is a group of close
copies, which no token separates, or a family of documents made from one
template.  It is dealt out in small random parts, which all hold one common
member and are dealt differently in every tree.  That connects close copies.

Where members of a large node are still apart, an exact join looks for the pairs
that the parts missed.  Similar sets share one of their rarest shingles, and a
template's shingles are not among those, so only few members meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled
from eventlens.llm.components import connected_components
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

TOKENS = 64
TREES = 12
DEPTH = 8
LEAF = 24
# Part of the tokens that two documents must share to be compared in full:
# four standard errors below the similarity asked for.
MARGIN = 4.0
# Cells in which shingles are counted to tell rare ones from common ones.
CELLS = 1 << 21
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.random.default_rng(11).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z in
    lower case; a shorter text is one run, one without words has none."""
    found = [xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().translate(_LOWER).split()]
    if not found:
        return np.array([], np.uint64)
    hashes, size = np.array(found, np.uint64), min(words, len(found))
    run = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        run = _mixed(run + hashes[i : len(found) - size + 1 + i])
    return np.unique(run)


def _minwise(runs: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``TOKENS`` orders."""
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for part in np.array_split(runs, len(runs) // 4096 + 1):
        np.minimum(least, ((part[None, :] * _STEP[:, None]) >> np.uint64(32)).min(axis=1).astype(np.uint32), out=least)
    return least


def _paths(tokens: np.ndarray) -> np.ndarray:
    """The node ids on each document's way through each tree."""
    node = np.tile(_mixed(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), 1))
    rows, out = np.arange(len(tokens))[:, None], []
    for _ in range(DEPTH):
        node = _mixed(node ^ tokens[rows, node % np.uint64(TOKENS)].astype(np.uint64))
        out.append(node)
    return np.stack(out, axis=2).view(np.int64)


def summaries(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set (``a``,
    ``b``) and its minwise ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column(1)]
            prints = np.array([[s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            tokens = [_minwise(s).tobytes() if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "a", "b", "tokens"])

    schema = "doc_id long, n_shingles long, a long, b long, tokens binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def leaves(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(leaf, id)``: the small groups of sets ``(id, tokens)`` that the trees
    end in, groups of one left out; and the nodes that stayed large, which the
    small groups hold in parts."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                paths = _paths(np.frombuffer(b"".join(frame["tokens"]), np.uint32).reshape(-1, TOKENS))
                yield pd.DataFrame({"id": np.repeat(frame["id"].to_numpy(), TREES), "path": list(paths.reshape(-1, DEPTH))})

    going = settled(sets.mapInPandas(run, "id long, path array<long>"))
    ended = []
    for depth in range(DEPTH):
        here = going.withColumn("leaf", F.col("path")[depth])
        sizes = here.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub")).where("size > 1")
        here = settled(here.join(sizes, "leaf"))
        ended.append(here.where(F.col("size") <= LEAF).select("leaf", "id"))
        going = here.where(F.col("size") > LEAF).drop("leaf", "size", "hub")
    large = here.where(F.col("size") > LEAF)
    parts = F.ceil(F.col("size") / (LEAF - 1))
    part = F.pmod(F.xxhash64("leaf", "id"), parts)
    hubs = large.where("id = hub").select("leaf", "id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = large.where("id != hub").select("leaf", "id", part.alias("part")).union(hubs)
    ended.append(dealt.select(F.xxhash64("leaf", "part").alias("leaf"), "id"))
    out = ended[0]
    for more in ended[1:]:
        out = out.union(more)
    return out, large.select("leaf", "id")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Rows sorted by their first column, a group at a time."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield key, list(group)


def _joined(n: int, alike) -> list[int]:
    """For each of ``n`` members, the first one of its component; pairs that
    are already connected are not compared."""
    first = list(range(n))
    for i in range(n):
        for j in range(i):
            if first[i] != first[j] and alike(i, j):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def _least_common(percent: int) -> float:
    """How many equal tokens suggest a link."""
    share = percent / 100
    return (share - MARGIN * (share * (1 - share) / TOKENS) ** 0.5) * TOKENS


def likely_groups(ended: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(group, id)``: members of a leaf whose tokens suggest a link."""
    least = _least_common(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, rows in _groups(batches):
            tokens = np.frombuffer(b"".join(r[2] for r in rows), np.uint32).reshape(-1, TOKENS)
            near = (tokens[:, None, :] == tokens[None, :, :]).sum(axis=2) >= least
            if near.sum() == len(rows):
                continue
            first = _joined(len(rows), lambda i, j: near[i, j])
            for f in {f for f in first if first.count(f) > 1}:
                ids = sorted(r[1] for r, g in zip(rows, first) if g == f)
                name = xxhash.xxh3_64_intdigest(np.array(ids).tobytes()) >> 1
                found += [(name, i) for i in ids]
        columns = list(zip(*found)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["group", "id"])

    return ended.join(sets, "id").select("leaf", "id", "tokens").repartition("leaf").sortWithinPartitions("leaf").mapInArrow(
        run, "group long, id long"
    ).distinct()


def confirmed_links(groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the truly similar members of each group,
    judged on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, rows in _groups(batches):
            sets = [shingles(text, words) for _, _, text in rows]

            def alike(i: int, j: int) -> bool:
                x, y = sorted((len(sets[i]), len(sets[j])))
                if 100 * x < percent * y:
                    return False
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                return 100 * common >= percent * (x + y - common)

            found += [(rows[i][1], rows[f][1]) for i, f in enumerate(_joined(len(rows), alike)) if i != f]
        columns = list(zip(*found)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    texts = groups.join(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id")
    return texts.select("group", "id", "text").repartition("group").sortWithinPartitions("group", "id").mapInArrow(run, "a long, b long")


def _rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all ``texts`` fall into each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[shingles(text.as_py(), words) % np.uint64(CELLS)] += 1
        cells = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen[cells])], names=["cell", "n"])

    rows = texts.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(CELLS, np.int64)
    found[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return found


def rare_shingle_pairs(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: all pairs of ``texts`` (``id``, ``root``, ``text``) with
    different roots that may be similar, judged by their rarest shingles.

    With every set in the same order, rare shingles first, the first shingle
    that two sets share bounds what they can have in common: no more than what
    follows it in either.  So each shingle tells the largest set (``most``) that
    can be similar if nothing before it is shared.
    """
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(texts, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.array([], np.int64)] for _ in range(5)]
            for doc, root, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = shingles(text, words)
                count, size = rarity.value[own % np.uint64(CELLS)], len(own)
                order = np.lexsort((own, count))
                most = (size - np.arange(size)) * (100 + percent) // percent - size
                # A shingle that is alone in its cell is in no other set.
                used = (100 * most >= percent * size) & (count[order] > 1)
                own, most = own[order][used].view(np.int64), most[used]
                for column, values in zip(found, (own, *(np.full(len(own), x) for x in (doc, root, size)), most)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["shingle", "id", "root", "size", "most"])

    entries = settled(texts.select("id", "root", "text").mapInArrow(run, "shingle long, id long, root long, size long, most long"))

    def scale(size: Column) -> Column:
        return F.floor(F.log(size) * 20)

    def met(df: DataFrame, side: str) -> DataFrame:
        """Entries by root, so that members of one component never meet."""
        part = F.pmod(F.xxhash64("id"), F.lit(64))
        return df.groupBy("shingle", "scale", F.col("root").alias(f"{side}_root"), part.alias(f"{side}_part")).agg(
            F.collect_list(F.struct("id", "size", "most")).alias(side)
        )

    least = F.greatest(F.lit(1), F.floor(F.col("size") * percent / 100))
    small = met(entries.where("most >= size").withColumn("scale", scale(F.col("size"))), "x")
    large = met(entries.withColumn("scale", F.explode(F.sequence(scale(least), scale(F.least("size", "most"))))), "y")
    both = small.join(large, ["shingle", "scale"]).where("x_root != y_root")

    def fitting(x: Column) -> Column:
        fit = F.filter("y", lambda y: (x["size"] <= y["size"]) & (y["size"] <= x["most"]) & (x["size"] <= y["most"]))
        return F.transform(fit, lambda y: F.struct(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")))

    return both.select(F.inline(F.flatten(F.transform("x", fitting)))).distinct()


def missed_groups(large: DataFrame, roots: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame | None:
    """``(group, id)``: pairs in large nodes that aren't connected by ``roots``
    and whose tokens suggest a link; None if all large nodes are connected."""
    placed = large.join(roots, "id", "left").select("leaf", "id", F.coalesce("root", "id").alias("root"))
    apart = placed.groupBy("leaf").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = settled(placed.join(apart, "leaf").select("id", "root").distinct())
    if members.isEmpty():
        return None
    least = _least_common(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, TOKENS) for c in batch.columns[2:])
            near = (x == y).sum(axis=1) >= least
            ids = np.stack([c.to_numpy() for c in batch.columns[:2]], axis=1)[near]
            names = [xxhash.xxh3_64_intdigest(pair.tobytes()) >> 1 for pair in ids]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(names, np.int64), 2)), pa.array(ids.reshape(-1))], names=["group", "id"])

    texts = members.join(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id")
    pairs = rare_shingle_pairs(texts, words, percent)
    tokens = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return settled(tokens.mapInArrow(run, "group long, id long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if their sets' Jaccard similarity is at least
    ``percent`` %; the smallest ``doc_id`` that links lead to names the
    component, and that document is kept.  Texts without words, NULL ones
    included, are linked with nothing, and so are rows without a ``doc_id``.
    """
    known = settled(summaries(docs, words))
    worded = known.where("n_shingles > 0 and doc_id is not null")
    classes = settled(worded.groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")))
    sets = classes.select("id", "tokens")
    ended, large = leaves(sets)
    groups = settled(likely_groups(ended, sets, percent))
    roots = connected_components(confirmed_links(groups, docs, words, percent))
    missed = missed_groups(large, roots, sets, docs, words, percent)
    if missed is not None:
        roots = connected_components(roots.union(confirmed_links(missed, docs, words, percent)).toDF("a", "b"))
    named = classes.join(roots, "id", "left").select("a", "b", "n_shingles", F.coalesce("root", "id").alias("component_id"))
    linked = known.join(named, ["a", "b", "n_shingles"], "left")
    return linked.select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
