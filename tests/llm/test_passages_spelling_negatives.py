"""Shared passages, spelling variants and hard negatives against brute force,
on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives, spelling
from eventlens.llm.hard_negatives import mine_hard_negatives
from eventlens.llm.parts import PartEncoder
from eventlens.llm.shared_passages import remove_shared_passages
from eventlens.llm.spelling import letter_runs, spelling_variants


def _passages():
    """Made-up documents that share passages whole, cut short or changed."""
    draw = random.Random(4)
    words = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 6) for _ in range(n)]
    common, long = words(70), words(300)
    rows = [(i, " ".join([*words(draw.randint(0, 60)), *common[draw.randint(0, 25) :], *words(9)])) for i in range(30)]
    for i in range(30, 45):
        changed = list(long)
        changed[draw.randrange(300)] = "changed"
        rows.append((i, "\n".join(changed[draw.randint(0, 99) :])))
    again = " ".join(["again"] * 120)
    rows += [(50, again), (51, again), (52, " ".join(words(30_000) + common)), (53, None), (54, ""), (55, " \n\t "),
             (56, " ".join(common[:49])), (57, " ".join(common[:50]) + " "), (30, " ".join(long)), (30, " ".join(long)),
             (None, " ".join(long)), (58, " ".join(long))]
    return rows


def _cleaned(rows, length):
    """What each row keeps, by comparing all runs of words."""
    first = {}
    texts = [(doc, (text or "").encode().split()) for doc, text in rows]
    runs = lambda words: (tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    for doc, words in texts:
        for run in runs(words) if doc is not None else ():
            first[run] = min(doc, first.get(run, doc))
    for doc, words in texts:
        gone = set()
        for i, run in enumerate(runs(words)):
            if doc is not None and first[run] < doc:
                gone.update(range(i, i + length))
        yield doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_shared_passages_match_brute_force(spark):
    rows = _passages()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("spans", "copy", "anchor")})
    got = [
        (r.doc_id, r.n_words, sum(run.end - run.start for run in r.removed), bytes(r.kept))
        for r in remove_shared_passages(docs.repartition(3)).collect()
    ]
    assert sorted(got, key=repr) == sorted(_cleaned(rows, 50), key=repr)
    assert remove_shared_passages(docs.limit(0)).count() == 0


def _edited(word, letters):
    """All words one edit away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + x + word[i + 1 :] for x in letters if x != word[i])


def _variants(counts):
    counts = {w: n for w, n in counts.items() if w and len(w) >= 5 and n >= 3}
    letters, form, near = {x for w in counts for x in w}, {}, {}
    for word, n in counts.items():
        near[word] = {w for w in _edited(word, letters) if w in counts and w != word}
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        yield word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root


@pytest.mark.parametrize("block", [spelling.BLOCK_LETTERS, 60])
def test_spelling_variants_match_brute_force(spark, monkeypatch, block):
    """Made-up words of few letters, so that many are near; the small block
    size cuts blocks into parts."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    draw = random.Random(2)
    counts = Counter({"".join(draw.choice("abé") for _ in range(draw.randint(4, 7))): draw.choice([1, 3, 4, 9, 30]) for _ in range(300)})
    counts |= {"x" * 5000: 3, "x" * 5001: 6, "x" * 5002: 12, "x" * 5003: 24, "🙂abcd": 3, "🙂abce": 6, "": 5, None: 7}
    rows = [(word, n) for word, n in counts.items()]
    table = spark.createDataFrame(rows, "word string, times int").select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    columns = ("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, spelling_variants(table).select(*columns).collect())) == sorted(_variants(counts))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    texts = spark.createDataFrame([("Über 1 CAFÉ-bar\n_x",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(F.col("text"))).collect()] == [["Über", "cafÉ", "bar", "x"], [], []]


@pytest.fixture(scope="module")
def vectors():
    """Made-up whole vectors around few directions, with ties and odd rows."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 6)) * 40
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + draw.normal(size=6) * 15)], int(draw.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(0, 40)]
    return rows + [(500, [0.0] * 6, 1), (510, [-x for x in rows[0][1]], 2), (520, rows[1][1], None), (530, None, 1),
                   (540, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (550, [float("nan")] * 6, 1), (560, [3.0, 4.0], 1), (570, [4.0, 3.0], 2)]


def _negatives(rows):
    rows = [r for r in rows if r[2] is not None and r[1] and all(x is not None and x == x for x in r[1])]
    for anchor, own, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, v, l in rows if i != anchor and len(v) == len(own))
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best][:5]
            yield from ((anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits, 1))


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_match_brute_force(spark, vectors, monkeypatch, small):
    """Small blocks make anchors and candidates meet in many tasks."""
    if small:
        for name, size in (("CANDIDATE_BLOCK", 150), ("ANCHOR_BLOCK", 30), ("CLUSTER", 5), ("STEP", 7)):
            monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame(vectors + vectors[:20], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit(1))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(_negatives(vectors))
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_full_part_table_is_emptied_between_calls():
    """With room for few parts, every text still gets its own ids."""
    encoder = PartEncoder(lambda parts: [[len(p)] for p in parts], most=3)
    draw = random.Random(1)
    for _ in range(20):
        texts = [" ".join("x" * draw.randint(1, 30) for _ in range(5)) for _ in range(3)] + [None, ""]
        assert [a.tolist() for a in encoder(texts)] == [[len(p) for p in t.split(" ")] if t else [] for t in texts]


def test_new_parts_are_encoded_together():
    """Many new parts make few texts to encode, and each keeps its own ids,
    also next to double spaces, line ends and the mark of a part's start."""
    asked = []

    def encode(texts):
        asked.extend(texts)
        return [[int(c in " _") for c in f" {text}"] for text in texts]

    texts = [" ".join(f"w{i * 50 + k}" for k in range(50)) for i in range(40)] + ["a  b \n c", " d", "e\n", "f_g h", None, ""]
    encoder = PartEncoder(encode, starts=np.array([False, True]))
    assert [a.tolist() for a in encoder(texts)] == [[int(c in " _") for c in f" {t}"] if t else [] for t in texts]
    assert len(asked) < 200
