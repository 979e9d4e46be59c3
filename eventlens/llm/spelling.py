"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is clearly
more frequent, and following forms leads to the word's root.

Near words are found with blocked Gram matrices.  One edit changes a word's
letter counts by a squared distance of at most two, and a matrix product gives
these distances for a whole block of words at once.  Letters fall into
``CLASSES`` classes.  A block holds the words with certain class counts and all
words of one letter more from which one letter can be taken to get these
counts, so every pair of near words meets in one block of adjacent lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = 6
# Letter counts are kept for code points modulo this; letters that share a
# place only bring more pairs to verify.
PLACES = 32
# Letters of the words compared in one task at a time, and of the pairs
# verified together.
BLOCK_LETTERS = 100_000
PAIR_LETTERS = 8_000_000
# One weight per class; a block's number is the weighted sum of its counts.
_WEIGHTS = np.cumprod(np.full(CLASSES, 0x9E3779B97F4A7C15, np.uint64)).view(np.int64)


def letter_runs(text: Column) -> Column:
    """The words of a text, in order, with A-Z in lower case; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word in its own block (``gone`` is -1) and, once for each class of
    its letters, in the block it would have without such a letter."""
    for words in batches:
        codes = np.frombuffer("".join(words["word"]).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), words["size"])
        counts = np.bincount(owner * CLASSES + codes % CLASSES, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
        own = counts @ _WEIGHTS
        yield words.assign(block=own, gone=-1)
        for gone in range(CLASSES):
            has = counts[:, gone] > 0
            yield words[has].assign(block=own[has] - _WEIGHTS[gone], gone=gone)


def _one_replaced(a: np.ndarray, b: np.ndarray, gone_a: np.ndarray, gone_b: np.ndarray) -> np.ndarray:
    """Which pairs of equally long words differ in one letter, and in one of
    the class that brought them here, so that no other block has them too."""
    differ = a != b
    row, at = np.arange(len(a)), differ.argmax(axis=1)
    return (differ.sum(axis=1) == 1) & (a[row, at] % CLASSES == gone_a) & (b[row, at] % CLASSES == gone_b)


def _one_deleted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words give the shorter one when one letter is taken out."""
    n = short.shape[1]
    before = np.append(short != long[:, :n], np.ones((len(short), 1), bool), axis=1).argmax(axis=1)
    after = np.append((short != long[:, 1:])[:, ::-1], np.ones((len(short), 1), bool), axis=1).argmax(axis=1)
    return before + after >= n


def near_pairs(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of every two near words of one block.

    If the block has rows of two ``part``s, only different parts meet."""
    size = int(block["size"].min())
    width = int(block["size"].max())
    codes = np.array(block["word"].to_list(), f"U{width}").view(np.uint32).reshape(len(block), width)
    row, at = np.nonzero(codes)
    counts = np.bincount(row * PLACES + codes[row, at] % PLACES, minlength=len(block) * PLACES).reshape(-1, PLACES).astype(np.float32)
    squares = (counts**2).sum(axis=1)
    gone, part = block["gone"].to_numpy(), block["part"].to_numpy()
    visits = np.nonzero(gone >= 0)[0]
    split = part.min() != part.max()
    found = [np.empty((2, 0), int)]
    for start in range(0, len(block), 1024):
        rows = np.arange(start, min(start + 1024, len(block)))
        distance = squares[rows, None] + squares[visits] - 2 * counts[rows] @ counts[visits].T
        a, b = np.nonzero(distance <= 2)
        a, b = rows[a], visits[b]
        # Visiting pairs count once, and words at home meet visitors only.
        kept = (gone[a] < 0) | (a < b)
        if split:
            kept &= part[a] != part[b]
        a, b = a[kept], b[kept]
        step = max(1, PAIR_LETTERS // width)
        for i in range(0, len(a), step):
            x, y = a[i : i + step], b[i : i + step]
            home = gone[x] < 0
            near = np.empty(len(x), bool)
            near[home] = _one_deleted(codes[x[home], : width - 1], codes[y[home]]) if size < width else False
            near[~home] = _one_replaced(codes[x[~home]], codes[y[~home]], gone[x[~home]], gone[y[~home]])
            found.append(np.stack([x[near], y[near]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words of a table of
    distinct words (``word``, ``n``), in both directions."""
    sized = words.select("word", "n", F.length("word").alias("size")).where("size > 0")
    visits = sized.mapInPandas(_visits, "word string, n long, size int, block long, gone int")
    # A large block is cut into parts, and every two parts meet on their own.
    parts = F.ceil(F.sum("size") / BLOCK_LETTERS).cast("int")
    large = visits.groupBy("block").agg(parts.alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = visits.join(large, "block", "left").withColumn("part", part).withColumn("other", other).select(
        "word", "n", "size", "block", "gone", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        if block["low"].iat[0] != block["high"].iat[0] and block["part"].nunique() < 2:
            block = block.iloc[:0]
        a, b = near_pairs(block) if len(block) > 1 else np.empty((2, 0), int)
        a, b = np.append(a, b), np.append(b, a)
        word, n = block["word"].to_numpy(), block["n"].to_numpy()
        return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})

    return dealt.groupBy("block", "low", "high").applyInPandas(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its chain of forms ends.  Each round
    doubles how far every word sees, and counts at least double along a chain,
    so no more than six rounds are needed."""
    chains = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = chains.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return chains
        chains = settled(longer.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(
    occurrences: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """The distinct words with their near words, form and root.

    ``occurrences`` holds one ``word`` per row.  Words with fewer letters or
    occurrences than asked for take no part, nor do NULLs.  Returned are
    ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` (the near
    word of largest ``n``, ties to the smallest in code-point order, if it has
    at least ``times`` the word's ``n``; else NULL), ``form_n`` and ``root``
    (the last word when forms are followed; the word itself without a form).
    """
    counted = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = settled(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    enough = -F.col("best.less") >= F.col("n") * times
    judged = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
