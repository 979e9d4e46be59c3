"""Quality rules whose thresholds come with a limit on false rejections.

Every rule rejects documents whose measure exceeds a cutoff.  Cutoffs are
chosen per stratum (language) on labelled holdout documents: a cutoff counts
as safe only if an exact binomial test shows that it rejects at most the
allowed share of good documents, at a confidence corrected for all strata,
rules and cutoffs tried.  The strictest safe cutoff is used; where the labels
don't suffice to prove one, the rule rejects nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import words
from eventlens.operators.columns import compute_once

SYMBOLS = "[#*$%&|<>]"
# Cutoffs tried for each measure, from strict to lenient.  They are fixed
# beforehand: tests on the holdout stay valid only for cutoffs that were not
# read off the same documents.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5),
    "repeat_share": (0.02, 0.05, 0.1, 0.2, 0.3, 0.4),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "word_length": (5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line statistics of each whole text (NULL: no words).

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one; ``n_repeat_words``: words
    within a run of three words that occurs again in the text.  Existing
    columns of these names are replaced.  No row leaves its partition.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*made)
    whole = F.coalesce(F.col(text), F.lit(""))
    split = compute_once(docs, {
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    w = F.col("_words")
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = compute_once(split, {
        "_triples": F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    })
    # Most texts repeat nothing: only the others look for where.  Sorting
    # (hash, start) pairs puts equal triples side by side.
    triples = F.col("_triples")
    pairs = F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct(triples)) < F.size(triples)
    hashed = compute_once(hashed, {"_pairs": F.when(repeats, F.sort_array(pairs))})
    pairs = F.col("_pairs")
    again = F.filter(pairs, lambda p, k: (F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False)))
                     | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)))
    hashed = compute_once(hashed, {"_starts": F.sort_array(F.transform(again, lambda p: p["i"]))})
    # Each start adds the words up to the next start, three at most.
    starts = F.col("_starts")
    steps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.get(starts, k + 1) - s))
    covered = F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0))
    lines = F.col("_lines")
    return hashed.select(
        *docs.columns,
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )



def rule_measures() -> dict[str, Column]:
    """What the rules look at, from the columns of ``measure``."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / n,
    }


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def at_most(wrong: Column, tried: Column, share: Column) -> Column:
    """P(X <= wrong) for X ~ Binomial(tried, share): the chance of seeing so
    few errors if the true share of errors were ``share``.

    The largest term of the sum is built from logarithms, the smaller ones
    from their ratios.  At or above the expected number of errors the result
    is 1: such a cutoff can't be proven safe.
    """
    below = wrong < tried * share
    upto = F.when(below & (wrong > 0), F.sequence(F.lit(1).cast("long"), wrong)).otherwise(F.array().cast("array<bigint>"))
    log_ways = F.aggregate(upto, F.lit(0.0), lambda a, i: a + F.log((tried - wrong + i) / i))
    largest = F.exp(log_ways + wrong * F.log(share) + (tried - wrong) * F.log(1 - share))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def smaller(state: Column, i: Column) -> Column:
        term = state["term"] * i * (1 - share) / ((tried - i + 1) * share)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    total = F.aggregate(F.reverse(upto), start, smaller, lambda state: state["sum"])
    return F.when(below, F.least(F.lit(1.0), largest * total)).otherwise(F.lit(1.0))


def fit_cutoffs(
    holdout: DataFrame,
    stratum: str = "lang",
    good: str = "quality",
    risk: float = 0.02,
    error: float = 0.05,
    cutoffs: Mapping[str, Sequence[float]] = CUTOFFS,
) -> DataFrame:
    """The strictest safe cutoff per stratum and rule: ``stratum``, ``rule``,
    ``cutoff``, ``wrong`` (good documents rejected), ``tried`` (good ones).

    ``holdout`` holds measured, labelled documents; only those that pass the
    base rules and whose ``good`` is 1 count.  With probability ``1 - error``
    all chosen cutoffs together reject at most ``risk`` of the good documents
    of every stratum: rules share the risk, and the tests of all strata,
    rules and cutoffs share the error (Bonferroni).
    """
    tries = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff"), (rule_measures()[rule] > c).alias("out"))
        for rule, values in cutoffs.items() for c in values
    ])
    usable = holdout.where((F.col(good) == 1) & ~base_failed())
    counts = (
        usable.select(F.col(stratum).alias("stratum"), F.inline(tries))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.sum(F.col("out").cast("long")).alias("wrong"), F.count(F.lit(1)).alias("tried"))
        .withColumn("_tests", F.count(F.lit(1)).over(Window.partitionBy()))
    )
    chance = at_most(F.col("wrong"), F.col("tried"), F.lit(risk / len(cutoffs)))
    return (
        counts.where(chance <= F.lit(error) / F.col("_tests"))
        .groupBy("stratum", "rule")
        .agg(F.min_by(F.struct("cutoff", "wrong", "tried"), "cutoff").alias("best"))
        .select("stratum", "rule", "best.*")
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    The cutoffs become one constant expression.  There are few: a
    stratum without hundreds of labelled documents has none, and its
    documents only have to pass the base rules.
    """
    found = cutoffs.collect()
    rejected = F.lit(False)
    for rule, value in rule_measures().items():
        safe = [(r["stratum"], r["cutoff"]) for r in found if r["rule"] == rule]
        named = [(F.lit(k), F.lit(v)) for k, v in safe if k is not None]
        unnamed = [v for k, v in safe if k is None]
        cutoff = F.lit(None).cast("double")
        if named:
            cutoff = F.create_map(*chain.from_iterable(named))[F.col(stratum)]
        if unnamed:
            cutoff = F.when(F.col(stratum).isNull(), F.lit(unnamed[0])).otherwise(cutoff)
        rejected = rejected | F.coalesce(value > cutoff, F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)


def labelled_holdout(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and language of all documents with labels.

    Texts are measured where they are, so only numbers are shuffled.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    return measure(docs.select("doc_id", "lang", "text")).drop("text").join(known, "doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their measures and the columns ``base_failed`` and
    ``kept``.

    NULL and empty texts have no words and fail the base rules.  Documents
    of a language without enough labels, or of none, are judged by the base
    rules and by what the labels of documents without a language prove.
    Repeated rows are judged alike.  An empty table stays empty.
    """
    return judge(measure(docs), fit_cutoffs(labelled_holdout(docs, labels)))
