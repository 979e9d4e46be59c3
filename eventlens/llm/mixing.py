"""Mix sources to target weights.

Every source gets a target in words: its weight's share of the mix, but no
more than a given number of passes over it; what a small source cannot take
is shared out again.  A source then gives as many whole passes as fit its
target, and the rest is a weighted sample without replacement (Efraimidis and
Spirakis): each document draws an exponential key divided by its quality
weight, and documents are taken in key order up to the remaining words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import settled, words
from eventlens.operators.columns import compute_once

# Ranges of keys whose sizes are summed first, so that a source holding most
# rows is never ordered in one task.
KEY_RANGES = 4096
SYMBOLS = "[#*$%&|<>]"


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most_passes: float = 2.0
) -> DataFrame:
    """``(source, source_size)`` rows with each source's ``target``.

    Weights go round the sources in code point order, NULL last.  Together
    the targets are ``total`` times all sizes (as far as the caps allow);
    none exceeds ``most_passes`` times its source's size.  The list of
    sources is one row each and is ordered in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("_weight"),
        (F.col("source_size") * F.lit(float(most_passes))).alias("_most"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(total))).alias("_total"),
    )
    # Sources reach their cap in the order of cap per weight.  `_level` is
    # the share per unit of weight once all earlier sources are capped.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("_level", (F.col("_total") - capped) / open_weight)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    level = F.max(fits).over(Window.partitionBy())
    return levels.withColumn(
        "target", F.least("_most", F.coalesce(level * F.col("_weight"), F.col("_most")))
    ).select("source", "source_size", "target")


def take_documents(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``sized`` rows
    ``(doc_id, source, size, weight)``.

    The draw depends on ``doc_id`` and ``seed`` alone, so reruns agree.  The
    document at the end of the budget is taken if at least half of it fits.
    Weights must be positive; rows with size 0 take no room.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    key = -F.log(uniform) / F.col("weight")
    keyed = compute_once(sized, {
        "_key": key,
        "_range": F.floor((1 - F.exp(-key)) * KEY_RANGES),
        "_source": F.coalesce("source", F.lit("")),
        "_none": F.col("source").isNull(),
    })
    group = ["_source", "_none"]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy(*group, "_range")
        .agg(F.sum("size").alias("_range_size"))
        .withColumn("_before", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
        .join(
            targets.select(
                F.coalesce("source", F.lit("")).alias("_source"),
                F.col("source").isNull().alias("_none"),
                "source_size",
                "target",
            ),
            group,
        )
        .drop("_range_size")
    )
    inside = (
        Window.partitionBy(*group, "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    room = F.col("target") - F.col("_passes") * F.col("source_size")
    before = F.col("_before") + F.col("_inside")
    fits = (room > 0) & (before + F.col("size") / 2 <= room)
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(ranges, [*group, "_range"])
        .withColumn("_passes", passes)
        .withColumn("copies", (F.col("_passes") + fits.cast("int")).cast("int"))
        .drop("_key", "_range", "_inside", "_before", "_passes", *group)
    )


def document_weight(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: falls with the number of markup and currency
    symbols per word."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS))
    return 1 / (1 + 10 * symbols / F.greatest(size, F.lit(1)))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``,
    ``size`` (words), ``weight``, ``source_size``, ``target``, ``copies``.

    NULL texts count 0 words; documents without a source form one of their
    own.  Repeated rows are documents like any other.
    """
    counted = compute_once(
        docs.select("doc_id", "source", "text"), {"size": F.size(words(F.col("text"))).cast("long")}
    )
    weight = document_weight(F.col("text"), F.col("size"))
    sized = settled(counted.select("doc_id", "source", "size", weight.alias("weight")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take_documents(sized, source_targets(sizes), seed)
