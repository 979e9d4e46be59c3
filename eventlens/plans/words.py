"""Word counts over text lines: tokens, final counts and running counts.

Tokens come from splitting on the single space character only; trailing
empty tokens are dropped (an empty line still yields one empty token), and
case, punctuation and Unicode form are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.operators.ordering import OrderBuckets, plan_buckets, running_occurrence
from eventlens.sources.tables import read_table


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token: the line's other columns, ``position`` (0-based)
    and ``word``."""
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(tokens(line_col)).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Final count per token, the empty token included (partial counts are
    combined before the shuffle, so a very frequent word costs no more than
    a rare one)."""
    words = lines.select(F.explode(tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(
    lines: DataFrame, order_col: str = "line_no", line_col: str = "line", buckets: OrderBuckets | None = None
) -> DataFrame:
    """For each non-empty token occurrence in (line, position) order, the
    number of occurrences of its word so far.  Frequent words are split into
    arrival ranges, so no task holds all occurrences of one word."""
    toks = tokenize(lines.select(order_col, line_col), line_col).where(F.col("word") != "")
    if buckets is None:
        buckets = plan_buckets(lines.select(order_col), order_col)
    return running_occurrence(toks, ["word"], [order_col, "position"], "cnt", buckets)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines", ["line_no", "line"])


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per space-separated token of each line."""
    return tokenize(_lines(spark, base)).select("line_no", "position", "word")


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Final count of each word over all lines, empty tokens included."""
    return word_counts(_lines(spark, base))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count per word, one row per non-empty token occurrence."""
    return running_word_counts(_lines(spark, base)).select("line_no", "position", "word", "cnt")
