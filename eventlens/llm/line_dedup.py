"""Remove lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join finds them.  A line is the set of its words; two
lines match if their sets' Jaccard similarity reaches the threshold.  Sets are
ordered from the corpus's rarest word to its most common one, so two similar
sets share a word among their first few (the prefix).  Lines meet on those
words only, and length, position and bitmap bounds drop most pairs before the
full sets are compared.

Large groups of similar lines don't multiply: lines with a common prefix word
are first compared with the earliest line that has it, which settles nearly all
of a group.  Only lines that this leaves are compared with all earlier lines
they share a prefix word with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import WORD_BREAK, settled, stored, words
from eventlens.operators.columns import compute_once

# Slots for word frequencies.  Words that share one are as common as all of them
# together, which changes the order's quality, never the result.
COUNTERS = 1 << 19
# A word's code keeps its rarity (2 to 127) above 56 bits of its hash.
_HASH_BITS = 56
# Words from this level on (about 32 uses) may belong to a large group of lines.
_COMMON = 22
WORDED = r"[^\x20\x09-\x0D]"


def _token(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))


def slot_levels(slots: DataFrame) -> Column:
    """One byte for each of ``COUNTERS`` slots, growing with the logarithm of
    its number of rows in ``slots`` (``slot``): 1 for none, 2 for one row, up
    to 127.  Its size is fixed, whatever the data.

    The bytes are the value of a subquery.  As a literal, every description of
    a plan that Spark's driver makes and keeps would spell them out."""
    counts = slots.groupBy("slot").count()
    level = F.when(F.col("count").isNull(), 1).otherwise(F.least(F.lit(127), 2 + F.floor(4 * F.log2("count"))))
    rows = slots.sparkSession.range(COUNTERS).withColumnRenamed("id", "slot").join(counts, "slot", "left")

    def joined(key: str) -> Column:
        """The ``levels`` of all rows of a group as one text, ordered by ``key``."""
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, "levels"))), lambda x: x["levels"]), "")

    part = (F.col("slot") / 1024).cast("int").alias("part")
    parts = rows.select("slot", part, F.char(level).alias("levels")).groupBy("part").agg(joined("slot").alias("levels"))
    return settled(parts.agg(joined("part").cast("binary").alias("levels"))).scalar()


def _level(levels: Column, slot: Column) -> Column:
    return F.ascii(F.substring(levels, slot.cast("int") + 1, F.lit(1)).cast("string"))


def _codes(line: Column, rarity: Column) -> Column:
    """Codes of the distinct words of a line, the rarest first."""
    def code(word: Column) -> Column:
        level = _level(rarity, _token(word) % COUNTERS).cast("long")
        return F.shiftleft(level, _HASH_BITS).bitwiseOR(_token(word))

    return F.sort_array(F.array_distinct(F.transform(words(line), code)))


def _meeting_code(code: Column) -> Column:
    """What lines with a prefix word meet on: 31 bits of its hash, which cost
    half the room, and whether it is common.  NULL for a word that occurs once
    in the corpus and can't be shared."""
    level = F.shiftright(code, _HASH_BITS)
    short = F.hash(code).bitwiseAND(F.lit(-2)).bitwiseOR((level >= _COMMON).cast("int"))
    return F.when(level > 2, short)


def _needed(size: Column, percent: int) -> Column:
    """The smallest overlap that a set of ``size`` has with a similar one."""
    return F.floor((size * percent + 99) / 100).cast("int")


def _version(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a hash of the text, ``version``, which
    tells rows of one id apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version"))


def _worded_lines(docs: DataFrame) -> DataFrame:
    lines = _version(docs).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    return lines.where(F.col("words").rlike(WORDED))


def distinct_lines(docs: DataFrame, percent: int) -> DataFrame:
    """The first place of every distinct line with a word, as ``doc_id``,
    ``version`` and ``line``, numbered in corpus order (``place``), with its
    number of words, a 128-bit bitmap of them (``bits``, ``more_bits``) and what
    its prefix meets on.  Each word turns its bit of the map over, so that maps
    of long lines don't fill up, and two maps never differ in more bits than
    their lines in words.  Half as many bits would tell hardly any two lines of
    150 words apart."""
    every = docs.select(F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word <> ''")
    rarity = slot_levels(every.select((_token(F.col("word")) % COUNTERS).cast("int").alias("slot")))
    # Spark takes no subquery within a lambda function, but a column of one.
    ranked = _worded_lines(docs).select("*", rarity.alias("rarity"))
    coded = ranked.select("doc_id", "version", "line", "words", _codes(F.col("words"), F.col("rarity")).alias("codes"))
    codes, size = F.col("codes"), F.size("codes")

    def half_map(turned: int) -> Column:
        """The bits of words whose code has 64 set (``turned`` 0) or not (64)."""
        def bit(code: Column) -> Column:
            here = F.shiftright(code.bitwiseXOR(F.lit(turned)), 6).bitwiseAND(F.lit(1))
            return F.call_function("shiftleft", here, code.bitwiseAND(F.lit(63)).cast("int"))

        return F.aggregate(codes, F.lit(0).cast("long"), lambda found, code: found.bitwiseXOR(bit(code)))

    prefix = F.transform(F.slice(codes, F.lit(1), size - _needed(size, percent) + 1), _meeting_code)
    first = F.min(F.struct(
        "doc_id", "version", "line", size.alias("size"), half_map(0).alias("bits"), half_map(64).alias("more_bits"),
        prefix.alias("prefix"),
    ))
    lines = (
        coded.groupBy(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"))
        .agg(first.alias("first")).select("first.*")
    )
    return lines.orderBy("doc_id", "version", "line").withColumn("place", F.monotonically_increasing_id() + 1)


def _may_match(percent: int) -> Column:
    """Whether ``y`` is an earlier line than ``x`` and the bounds on size,
    positions and bitmaps allow the similarity.  A negative ``place`` marks a
    line that is settled: it looks for no earlier one, but others find it."""
    a, b = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    both = a("size") + b("size")
    long_enough = (100 * a("size") >= percent * b("size")) & (100 * b("size") >= percent * a("size"))
    reachable = (100 + percent) * F.least(a("size") - a("at"), b("size") - b("at")) >= percent * both
    apart = F.bit_count(a("bits").bitwiseXOR(b("bits"))) + F.bit_count(a("more_bits").bitwiseXOR(b("more_bits")))
    return (F.abs(b("place")) < a("place")) & long_enough & reachable & ((100 + percent) * apart <= (100 - percent) * both)


def postings(lines: DataFrame) -> DataFrame:
    """One row per line and word of its prefix that other lines may share."""
    codes = lines.select("place", "size", "bits", "more_bits", F.posexplode("prefix").alias("at", "code"))
    return codes.where("code is not null")


def candidates(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines (``place``, ``to_place``) that meet on a prefix word and
    may be similar."""
    met = later.alias("x").join(earlier.alias("y"), (F.col("x.code") == F.col("y.code")) & _may_match(percent))
    return met.select("x.place", F.abs("y.place").alias("to_place")).distinct()


def _similar(docs: DataFrame, lines: DataFrame, later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """The ``place`` of every line of ``later`` that meets a similar one of
    ``earlier`` on a prefix word; candidates are compared by their full sets."""
    pairs = settled(candidates(later, earlier, percent))
    places = pairs.select("place").union(pairs.select("to_place")).distinct()
    asked = settled(lines.select("place", "doc_id", "version", "line").join(places, "place"))
    # Most lines that weren't asked for are dropped before the shuffle.
    slot = F.pmod(F.xxhash64("version", "line"), F.lit(COUNTERS))
    wanted = slot_levels(asked.select(slot.alias("slot")))
    found = _worded_lines(docs).where(_level(wanted, slot) > 1).alias("l").join(
        asked.alias("p"),
        (F.col("l.version") == F.col("p.version")) & (F.col("l.line") == F.col("p.line"))
        & F.col("l.doc_id").eqNullSafe(F.col("p.doc_id")),
    )
    # Repeated rows have the same lines; one of each is enough.
    texts = found.groupBy("place").agg(F.min("words").alias("words"))
    sets = stored(texts.select("place", F.array_distinct(F.transform(words(F.col("words")), _token)).alias("words")))
    common = F.size(F.array_intersect("words", "to_words"))
    union = F.size("words") + F.size("to_words") - common
    return settled(
        pairs.join(sets, "place").join(sets.toDF("to_place", "to_words"), "to_place")
        .where(100 * common >= percent * union).select("place").distinct()
    )


def surviving_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, version, lines)``: for each document, the numbers (from 0) of
    its lines with a word that have no earlier line at least ``percent`` %
    similar.  Documents without such lines have no row.

    Earlier means a smaller ``doc_id`` (NULL first), then a smaller
    ``version``, the ``xxhash64`` of the text that tells rows of one id apart,
    then a smaller line number.  Rows with equal id and text are one document.
    Lines are judged on the input: a removed line still removes later ones.
    NULL texts and empty tables have no lines.
    """
    lines = stored(distinct_lines(docs, percent))
    common = postings(lines).where(F.col("code").bitwiseAND(F.lit(1)) == 1)
    leaders = common.groupBy("code").agg(F.min(F.struct("place", "size", "bits", "more_bits", "at")).alias("first"))
    led = _similar(docs, lines, common, settled(leaders.select("code", "first.*")), percent)
    # One table serves both sides of the join, so that it is shuffled once.
    settled_places = led.select("place", F.lit(-1).alias("sign"))
    marked = lines.join(settled_places, "place", "left").withColumn("place", F.col("place") * F.coalesce("sign", F.lit(1)))
    every = postings(marked)
    others = _similar(docs, lines, every, every, percent)
    kept = lines.join(led.union(others), "place", "left_anti")
    return kept.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without the lines that ``surviving_lines`` leaves out, plus
    ``n_lines`` (lines with a word before) and ``n_removed``.

    Lines without words stay.  A text of which nothing is removed is
    unchanged, NULL included.  Every row comes back, repeated ones too, with
    all its columns; only columns named like the two new ones are replaced.
    """
    kept = surviving_lines(docs, percent).alias("kept")
    # The row travels as one column, so that its names can't clash.
    rows = docs.select(F.struct(*docs.drop("n_lines", "n_removed").columns).alias("row"))
    rows = rows.withColumn("version", F.xxhash64("row.text")).alias("rows")
    same = F.col("row.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("rows.version") == F.col("kept.version"))
    found = compute_once(rows.join(kept, same, "left").select("row", F.col("kept.lines").alias("kept")), {
        "lines": F.coalesce(F.split("row.text", "\n"), F.array().cast("array<string>")),
    })
    numbers = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1)).otherwise(F.array().cast("array<int>"))
    blank = F.filter(numbers, lambda i: ~F.get("lines", i).rlike(WORDED))
    found = compute_once(found, {"blank": blank, "held": F.coalesce("kept", F.array().cast("array<int>"))})
    n_lines = F.size("lines") - F.size("blank")
    n_removed = n_lines - F.size("held")
    rest = F.array_join(F.transform(F.sort_array(F.concat("blank", "held")), lambda i: F.get("lines", i)), "\n")
    text = F.when(n_removed > 0, rest).otherwise(F.col("row.text"))
    return found.select(
        F.col("row").withField("text", text).alias("row"), n_lines.alias("n_lines"), n_removed.alias("n_removed")
    ).select("row.*", "n_lines", "n_removed")
