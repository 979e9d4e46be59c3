"""Values that micro-batches hand on to later ones.

Running counts, latest values and totals per key live in a table of a
:class:`~eventlens.sinks.commits.TableSet`, next to the rows a job writes, and
take a micro-batch together with them.  Inside a micro-batch the work is plain
DataFrame code, so a key that makes up most of it is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.ordering import global_ordinal, running_occurrence
from eventlens.sinks.commits import TableSet
from eventlens.streaming.checkpoints import checkpoint_for


def start_batches(
    df: DataFrame, name: str, run: Callable[[DataFrame, int], None], trigger: dict | None = None
) -> StreamingQuery:
    """Start the query ``name``, which hands every micro-batch to ``run``."""
    w = df.writeStream.queryName(name).foreachBatch(run).option("checkpointLocation", checkpoint_for(df.sparkSession, name))
    return (w.trigger(**trigger) if trigger else w).start()


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Rows that several tables of one micro-batch are written from."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class KeyedTable:
    """The newest values of every key, in table ``name`` of a set.

    Each micro-batch writes the keys that it changed.  Every second one also
    takes over the keys of the one before, every fourth those of the three
    before, and so on, so few parts hold all keys and each key is rewritten
    rarely, both by the logarithm of the number of batches.
    """

    def __init__(self, tables: TableSet, name: str, keys: Sequence[str]):
        self.tables, self.name, self.keys = tables, name, list(keys)

    def _newest(self, batches: Sequence[int]) -> DataFrame | None:
        if not batches:
            return None
        rows = self.tables.read(self.name, batches)
        values = [c for c in rows.columns if c not in (*self.keys, "as_of")]
        newest = F.max_by(F.struct(*values, "as_of"), "as_of").alias("newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "newest.*")

    def before(self, batch_id: int) -> DataFrame | None:
        """All keys as they were before a micro-batch; None before the first."""
        found = self._newest(_holding(batch_id))
        return found.drop("as_of") if found else None

    def part(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """What a micro-batch has to write for the keys that it changed."""
        number = batch_id + 1
        taken = self._newest([b for b in _holding(batch_id) if b >= number - (number & -number)])
        changed = changed.withColumn("as_of", F.lit(batch_id).cast("long"))
        return changed.unionByName(taken) if taken else changed

    def current(self) -> DataFrame:
        """All keys after the last committed micro-batch."""
        last = self.tables.commits().agg(F.max("batch")).first()[0]
        return self.before(last + 1)


def _holding(number: int) -> list[int]:
    """The batches whose parts hold all keys of the first ``number`` batches."""
    found = []
    while number:
        found.append(number - 1)
        number &= number - 1
    return found


def running_rows(
    spark_rows: DataFrame, name: str, out: str, prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str],
    order: Sequence[str], count: str, select: Sequence[str], first_of: Mapping[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Number each key's rows across micro-batches (see
    :func:`~eventlens.operators.ordering.running_occurrence`).

    The table set at ``out`` gets a row per prepared row in ``rows``, with the
    expressions ``select``, and each key's count so far in ``totals``."""
    tables = TableSet(spark_rows.sparkSession, out)
    totals, firsts = KeyedTable(tables, "totals", keys), dict(first_of or {})

    def count_on(batch: DataFrame, batch_id: int) -> None:
        with kept(prepare(batch)) as rows:
            numbered = running_occurrence(rows, keys, order, count, first_of=firsts, earlier=totals.before(batch_id))
            with kept(numbered) as counted:
                changed = counted.groupBy(*keys).agg(F.max(count).alias(count), *[F.first(f).alias(f) for f in firsts])
                tables.append({"rows": counted.selectExpr(*select), "totals": totals.part(changed, batch_id)}, batch_id)

    return start_batches(spark_rows, name, count_on, trigger)


def running_counts(
    spark_rows: DataFrame, name: str, out: str, count: Callable[[DataFrame], DataFrame], keys: Sequence[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep counts current: ``count`` gives those of a micro-batch by ``keys``,
    which are added to earlier ones.  ``KeyedTable(TableSet(spark, out),
    "counts", keys).current()`` is the table after the last micro-batch."""
    tables = TableSet(spark_rows.sparkSession, out)
    counts = KeyedTable(tables, "counts", keys)

    def add(batch: DataFrame, batch_id: int) -> None:
        new, earlier = count(batch), counts.before(batch_id)
        if earlier:
            sums = [F.sum(c).alias(c) for c in new.columns if c not in keys]
            both = new.withColumn("_new", F.lit(1)).unionByName(earlier.withColumn("_new", F.lit(0)))
            new = both.groupBy(*keys).agg(*sums, F.max("_new").alias("_new")).where("_new = 1").drop("_new")
        tables.append({"counts": counts.part(new, batch_id)}, batch_id)

    return start_batches(spark_rows, name, add, trigger)


def publish(
    spark_rows: DataFrame, name: str, out: str, messages: Callable[[DataFrame], DataFrame], order: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each row of ``messages(batch)`` as one message of a topic table:
    ``msg_offset``, without gaps across micro-batches, and ``value``.

    The table ``messages`` of the set at ``out`` is the topic; a restart goes
    on after the last message published."""
    tables = TableSet(spark_rows.sparkSession, out)

    def send(batch: DataFrame, batch_id: int) -> None:
        ended = tables.read("end", [batch_id - 1]).first()[0] if batch_id else 0
        with kept(messages(batch)) as rows:
            numbered = global_ordinal(rows, [order], "msg_offset")
            end = batch.sparkSession.createDataFrame([(ended + rows.count(),)], "next long")
            sent = numbered.select((F.col("msg_offset") + ended).alias("msg_offset"), "value")
            tables.append({"messages": sent, "end": end}, batch_id)

    return start_batches(spark_rows, name, send, trigger)
