"""Changelogs of tables that hold the newest row of every key.

Each key's newest row stays in Spark's state store.  When a newer one arrives,
the entry made from the old row is taken back and the new one's entry is added,
so storage follows the number of keys and only changed keys are written.  Rows
may arrive in any order, late or repeated: the entries that were added and not
taken back always equal those of the batch result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, StructField, StructType

from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

ADDED = "is_add"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession):
    """Queries started inside keep their state where stateful processors need
    it; other queries of the session stay as they are."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


class NewestRow(StatefulProcessor):
    """Keeps the newest row of each key and reports how its entry changes."""

    def __init__(self, keys: Sequence[str], state: StructType, order: int, listed: str):
        self.keys, self.state, self.order, self.listed = list(keys), state, order, listed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", self.state)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers: object) -> Iterator[Row]:
        names, n = self.state.names, self.order
        old = tuple(self.newest.get()) if self.newest.exists() else None
        new = max((tuple(row[name] for name in names) for row in rows), key=lambda row: row[:n])
        if old is not None and new[:n] <= old[:n]:
            return
        self.newest.update(new)
        before, after = (dict(zip(names, row)) if row else {self.listed: False} for row in (old, new))
        if all(before.get(name) == after[name] for name in names[n:]):
            return
        for entry, added in ((before, False), (after, True)):
            if entry[self.listed]:
                values = {name: entry[name] for name in names[n:] if name != self.listed}
                yield Row(**dict(zip(self.keys, key)), **values, **{ADDED: added})

    def close(self) -> None:
        pass


def newest_changelog(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], listed: str
) -> DataFrame:
    """The changelog of a stream's newest rows per key: ``keys``, ``values``
    and ``is_add`` (false when an entry is taken back).

    The row with the largest ``order`` is a key's newest, and it has an entry
    if its boolean ``listed`` is true.  ``order`` columns must not be NULL.
    Start the query inside :func:`keyed_state`.
    """
    rows = df.select(*keys, *order, *values, listed)
    fields = {f.name: f for f in rows.schema.fields}
    state = StructType([StructField(n, fields[n].dataType) for n in (*order, *values, listed)])
    out = StructType([*[StructField(n, fields[n].dataType) for n in (*keys, *values)], StructField(ADDED, BooleanType())])
    processor = NewestRow(keys, state, len(order), listed)
    return rows.groupBy(*keys).transformWithState(processor, out, "Append", "None")


def change() -> Column:
    """1 for an added entry of a changelog, -1 for one taken back."""
    return F.when(F.col(ADDED), 1).otherwise(-1)


def current_entries(changelog: DataFrame) -> DataFrame:
    """The entries added and not taken back since."""
    names = [c for c in changelog.columns if c != ADDED]
    return changelog.groupBy(*names).agg(F.sum(change()).alias("_left")).where("_left > 0").drop("_left")
