"""Plugging a user's own feed in as a partitioned Spark source.

A feed only has to say how far it goes (:meth:`OffsetFeed.latest_offset`)
and how to read a half-open range of offsets (:meth:`OffsetFeed.read_range`).
:class:`OffsetFeedSource` turns that into a Python data source for both
``spark.read`` and ``spark.readStream``: each batch or micro-batch is cut
into offset ranges that executors read in parallel, and a stream's progress
is the next offset, recorded in the query's checkpoint so that a restart
resumes where it stopped.

:class:`ParquetTableFeed` is a ready-made feed over a Parquet table with an
integer arrival column (for example a topic snapshot or a line log).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from eventlens.workers import ship_with_tasks


class OffsetRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


# A range spans no more offsets than this, or holds no more rows where the feed
# knows how its rows lie.
MOST_OFFSETS = 1_000_000


def split_range(start: int, end: int, parts: int) -> list[OffsetRange]:
    """Cut ``[start, end)`` into ``parts`` contiguous ranges, or more if they
    would span over ``MOST_OFFSETS`` offsets each."""
    if end <= start:
        return []
    parts = max(1, min(parts, end - start), -(-(end - start) // MOST_OFFSETS))
    step = -(-(end - start) // parts)
    return [OffsetRange(s, min(s + step, end)) for s in range(start, end, step)]


class OffsetFeed:
    """A user's feed addressed by integer offsets (override both methods)."""

    def __init__(self, options: dict):
        self.options = options

    def earliest_offset(self) -> int:
        return int(self.options.get("startingOffset", 0))

    def latest_offset(self) -> int:
        """One past the last offset currently available."""
        raise NotImplementedError

    def split(self, start: int, end: int, parts: int) -> list[OffsetRange]:
        """``[start, end)`` as contiguous ranges that are read in parallel.
        Override it if offsets have wide gaps: this one cuts by offsets alone."""
        return split_range(start, end, parts)

    def read_range(self, start: int, end: int) -> Iterator:
        """Rows with offsets in ``[start, end)``, as tuples of the schema or
        as Arrow record batches."""
        raise NotImplementedError


class ParquetTableFeed(OffsetFeed):
    """Rows of a Parquet table (option ``path``) ordered by an integer
    column (option ``offsetColumn``), read with row-group filtering."""

    def _dataset(self):
        import pyarrow.dataset as ds

        return ds.dataset(self.options["path"], format="parquet")

    def _column(self) -> str:
        return self.options.get("offsetColumn", "line_no")

    @cached_property
    def _groups(self) -> list[tuple[int, int, int]]:
        """Smallest offset, largest offset and rows of each row group, from
        Parquet footer statistics only."""
        col = self._column()
        groups = []
        for frag in self._dataset().get_fragments():
            md = frag.metadata
            idx = frag.physical_schema.get_field_index(col)
            for rg in range(md.num_row_groups):
                group = md.row_group(rg)
                stats = group.column(idx).statistics
                if stats is None or not stats.has_min_max:
                    if group.num_rows and (stats is None or stats.null_count != group.num_rows):
                        raise ValueError(f"{frag.path} has no statistics of {col}; write it with them")
                    continue
                groups.append((int(stats.min), int(stats.max), group.num_rows))
        return groups

    def earliest_offset(self) -> int:
        if "startingOffset" in self.options:
            return int(self.options["startingOffset"])
        return min((low for low, _, _ in self._groups), default=0)

    def latest_offset(self) -> int:
        return max((high + 1 for _, high, _ in self._groups), default=self.earliest_offset())

    def split(self, start: int, end: int, parts: int) -> list[OffsetRange]:
        """Ranges of about equally many rows, so that their number follows the
        rows and not the gaps between offsets.  Rows count as evenly spread
        within a row group."""
        if end <= start:
            return []
        inside = [(max(low, start), min(high + 1, end), low, high + 1, rows) for low, high, rows in self._groups]
        inside = [(a, b, -(-rows * (b - a) // (high - low))) for a, b, low, high, rows in inside if a < b]
        most = max(1, min(-(-sum(rows for _, _, rows in inside) // max(1, parts)), MOST_OFFSETS))
        pieces = []
        for a, b, rows in inside:
            n = min(-(-4 * rows // most), b - a)
            pieces += [(a + (b - a) * i // n, rows / n) for i in range(n)]
        cuts, held = [start], 0.0
        for at, rows in sorted(pieces):
            if held + rows > most and at > cuts[-1]:
                cuts.append(at)
                held = 0.0
            held += rows
        return [OffsetRange(a, b) for a, b in zip(cuts, [*cuts[1:], end])]

    def read_range(self, start: int, end: int) -> Iterator:
        import pyarrow.dataset as ds

        c = ds.field(self._column())
        columns = [f.strip().split(" ")[0] for f in self.options["schema"].split(",")]
        yield from self._dataset().to_batches(columns=columns, filter=(c >= start) & (c < end), batch_size=10_000)


FEEDS = {"parquet_table": ParquetTableFeed}


def _feed(options: dict) -> OffsetFeed:
    """The feed named by option ``feed``: a key of ``FEEDS`` or a class
    path ``package.module:ClassName`` importable on the executors."""
    name = options.get("feed", "parquet_table")
    if ":" in name:
        import importlib

        module, cls = name.split(":", 1)
        return getattr(importlib.import_module(module), cls)(options)
    return FEEDS[name](options)


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        feed = _feed(self.options)
        return feed.split(feed.earliest_offset(), feed.latest_offset(), int(self.options.get("partitions", 8)))

    def read(self, partition: OffsetRange):
        yield from _feed(self.options).read_range(partition.start, partition.end)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"next": _feed(self.options).earliest_offset()}

    def latestOffset(self) -> dict:
        return {"next": _feed(self.options).latest_offset()}

    def partitions(self, start: dict, end: dict):
        return _feed(self.options).split(int(start["next"]), int(end["next"]), int(self.options.get("partitions", 8)))

    def read(self, partition: OffsetRange):
        yield from _feed(self.options).read_range(partition.start, partition.end)

    def commit(self, end: dict) -> None:
        return None


class OffsetFeedSource(DataSource):
    """Data source ``offset_feed``: options ``feed`` (a key of ``FEEDS``),
    ``schema`` (DDL of the rows), ``partitions`` and the feed's own options."""

    @classmethod
    def name(cls) -> str:
        return "offset_feed"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema):
        return _BatchReader(dict(self.options))

    def streamReader(self, schema):
        return _StreamReader(dict(self.options))


def register_feed_source(spark) -> None:
    spark.dataSource.register(OffsetFeedSource)


ship_with_tasks(__name__)
