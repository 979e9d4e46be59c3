"""Sinks: console and text output, appends to tables, per-row user sinks,
key-value hashes, keyed upserts and message topics.

Every writer takes a DataFrame and works for batch frames directly and for
streams inside ``foreachBatch`` (or through ``writeStream`` where Spark has
a native sink).  Connections are opened once per partition on executors;
nothing is collected to the driver except bounded results (a top-N).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import null_text
from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)


def write_console(df: DataFrame, label: str | None = None):
    """Print every row, fields joined by commas, under an optional label (a
    console stream for streams).  A batch result is fetched one partition at
    a time."""
    if df.isStreaming:
        options = {"truncate": "false", "numRows": str(2**31 - 1)}
        return df.writeStream.format("console").options(**options).queryName(label or None).start()
    if label:
        print(label)
    for row in df.select(F.concat_ws(",", *[null_text(c) for c in df.columns])).toLocalIterator():
        print(row[0])
    return None


def write_text(df: DataFrame, path: str, checkpoint: str | None = None):
    """Write each row as one line of text, fields joined by commas."""
    line = F.concat_ws(",", *[null_text(c) for c in df.columns]).alias("value")
    out = df.select(line)
    if df.isStreaming:
        return out.writeStream.format("text").option("checkpointLocation", checkpoint).start(path)
    out.write.mode("append").text(path)
    return None


def insert_into(df: DataFrame, table: str, checkpoint: str | None = None):
    """Append a result to a named table."""
    if df.isStreaming:
        return df.writeStream.option("checkpointLocation", checkpoint).toTable(table)
    df.write.insertInto(table)
    return None


class RowSink:
    """A user sink with set-up, per-row and close hooks (the protocol of
    Spark's ``foreach`` writer): ``open`` is called once per partition and
    epoch and may return False to skip it.  A retried task delivers its rows
    again, so ``process`` should be idempotent, or ``open`` should skip a
    (partition, epoch) it has already committed."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        return None


def deliver(df: DataFrame, sink: RowSink, checkpoint: str | None = None) -> StreamingQuery | None:
    """Hand every row to ``sink``: ``writeStream.foreach`` for streams, one
    ``open``/``process``/``close`` cycle per partition for batch frames."""
    if df.isStreaming:
        return df.writeStream.foreach(sink).option("checkpointLocation", checkpoint).start()

    def run(rows):
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        if not sink.open(pid, 0):
            return
        error = None
        try:
            for row in rows:
                sink.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    df.foreachPartition(run)
    return None


def delivered(df: DataFrame, sink: RowSink) -> DataFrame:
    """The rows of a batch frame that ``sink`` has taken: each one is handed
    over as the result is computed, between ``open`` and ``close`` of its
    partition.  Computing the result again delivers again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, error = TaskContext.get(), None
        if not sink.open(context.partitionId(), 0):
            return
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    sink.process(Row(**row))
                yield batch
        except Exception as raised:
            error = raised
            raise
        finally:
            sink.close(error)

    return df.mapInArrow(run, df.schema)


def hash_commands(df: DataFrame, key: Column | str, fields: dict[str, Column | str]) -> DataFrame:
    """``(key, field, value)`` string rows that set the given fields of the
    hash named by ``key`` (one row per field; NULL values become ``null``)."""
    key_col = F.col(key) if isinstance(key, str) else key
    entries = [
        F.struct(F.lit(name).alias("field"), null_text(F.col(v) if isinstance(v, str) else v).alias("value"))
        for name, v in fields.items()
    ]
    return df.select(key_col.cast("string").alias("key"), F.explode(F.array(*entries)).alias("e")).select(
        "key", "e.field", "e.value"
    )


def write_hashes(commands: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Issue ``HSET key field value`` for each ``(key, field, value)`` row.

    ``client_factory`` is called once per partition on the executors and
    must return an object with ``hset(key, mapping)`` (and optionally
    ``close()``), such as a Redis client.  Fields are sent in batches,
    grouped by key.  Setting a field replaces its value, so replaying
    the same commands leaves the hashes unchanged.
    """

    def run(rows):
        client = client_factory()
        try:
            pending: dict[str, dict[str, str]] = {}
            n = 0
            for r in rows:
                pending.setdefault(r["key"], {})[r["field"]] = r["value"]
                n += 1
                if n >= batch_size:
                    for k, mapping in pending.items():
                        client.hset(k, mapping=mapping)
                    pending, n = {}, 0
            for k, mapping in pending.items():
                client.hset(k, mapping=mapping)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    # Each (key, field) carries its final value, so fields of one hash can be
    # written by many tasks; writes of one field stay in one task, in order.
    commands.repartition("key", "field").foreachPartition(run)


def keyed_table_upsert(
    apply: Callable[[list, Sequence[str], int], None],
    keys: Sequence[str],
    select_rows: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a keyed table equal to each
    micro-batch's result.

    ``select_rows`` turns the micro-batch (for example complete-mode counts)
    into the table's rows (for example the top two); those rows must be
    few, since they are handed to ``apply(rows, keys, batch_id)``, which
    upserts them and deletes keys that are no longer present, in one
    transaction that also records ``batch_id`` so a retried batch is a no-op.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = (select_rows(batch) if select_rows else batch).collect()
        apply(rows, keys, batch_id)

    return run


def _q(name: str, dialect: str = "standard") -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def _mysql_upsert(
    table: str, staging: str, columns: Sequence[str], keys: Sequence[str], newer_than: str | None
) -> str:
    """The upsert for MySQL, which has no MERGE; ``keys`` must be the table's
    primary or a unique key."""
    def q(name: str) -> str:
        return _q(name, "mysql")

    # Assignments run from left to right and see earlier ones, so the version
    # that guards them changes last.
    others = sorted((c for c in columns if c not in keys), key=lambda c: c == newer_than)
    new = {c: f"s.{q(c)}" for c in others}
    if newer_than:
        newer = f"s.{q(newer_than)} >= {table}.{q(newer_than)}"
        new = {c: f"IF({newer}, {v}, {table}.{q(c)})" for c, v in new.items()}
    update = ", ".join(f"{table}.{q(c)} = {v}" for c, v in new.items())
    cols = ", ".join(map(q, columns))
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    unchanged = f"{table}.{q(keys[0])} = {table}.{q(keys[0])}"
    return (
        f"INSERT INTO {table} ({cols}) SELECT {vals} FROM {staging} s ON DUPLICATE KEY UPDATE {update or unchanged}"
    )


def jdbc_upsert_statements(
    table: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    delete_missing: bool = True,
    newer_than: str | None = None,
    dialect: str = "standard",
) -> list[str]:
    """SQL that merges ``staging`` into ``table`` by key (standard SQL,
    quoted identifiers): a MERGE that updates and inserts and, with
    ``delete_missing``, a DELETE of keys missing from the staging table, so
    the table equals the staging rows.  With ``newer_than`` (a version
    column such as a topic offset) a row only replaces one whose version is
    not newer, so replaying old messages leaves the table unchanged.  With
    ``dialect="mysql"`` the first statement is an INSERT that updates rows
    whose key exists."""
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    others = [c for c in columns if c not in keys]
    update = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in others)
    cols = ", ".join(_q(c) for c in columns)
    vals = ", ".join(f"s.{_q(c)}" for c in columns)
    merge = f"MERGE INTO {table} t USING {staging} s ON {on} "
    if update:
        guard = f" AND s.{_q(newer_than)} >= t.{_q(newer_than)}" if newer_than else ""
        merge += f"WHEN MATCHED{guard} THEN UPDATE SET {update} "
    merge += f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    if dialect == "mysql":
        merge = _mysql_upsert(table, staging, columns, keys, newer_than)
    if not delete_missing:
        return [merge]
    missing = " AND ".join(f"s.{_q(k, dialect)} = {table}.{_q(k, dialect)}" for k in keys)
    delete = f"DELETE FROM {table} WHERE NOT EXISTS (SELECT 1 FROM {staging} s WHERE {missing})"
    return [merge, delete]


def jdbc_progress_statements(
    progress_table: str, table: str, batch_id: int, dialect: str = "standard"
) -> tuple[str, str, str]:
    """SQL reading and recording the last batch applied to ``table``."""
    target, batch = _q("target", dialect), _q("batch_id", dialect)
    check = f"SELECT max({batch}) FROM {progress_table} WHERE {target} = '{table}'"
    delete = f"DELETE FROM {progress_table} WHERE {target} = '{table}'"
    insert = f"INSERT INTO {progress_table} ({target}, {batch}) VALUES ('{table}', {int(batch_id)})"
    return check, delete, insert


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict | None = None,
    batch_id: int | None = None,
    progress_table: str | None = None,
    delete_missing: bool = True,
    newer_than: str | None = None,
) -> bool:
    """Merge ``df`` into database table ``table`` by key: write ``df`` to a
    staging table with Spark's JDBC writer (in parallel from the executors),
    then merge, optionally delete missing keys (see
    :func:`jdbc_upsert_statements`) and (with ``batch_id`` and
    ``progress_table``) record the batch in one transaction over a JDBC
    connection.  A batch at or below the recorded
    one is skipped, so a retried micro-batch changes nothing.  Returns
    whether the table was changed."""
    properties = dict(properties or {})
    staging = f"{table}_staging"
    dialect = "mysql" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else "standard"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = df.sparkSession._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if batch_id is not None and progress_table:
            check, delete, insert = jdbc_progress_statements(progress_table, table, batch_id, dialect)
            rs = stmt.executeQuery(check)
            last = rs.getObject(1) if rs.next() else None
            if last is not None and int(last) >= batch_id:
                conn.rollback()
                return False
        for sql in jdbc_upsert_statements(
            table, staging, df.columns, keys, delete_missing, newer_than, dialect
        ):
            stmt.executeUpdate(sql)
        if batch_id is not None and progress_table:
            stmt.executeUpdate(delete)
            stmt.executeUpdate(insert)
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert one database row per DataFrame row."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def topic_messages(df: DataFrame, fields: Sequence[str], sep: str = "-") -> DataFrame:
    """Message values made of the given fields joined by ``sep`` (NULL as
    ``null``), in a ``value`` column as a topic writer expects."""
    return df.select(F.concat_ws(sep, *[null_text(c) for c in fields]).alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``value`` (and ``key`` if present) rows to a Kafka topic
    (needs Spark's Kafka connector on the classpath)."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if df.isStreaming:
        return df.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    df.write.format("kafka").options(**opts).save()
    return None


def to_append(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each result row once: append mode to a file sink.  Windowed
    aggregates with a watermark emit each window when the watermark passes
    its end."""
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def quarantine_batch_writer(
    good_cols: Sequence[str],
    bad_cols: Sequence[str],
    good_path: str,
    bad_path: str,
    valid_col: str = "valid",
) -> Callable[[DataFrame, int | None], None]:
    """The function that writes one batch of parsed rows: valid rows to
    ``good_path``, invalid ones to ``bad_path``.  With a batch id (a stream's
    micro-batch) each table gets a ``batch_id=<id>`` folder that a retried
    batch overwrites, so a retry never appends twice; without one (a batch
    job) both tables are appended to."""

    def write(batch: DataFrame, batch_id: int | None) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col(valid_col)).select(*good_cols)
            bad = batch.where(~F.col(valid_col)).select(*bad_cols)
            if batch_id is None:
                good.write.mode("append").parquet(good_path)
                bad.write.mode("append").parquet(bad_path)
            else:
                good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
                bad.write.mode("overwrite").parquet(f"{bad_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def write_with_quarantine(
    parsed: DataFrame,
    good_cols: Sequence[str],
    bad_cols: Sequence[str],
    good_path: str,
    bad_path: str,
    checkpoint: str | None = None,
    valid_col: str = "valid",
):
    """Write the valid rows of a parsed frame to one table and the invalid
    ones (with their raw text) to a quarantine table: in one pass for a batch
    frame (persisted while both tables are written), in one ``foreachBatch``
    per micro-batch for a stream (see :func:`quarantine_batch_writer`)."""
    write = quarantine_batch_writer(good_cols, bad_cols, good_path, bad_path, valid_col)
    if parsed.isStreaming:
        return parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
    write(parsed, None)
    return None
