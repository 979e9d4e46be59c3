"""Per-key folds over streams in arrival order.

Batch jobs compute these folds in closed form (see
:mod:`eventlens.operators.ordering`).  On a stream the running state per key
is kept by Spark's state store with ``applyInPandasWithState``: each
micro-batch hands a key's new rows to Python, which sorts them by arrival
position (rows of one key may come in several pandas chunks), continues the
fold from the stored state and emits one row per input row.  State is
checkpointed with the query, so a restart continues every key's fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.workers import ship_with_tasks


def _sorted_rows(chunks: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = list(chunks)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable")


def count_windows_stream(df: DataFrame, order: str, value: str, size: int, key: str | None = None) -> DataFrame:
    """Count windows on a stream: per key (or for the whole stream), sum
    ``value`` over each full block of ``size`` rows in ``order`` order and
    emit ``window_no``, ``first``, ``last`` (order values) and ``total``
    when the block is complete.  Rows of an incomplete block wait in the
    state store across micro-batches.  Without a key the stream's rows all
    share one state, so throughput is bounded by one task."""
    group = key or "_all"
    src = df if key else df.withColumn("_all", F.lit(0))
    out_schema = f"`{group}` {src.schema[group].dataType.simpleString()}, window_no long, first long, last long, total long"

    def fold(keys, chunks, state):
        if state.exists:
            done, pending_json = state.get
            pending = json.loads(pending_json)
        else:
            done, pending = 0, []
        rows = _sorted_rows(chunks, [order])
        if not rows.empty:
            pending += [[int(o), None if pd.isna(v) else int(v)] for o, v in zip(rows[order], rows[value])]
        out = []
        while len(pending) >= size:
            block, pending = pending[:size], pending[size:]
            vals = [v for _, v in block if v is not None]
            out.append((keys[0], done, block[0][0], block[-1][0], sum(vals) if vals else None))
            done += 1
        state.update((done, json.dumps(pending)))
        if out:
            yield pd.DataFrame(out, columns=[group, "window_no", "first", "last", "total"])

    return src.groupBy(group).applyInPandasWithState(
        fold, out_schema, "done long, pending string", "append", GroupStateTimeout.NoTimeout
    )



def top_values_stream(
    df: DataFrame, keys: Sequence[str], value: str, end_col: str, n: int = 2, rank_col: str = "rank"
) -> DataFrame:
    """Streaming table aggregate: the ``n`` largest non-NULL ``value`` per
    group of ``keys`` (equal values take consecutive ranks), emitted once as
    ``(keys..., rank, value)`` rows when the watermark passes the group's
    ``end_col`` (a timestamp, such as a window end).  State holds at most
    ``n`` values per open group.  ``df`` needs a watermark and must keep
    its watermarked event-time column."""
    keys = list(keys)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out_schema = ", ".join([f"`{k}` {fields[k]}" for k in keys] + [f"`{rank_col}` int", f"`{value}` {fields[value]}"])

    def fold(key, chunks, state):
        if state.hasTimedOut:
            top = json.loads(state.get[0]) if state.exists else []
            state.remove()
            if top:
                yield pd.DataFrame(
                    [(*key, rank, v) for rank, v in enumerate(top, start=1)], columns=[*keys, rank_col, value]
                )
            return
        top = json.loads(state.get[0]) if state.exists else []
        end_ms = None
        for pdf in chunks:
            vals = pdf[value].dropna()
            top = sorted([*top, *[int(v) for v in vals]], reverse=True)[:n]
            if len(pdf):
                end_ms = int(pd.Timestamp(pdf[end_col].iloc[0]).timestamp() * 1000)
        state.update((json.dumps(top),))
        if end_ms is not None:
            state.setTimeoutTimestamp(end_ms)

    return df.groupBy(*keys).applyInPandasWithState(
        fold, out_schema, "top string", "append", GroupStateTimeout.EventTimeTimeout
    )


ship_with_tasks(__name__)
