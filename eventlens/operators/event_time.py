"""Event time, arrival time and watermarks on DataFrames.

The time unit of an epoch column is always stated, never guessed: seconds
and milliseconds of the same instant differ by a factor that a wrong guess
turns into a date thousands of years away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_to_timestamp


def with_event_time(df: DataFrame, column: str, unit: str, out_col: str = "event_time") -> DataFrame:
    """Add ``out_col`` from an epoch column (``unit`` ``"s"`` or ``"ms"``) or,
    with ``unit="timestamp"``, from a timestamp or timestamp text column."""
    expr = F.col(column).cast("timestamp") if unit == "timestamp" else epoch_to_timestamp(column, unit)
    return df.withColumn(out_col, expr)


def with_arrival_time(df: DataFrame, out_col: str = "arrival_time", clock: Column | None = None) -> DataFrame:
    """Use the wall clock as the time column (one value per micro-batch on a
    stream); ``clock`` replaces ``current_timestamp()``, for example with a
    recorded arrival column."""
    return df.withColumn(out_col, clock if clock is not None else F.current_timestamp())


def bounded_watermark(df: DataFrame, time_col: str, delay_s: float) -> DataFrame:
    """Watermark at the largest event time seen minus ``delay_s``."""
    return df.withWatermark(time_col, f"{int(round(delay_s * 1000))} milliseconds")


def ascending_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """Watermark for input that arrives in time order (no delay)."""
    return bounded_watermark(df, time_col, 0)
