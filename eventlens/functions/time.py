"""Epoch and timestamp conversions that do not depend on the session zone.

Every window, hour and day in this library is aligned to the Unix epoch in
UTC, so bucketing is done on epoch numbers rather than with zone-aware
functions such as ``date_trunc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"s": 1, "seconds": 1, "ms": 1000, "millis": 1000, "milliseconds": 1000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(x: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` not above ``x`` (exact integer maths);
    NULL if it is below the smallest integer."""
    x = _col(x)
    return F.try_subtract(x, F.pmod(x, F.lit(step)))


def epoch_to_timestamp(x: Column | str, unit: str) -> Column:
    """Epoch number to a timestamp; ``unit`` is ``"s"`` or ``"ms"``.  Times
    that a timestamp can't hold give NULL."""
    scale = _UNITS[unit]
    x = _col(x)
    most = (2**63 - 1) // (1_000_000 // scale)
    return F.when(x.between(-most, most), F.timestamp_seconds(x) if scale == 1 else F.timestamp_millis(x))


def epoch_ms_to_second_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds, towards
    1970 for earlier times."""
    ms = _col(ms)
    return epoch_to_timestamp(((ms - ms % 1000) / 1000).cast("long"), "s")


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def day_start(epoch_seconds: Column | str) -> Column:
    """The UTC calendar day holding an epoch-seconds value, as a timestamp."""
    return epoch_to_timestamp(floor_to(epoch_seconds, 86_400), "s")


def hour_start(epoch_seconds: Column | str) -> Column:
    """The UTC hour holding an epoch-seconds value, as a timestamp."""
    return epoch_to_timestamp(floor_to(epoch_seconds, 3_600), "s")


def local_text_timestamp(text: Column | str, offset: str = "+08:00") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss`` wall-clock text at a
    fixed UTC offset to a timestamp; anything else gives NULL."""
    text = _col(text)
    zoned = F.concat(text, F.lit(offset))
    return F.coalesce(
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        F.try_to_timestamp(zoned, F.lit("yyyy/MM/dd HH:mm:ssXXX")),
    )


def lenient_timestamp(text: Column | str, offset: str = "+08:00") -> Column:
    """Epoch milliseconds as digits, or local wall-clock text, to a timestamp."""
    text = _col(text)
    return F.when(
        text.rlike(r"^-?[0-9]+\z"), epoch_to_timestamp(text.try_cast("bigint"), "ms")
    ).otherwise(local_text_timestamp(text, offset))
