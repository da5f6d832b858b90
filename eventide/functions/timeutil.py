"""Time helpers for epoch-aligned windows over epoch-second columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60,
          "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}


def seconds(duration: str | int) -> int:
    """Length in seconds of ``duration`` ("5 minutes", "1 hour", 300)."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    return int(amount) * _UNITS[unit.lower()]


def epoch_time(ts_seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP (UTC)."""
    return F.timestamp_seconds(ts_seconds)


def floor_to(ts_seconds: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``ts_seconds`` (epoch-aligned)."""
    return ts_seconds - F.pmod(ts_seconds, F.lit(step))
