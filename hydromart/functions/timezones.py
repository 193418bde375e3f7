"""Local wall time to UTC.

Times are stored as local wall-clock values with a separate zone key.  UTC is local
time minus the zone's offset; an unknown or missing zone gives NULL, never a default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(local: Column | str, offset_minutes: Column | str) -> Column:
    local = F.col(local) if isinstance(local, str) else local
    offset = F.col(offset_minutes) if isinstance(offset_minutes, str) else offset_minutes
    return F.when(offset.isNotNull(), F.timestamp_add("MINUTE", -offset, local))


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end``; both timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", start, end)
