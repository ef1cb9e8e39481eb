"""Elapsed-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floored_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: 3 days 23 h -> 3, -2 h -> -1.

    ``datediff`` counts calendar-date boundaries and ``timestampdiff(DAY)``
    truncates toward zero, so both differ from floored elapsed time. The
    difference is taken to the microsecond; a null time gives null.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
