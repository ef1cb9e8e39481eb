"""Postal zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def postal_zone(prefix: Column) -> Column:
    """First two digits of a five-digit postal prefix whose leading zeros may be lost.

    ``'1310'`` and ``'01310'`` both give ``'01'``; a null prefix gives a null zone.
    """
    return F.substring(F.lpad(prefix.cast("string"), 5, "0"), 1, 2)
