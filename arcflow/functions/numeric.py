"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_decimals(c: Column | str, places: int = 5) -> Column:
    """``floor(x * 10**places)`` as a long: the value truncated to ``places``
    decimals, kept as an integer count of units so that sums are exact."""
    x = F.col(c) if isinstance(c, str) else c
    return F.floor(x * F.lit(float(10 ** places))).cast("long")
