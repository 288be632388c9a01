"""Coercing mixed values to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_numeric(col: Column) -> Column:
    """The value as a double; text that is not a number, and NaN, become null."""
    as_double = col.try_cast("double")
    return F.when(~F.isnan(as_double), as_double)
