"""Order-independent sums and means.

Floating-point sums depend on the order rows are added in, so a shuffle can
change the last bits of a total.  Amounts are summed as decimals (micro-unit
resolution, far below a centavo) and converted to double once, which makes
every total and mean identical however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.numeric import coerce_numeric

MONEY_TYPE = "decimal(22,6)"


def exact_sum(col: Column, zero_when_empty: bool = True) -> Column:
    """Sum of the known values, neither null nor NaN; 0.0 (or null) when there are none."""
    total = F.sum(coerce_numeric(col).cast(MONEY_TYPE)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero_when_empty else total


def exact_mean(col: Column) -> Column:
    """Mean of the known values, neither null nor NaN; null when there are none."""
    col = coerce_numeric(col)
    count = F.count(col)
    return F.when(count > 0, F.sum(col.cast(MONEY_TYPE)).cast("double") / count)
