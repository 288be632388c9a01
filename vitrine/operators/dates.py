"""Purchase-date ranges: the dashboard's default bounds and its range filter.

A range is two bounds, both included.  A date stands for midnight at its
*start*, so later purchases on an end date fall outside.  Callers wanting the
whole end day pass the following date or a full timestamp.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.time import ntz

PURCHASE = "order_purchase_timestamp"
MONTH_PARTITION = "purchase_month"


@dataclass(frozen=True)
class DateRange:
    start: _dt.date
    end: _dt.date

    @staticmethod
    def of(start, end) -> "DateRange":
        """The range between two dates, datetimes or ISO texts of either."""
        return DateRange(_as_bound(start), _as_bound(end))

    def contains(self, ts: Column) -> Column:
        """Predicate on a ``timestamp_ntz`` column; null timestamps are outside."""
        return ts.between(ntz(self.start), ntz(self.end))

    def month_partitions(self, keep_unparsed: bool = False) -> Column:
        """Predicate on a ``purchase_month`` partition column selecting the range's months.

        ``keep_unparsed`` also keeps the partition of rows whose purchase
        text could not be parsed, for jobs that must see (and reject) them.
        """
        first = _dt.date(self.start.year, self.start.month, 1)
        cond = F.col(MONTH_PARTITION).between(F.lit(first), F.lit(_dt.date(self.end.year, self.end.month, self.end.day)))
        return (cond | F.col(MONTH_PARTITION).isNull()) if keep_unparsed else cond

    def __str__(self) -> str:
        return f"{self.start.isoformat()}..{self.end.isoformat()}"


def _as_bound(value) -> _dt.date:
    """A date where the value is one or a midnight, else the full timestamp."""
    if not isinstance(value, _dt.date):
        value = _dt.datetime.fromisoformat(str(value))
    if not isinstance(value, _dt.datetime):
        return value
    if value.tzinfo is not None:
        raise ValueError(f"purchase times have no zone, so a range cannot have one: {value}")
    return value.date() if value.time() == _dt.time() else value


def date_bounds(orders_merged: DataFrame) -> DataFrame:
    """Earliest and latest non-null purchase time of the order-payment table."""
    return orders_merged.agg(F.min(PURCHASE).alias("min_date"), F.max(PURCHASE).alias("max_date"))


def resolve_range(orders_merged: DataFrame, start_date=None, end_date=None) -> DateRange | None:
    """The given range, with missing ends taken from :func:`date_bounds`.

    Returns ``None`` when a default is needed and the table has no purchase
    time.  Only the two bounds reach the driver.
    """
    if start_date is not None and end_date is not None:
        return DateRange.of(start_date, end_date)
    row = date_bounds(_bounding_months(orders_merged)).first()
    if row is None or row["min_date"] is None:
        return None
    return DateRange.of(start_date if start_date is not None else row["min_date"].date(),
                        end_date if end_date is not None else row["max_date"].date())


def _bounding_months(orders_merged: DataFrame) -> DataFrame:
    """For a month-partitioned table, only its first and last month partitions.

    The earliest and latest purchases lie in those two months, so the bounds
    need not scan the rest; partition values are read from the file paths.
    """
    if MONTH_PARTITION not in orders_merged.columns:
        return orders_merged
    marker = f"{MONTH_PARTITION}="
    months = sorted({part[len(marker):len(marker) + 10] for path in orders_merged.inputFiles()
                     for part in path.split("/") if part.startswith(marker) and part[len(marker):][:1].isdigit()})
    if not months:
        return orders_merged
    firsts = [F.lit(_dt.date.fromisoformat(m)) for m in (months[0], months[-1])]
    return orders_merged.where(F.col(MONTH_PARTITION).isin(*firsts))


def filter_date_range(df: DataFrame, date_range: DateRange | None, column: str = PURCHASE) -> DataFrame:
    """Rows purchased within ``date_range``; every column unchanged.

    The predicate is a literal range on a stored timestamp, so it reaches the
    Parquet scan as pushed filters.  ``None`` (no range could be resolved)
    keeps nothing.
    """
    if date_range is None:
        return df.where(F.lit(False))
    if MONTH_PARTITION in df.columns:
        df = df.where(date_range.month_partitions())
    return df.where(date_range.contains(F.col(column)))


def month_ranges(first: _dt.date, last: _dt.date) -> list[DateRange]:
    """One range per calendar month from the month of ``first`` to that of ``last``.

    Each range runs from the first to the last day of its month, so with the
    end-of-range rule purchases after midnight on the last day are outside.
    """
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(DateRange(_dt.date(year, month, 1), nxt - _dt.timedelta(days=1)))
        year, month = nxt.year, nxt.month
    return out
