"""Timestamp arithmetic and parsing, independent of the session time zone.

All timestamps are ``timestamp_ntz`` (wall-clock, no zone).  Differences are
taken as exact microsecond counts so a daylight-saving change in the session
zone can never shift an hour, and months are cut on calendar dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.missing import is_missing_text

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The one accepted layout of purchase-time text: 'YYYY-MM-DD HH:MM:SS'.
PURCHASE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return ((end - start).cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end`` (90 minutes -> 1.5)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def sum_hours_mean(micros: Column) -> Column:
    """Mean of per-row hour values given as microsecond counts.

    The microseconds are summed exactly, so the mean does not depend on the
    order of rows; null when no row has a value.
    """
    count = F.count(micros)
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return F.when(count > 0, total / count / F.lit(float(MICROS_PER_HOUR)))


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of ``ts``."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """Midnight at the start of the calendar day of ``ts``."""
    return ts.cast("date").cast("timestamp_ntz")


def purchase_text_is_valid(text: Column) -> Column:
    """True when ``text`` is exactly 'YYYY-MM-DD HH:MM:SS' naming a real instant."""
    return text.rlike(PURCHASE_TEXT_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_purchase_lenient(text: Column) -> Column:
    """Timestamp for valid text; null for null, empty or any other text."""
    return F.when(text.rlike(PURCHASE_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_purchase_strict(text: Column, what: str = "order_purchase_timestamp") -> Column:
    """Timestamp for valid text, null for null, empty text or a missing token; other text fails the job."""
    parsed = parse_purchase_lenient(text)
    return (
        F.when(text.isNull() | is_missing_text(text), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what} text: '"), text, F.lit("'"))).cast("timestamp_ntz"))
    )


def recency_days(latest: Column, as_of: Column) -> Column:
    """Whole days elapsed from ``latest`` to ``as_of``, rounded down (negative if later)."""
    return F.floor(micros_between(latest, as_of) / F.lit(float(MICROS_PER_DAY))).cast("long")
