"""Per-row time columns of the exports: parsed purchase text and calendar buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.time import day_start, month_start, parse_purchase_lenient, parse_purchase_strict
from vitrine.operators.dates import PURCHASE
from vitrine.operators.rfm import LENIENT_PURCHASE_SQL, STRICT_PURCHASE_SQL

_ROW_KEYS = ("order_id", "order_item_id", "customer_unique_id")


def try_parse_timestamp(merged: DataFrame) -> DataFrame:
    """Customer-item rows with their purchase text parsed leniently (anything malformed is null)."""
    return merged.select(*_ROW_KEYS, F.col(PURCHASE).alias("purchase_text"),
                         parse_purchase_lenient(F.col(PURCHASE)).alias("purchase_ts"))


def parse_timestamp(merged: DataFrame) -> DataFrame:
    """Customer-item rows with their purchase text parsed strictly: malformed text fails the job."""
    return merged.select(*_ROW_KEYS, F.col(PURCHASE).alias("purchase_text"),
                         parse_purchase_strict(F.col(PURCHASE)).alias("purchase_ts"))


def purchase_buckets(orders_merged: DataFrame) -> DataFrame:
    """Order-payment rows with the midnight and the first instant of the month of their purchase."""
    ts = F.col(PURCHASE)
    return orders_merged.select("order_id", "payment_sequential", PURCHASE, day_start(ts).alias("day_start"),
                                month_start(ts).alias("month_start"))


# Reference SQL (DuckDB dialect), used to test the operators.
def _parse_sql(strict: bool) -> str:
    parse = STRICT_PURCHASE_SQL if strict else LENIENT_PURCHASE_SQL
    return (f"SELECT order_id, order_item_id, customer_unique_id, order_purchase_timestamp AS purchase_text, "
            f"{parse} AS purchase_ts FROM merged_data")


TRY_PARSE_TIMESTAMP_SQL = _parse_sql(strict=False)
PARSE_TIMESTAMP_SQL = _parse_sql(strict=True)
PURCHASE_BUCKETS_SQL = """
SELECT order_id, payment_sequential, order_purchase_timestamp,
       CAST(CAST(order_purchase_timestamp AS DATE) AS TIMESTAMP) AS day_start,
       CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month_start
FROM orders_merged
"""
