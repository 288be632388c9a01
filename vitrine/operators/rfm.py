"""Recency, frequency and monetary value (RFM) per customer and month.

Recency is the whole number of days from a customer's latest purchase in the
month to ``as_of`` (rounded down, negative for purchases after it);
frequency counts rows and monetary sums prices.  ``as_of`` defaults to the
query's start time, fixed once per query by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.missing import sql_token_list
from vitrine.functions.money import MONEY_TYPE, exact_sum
from vitrine.functions.time import month_start, ntz, parse_purchase_lenient, recency_days
from vitrine.operators.dates import PURCHASE
from vitrine.schemas import RFM_REQUIRED
from vitrine.sources.tables import require_columns

_TS = "_purchase_ts"


def as_of_column(as_of=None) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal, or the query's local start time."""
    return F.localtimestamp() if as_of is None else ntz(as_of)


def with_purchase_time(merged: DataFrame, parser=parse_purchase_lenient) -> DataFrame:
    """Add the parsed purchase time of the customer-item rows as ``_purchase_ts``."""
    return merged.withColumn(_TS, parser(F.col(PURCHASE)))


def rfm_from_parsed(rows: DataFrame, as_of=None) -> DataFrame:
    """RFM per (month, customer) from rows that already carry ``_purchase_ts``."""
    return (
        rows.where(F.col(_TS).isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy(month_start(F.col(_TS)).alias("month"), "customer_unique_id")
        .agg(F.max(_TS).alias("_latest"), F.count("order_id").alias("frequency"),
             exact_sum(F.col("price")).alias("monetary"))
        .select("month", "customer_unique_id", recency_days(F.col("_latest"), as_of_column(as_of)).alias("recency"),
                "frequency", "monetary")
    )


def rfm_customer_month(merged: DataFrame, as_of=None) -> DataFrame:
    """Per (month, customer): recency in days, purchase rows and spend; lenient time parsing."""
    require_columns(merged, "merged_data", RFM_REQUIRED)
    return rfm_from_parsed(with_purchase_time(merged), as_of)


def _exact_avg_long(name: str) -> Column:
    return (F.sum(name).cast("double") / F.count(name)).alias(name)


def rfm_monthly_from(customer_months: DataFrame) -> DataFrame:
    """Per month, unweighted means of the customer-month RFM values."""
    money = F.col("monetary").cast(MONEY_TYPE)
    return customer_months.groupBy("month").agg(
        _exact_avg_long("recency"), _exact_avg_long("frequency"),
        (F.sum(money).cast("double") / F.count(money)).alias("monetary"))


def rfm_monthly(merged: DataFrame, as_of=None) -> DataFrame:
    """Per purchase month, average recency, frequency and monetary value over the month's customers."""
    return rfm_monthly_from(rfm_customer_month(merged, as_of))


def approx_distinct_customers_by_month(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month, estimated distinct customers (HyperLogLog++) and exact row count."""
    rows = with_purchase_time(merged).where(F.col(_TS).isNotNull() & F.col("customer_unique_id").isNotNull())
    return rows.groupBy(month_start(F.col(_TS)).alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("customers"), F.count(F.lit(1)).alias("rows"))


PURCHASE_TEXT_SQL_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Reference SQL (DuckDB dialect) fragments for the purchase-text parsers.
LENIENT_PURCHASE_SQL = (f"CASE WHEN regexp_full_match(order_purchase_timestamp, '{PURCHASE_TEXT_SQL_PATTERN}') "
                        "THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END")
STRICT_PURCHASE_SQL = (f"CASE WHEN order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ({sql_token_list()}) THEN NULL "
                       f"WHEN regexp_full_match(order_purchase_timestamp, '{PURCHASE_TEXT_SQL_PATTERN}') "
                       "THEN CAST(order_purchase_timestamp AS TIMESTAMP) "
                       "ELSE CAST(error('invalid order_purchase_timestamp text') AS TIMESTAMP) END")
DEFAULT_RANGE_SQL = ("ts BETWEEN (SELECT CAST(CAST(min(order_purchase_timestamp) AS DATE) AS TIMESTAMP) FROM orders_merged) "
                     "AND (SELECT CAST(CAST(max(order_purchase_timestamp) AS DATE) AS TIMESTAMP) FROM orders_merged)")


def parsed_rows_sql(where: str = "TRUE", strict: bool = False) -> str:
    """Reference SQL: customer-item rows with their parsed purchase time ``ts``, filtered by ``where``."""
    parse = STRICT_PURCHASE_SQL if strict else LENIENT_PURCHASE_SQL
    return f"SELECT * FROM (SELECT *, {parse} AS ts FROM merged_data) WHERE {where}"


def rfm_sql(as_of_sql: str, where: str = "TRUE", strict: bool = False) -> str:
    """Reference SQL (DuckDB dialect) for the customer-month RFM table."""
    return f"""
WITH rows AS ({parsed_rows_sql(where, strict)})
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS month, customer_unique_id,
       CAST(floor((epoch_us({as_of_sql}) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
       count(order_id) AS frequency,
       coalesce(CAST(sum(CAST(price AS DECIMAL(22,6))) AS DOUBLE), 0.0) AS monetary
FROM rows WHERE ts IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY 1, 2
"""


def rfm_monthly_sql(customer_month_sql: str) -> str:
    """Reference SQL (DuckDB dialect): monthly means over a customer-month SQL."""
    return f"""
WITH cm AS ({customer_month_sql})
SELECT month, CAST(sum(recency) AS DOUBLE) / count(recency) AS recency,
       CAST(sum(frequency) AS DOUBLE) / count(frequency) AS frequency,
       CAST(sum(CAST(monetary AS DECIMAL(22,6))) AS DOUBLE) / count(monetary) AS monetary
FROM cm GROUP BY month
"""


APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
WITH rows AS ({parsed_rows_sql()})
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS month, count(DISTINCT customer_unique_id) AS customers,
       count(*) AS rows
FROM rows WHERE ts IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY 1
"""


def customer_recency(merged: DataFrame, as_of=None) -> DataFrame:
    """Per customer over the whole history: latest valid purchase and whole days from it to ``as_of``."""
    rows = with_purchase_time(merged).where(F.col(_TS).isNotNull() & F.col("customer_unique_id").isNotNull())
    return rows.groupBy("customer_unique_id").agg(F.max(_TS).alias("latest_purchase")).select(
        "customer_unique_id", "latest_purchase",
        recency_days(F.col("latest_purchase"), as_of_column(as_of)).alias("recency"))


def customer_recency_sql(as_of_sql: str) -> str:
    """Reference SQL (DuckDB dialect) for :func:`customer_recency`."""
    return f"""
WITH rows AS ({parsed_rows_sql()})
SELECT customer_unique_id, max(ts) AS latest_purchase,
       CAST(floor((epoch_us({as_of_sql}) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency
FROM rows WHERE ts IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""
