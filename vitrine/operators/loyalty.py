"""Scores per customer, and how many customers of each first month come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_TYPE, exact_sum
from vitrine.functions.time import micros_between, ntz
from vitrine.operators.features import CUSTOMER
from vitrine.operators.rfm import DEFAULT_RANGE_SQL, parsed_rows_sql, rfm_sql
from vitrine.operators.selection import values_at
from vitrine.session import materialize

SCORED = {"r_score": "last_purchase", "f_score": "frequency", "m_score": "monetary"}
BEST = 5


def rfm_scores(rows: DataFrame) -> DataFrame:
    """Per customer of rows that carry ``_purchase_ts``: latest purchase, purchase rows and spend, each scored from 1 to 5.

    A score is 1 plus the fifths of all customers who do strictly worse, so
    equal customers score equally.  A customer has k fifths below them exactly
    when their value exceeds the value that ends the k-th fifth.  Only those
    four values per measure are searched for, and no customers are sorted.
    """
    customers = materialize(rows.where(F.col(CUSTOMER).isNotNull() & F.col("_purchase_ts").isNotNull()).groupBy(CUSTOMER).agg(
        F.max("_purchase_ts").alias("last_purchase"), F.count("order_id").alias("frequency"),
        F.round(exact_sum(F.col("price")), 2).alias("monetary")))
    values = customers.select(*(_as_number(customers, c).alias(c) for c in SCORED.values()))
    n = customers.count()
    ends = [-(-k * n // BEST) - 1 for k in range(1, BEST)] if n else []
    bounds = values_at(values, {c: ends for c in SCORED.values()}, n)
    score = lambda c: sum(((_as_number(customers, c) > F.lit(bound)).cast("int") for bound in bounds[c]), F.lit(1))
    return customers.select("*", *(score(c).cast("int").alias(name) for name, c in SCORED.items()))


def _as_number(df: DataFrame, column: str) -> Column:
    """A double that keeps the column's order; times count in microseconds, which a double holds exactly."""
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return micros_between(ntz("1970-01-01"), F.col(column)).cast("double")
    return F.col(column).cast("double")


def cohort_retention(customer_months: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, their share of the cohort and their spend.

    Takes the customer-month table; months in which nobody of a cohort bought are absent.
    """
    own = Window.partitionBy(CUSTOMER)
    since = F.round(F.months_between("month", "cohort")).cast("int")
    months = customer_months.withColumn("cohort", F.min("month").over(own)).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.col("monetary").cast(MONEY_TYPE)).cast("double").alias("monetary"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return months.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "monetary")


# Reference SQL (DuckDB dialect), used to test the operators.
RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_unique_id, max(ts) AS last_purchase, count(order_id) AS frequency,
         round(coalesce(CAST(sum(CAST(price AS DECIMAL(22,6))) FILTER (WHERE NOT isnan(price)) AS DOUBLE), 0.0), 2) AS monetary
  FROM ({parsed_rows_sql(DEFAULT_RANGE_SQL, strict=True)}) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH m AS ({rfm_sql("TIMESTAMP '2000-01-01 00:00:00'")}),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort FROM m),
g AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers,
         CAST(sum(CAST(monetary AS DECIMAL(22,6))) AS DOUBLE) AS monetary
  FROM c GROUP BY ALL)
SELECT cohort, months_since, max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_size, customers,
       customers / max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention, monetary
FROM g
"""
