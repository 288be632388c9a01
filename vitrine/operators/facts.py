"""One row per order with its true figures, and what they say about reviews.

The exports repeat an order's items, payments and reviews in each other's rows.
Each is first reduced to one row per item, payment or review, then to one row
per order, so joining the results multiplies nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_sum
from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import MICROS_PER_DAY, micros_between
from vitrine.operators.dates import PURCHASE
from vitrine.operators.features import REPORTED_DECIMALS

FACTS = ["order_id", "customer_unique_id", "order_status", "purchased_at", "delivered_at", "promised_at", "items", "payments", "reviews",
         "price_total", "freight_total", "payment_total", "review_score", "payment_gap"]


def _largest(column: str) -> Column:
    """The largest known value of a number column, for rows that repeat one thing and may differ."""
    return F.max(coerce_numeric(F.col(column))).alias(column)


def _payments(orders_merged: DataFrame) -> DataFrame:
    once = orders_merged.groupBy("order_id", "payment_sequential").agg(
        F.max("order_status").alias("order_status"), F.max(PURCHASE).alias("purchased_at"),
        F.max("order_delivered_customer_date").alias("delivered_at"), F.max("order_estimated_delivery_date").alias("promised_at"),
        _largest("payment_value"))
    paid = F.when(F.col("payment_sequential").isNotNull(), F.col("payment_value"))
    return once.groupBy("order_id").agg(
        *(F.max(c).alias(c) for c in ("order_status", "purchased_at", "delivered_at", "promised_at")),
        F.count("payment_sequential").alias("payments"), exact_sum(paid).alias("payment_total"))


def _items(sales_reviews: DataFrame) -> DataFrame:
    once = sales_reviews.groupBy("order_id", "order_item_id").agg(_largest("price"), _largest("freight_value"))
    return once.where("order_item_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), exact_sum(F.col("price")).alias("price_total"), exact_sum(F.col("freight_value")).alias("freight_total"))


def _reviews(sales_reviews: DataFrame) -> DataFrame:
    once = sales_reviews.where("review_id is not null").groupBy("order_id", "review_id").agg(_largest("review_score"))
    return once.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("review_score"))


def order_facts(orders_merged: DataFrame, sales_reviews: DataFrame, merged: DataFrame) -> DataFrame:
    """Per order: customer, status, times, and its items, payments and reviews, each counted once.

    Where rows of one order, item, payment or review differ, the largest known
    value counts.  ``payment_gap`` is what was paid beyond price and freight.
    Repeated input rows change nothing.
    """
    customers = merged.groupBy("order_id").agg(F.max("customer_unique_id").alias("customer_unique_id"))
    joined = _payments(orders_merged)
    for part in (_items(sales_reviews), _reviews(sales_reviews), customers):
        joined = joined.join(part, "order_id", "left")
    counts, totals = ("items", "payments", "reviews"), ("price_total", "freight_total", "payment_total")
    facts = joined.na.fill(0, list(counts)).na.fill(0.0, list(totals))
    gap = F.round(F.col("payment_total") - F.col("price_total") - F.col("freight_total"), 2)
    return facts.withColumn("payment_gap", gap).select(*FACTS)


# --- what moves the review score ---------------------------------------------------

DRIVERS = ("delivery_days", "delay_days", "items", "price_total", "freight_total")
DRIVER_COLUMNS = "feature string, mean double, std_pop double, coefficient double, orders bigint"

# Correlations below this share of the largest count as rounding noise of features that depend on each other.
DEPENDENT = 1e-9


def review_drivers(facts: DataFrame) -> DataFrame:
    """How many score points one standard deviation of each feature moves an order's review score.

    Least squares over all delivered and reviewed orders.  One pass gathers the
    features' means, deviations and covariances, and the few resulting numbers
    are solved on the driver.  Where features depend on each other, the
    coefficients with the smallest sum of squares are taken; a constant feature
    gets 0.0.  Without such orders there are no rows.
    """
    days = lambda since: micros_between(F.col(since), F.col("delivered_at")) / F.lit(float(MICROS_PER_DAY))
    rows = facts.where("review_score is not null and delivered_at is not null").select(
        days("purchased_at").alias("delivery_days"), days("promised_at").alias("delay_days"), F.col("items").cast("double").alias("items"),
        "price_total", "freight_total", "review_score").na.drop()
    names = (*DRIVERS, "review_score")
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k:]]
    found = rows.agg(F.count(F.lit(1)).alias("orders"), *(F.avg(a).alias(f"mean_{a}") for a in names),
                     *((F.max(a) > F.min(a)).alias(f"varies_{a}") for a in names),
                     *(F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs)).first()
    if not found["orders"]:
        return rows.sparkSession.createDataFrame([], DRIVER_COLUMNS)
    covariance = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        covariance[i, j] = covariance[j, i] = found[f"{a}*{b}"]
    varies = np.array([found[f"varies_{a}"] for a in DRIVERS])
    std = np.where(varies, np.sqrt(np.diag(covariance)[:-1]), 0.0)
    scale = np.where(varies, std, 1.0)
    correlation = np.where(np.outer(varies, varies), covariance[:-1, :-1] / np.outer(scale, scale), 0.0)
    with_score = np.where(varies, covariance[:-1, -1] / scale, 0.0)
    coefficients = np.linalg.pinv(correlation, rcond=DEPENDENT, hermitian=True) @ with_score
    number = lambda value: round(float(value), REPORTED_DECIMALS)
    return rows.sparkSession.createDataFrame(
        [(a, number(found[f"mean_{a}"]), number(s), number(c) if v else 0.0, found["orders"])
         for a, s, c, v in zip(DRIVERS, std, coefficients, varies)], DRIVER_COLUMNS)


# Reference SQL (DuckDB dialect), used to test the operator.
ORDER_FACTS_SQL = """
WITH p AS (
  SELECT order_id, payment_sequential, max(order_status) AS order_status, max(order_purchase_timestamp) AS purchased_at,
         max(order_delivered_customer_date) AS delivered_at, max(order_estimated_delivery_date) AS promised_at,
         max(payment_value) FILTER (WHERE NOT isnan(payment_value)) AS v
  FROM orders_merged GROUP BY ALL),
o AS (
  SELECT order_id, max(order_status) AS order_status, max(purchased_at) AS purchased_at, max(delivered_at) AS delivered_at,
         max(promised_at) AS promised_at, count(payment_sequential) AS payments,
         coalesce(CAST(sum(CAST(v AS DECIMAL(22,6))) FILTER (WHERE payment_sequential IS NOT NULL) AS DOUBLE), 0.0) AS payment_total
  FROM p GROUP BY order_id),
i AS (
  SELECT order_id, count(*) AS items, coalesce(CAST(sum(CAST(price AS DECIMAL(22,6))) AS DOUBLE), 0.0) AS price_total,
         coalesce(CAST(sum(CAST(freight AS DECIMAL(22,6))) AS DOUBLE), 0.0) AS freight_total
  FROM (SELECT order_id, order_item_id, max(price) FILTER (WHERE NOT isnan(price)) AS price,
               max(freight_value) FILTER (WHERE NOT isnan(freight_value)) AS freight
        FROM sales_reviews WHERE order_item_id IS NOT NULL GROUP BY ALL) GROUP BY order_id),
r AS (
  SELECT order_id, count(*) AS reviews, avg(score) AS review_score
  FROM (SELECT order_id, review_id, max(review_score) FILTER (WHERE NOT isnan(review_score)) AS score
        FROM sales_reviews WHERE review_id IS NOT NULL GROUP BY ALL) GROUP BY order_id),
c AS (SELECT order_id, max(customer_unique_id) AS customer_unique_id FROM merged_data GROUP BY order_id)
SELECT order_id, customer_unique_id, order_status, purchased_at, delivered_at, promised_at, coalesce(items, 0) AS items, payments,
       coalesce(reviews, 0) AS reviews, coalesce(price_total, 0.0) AS price_total, coalesce(freight_total, 0.0) AS freight_total,
       payment_total, review_score,
       round(payment_total - coalesce(price_total, 0.0) - coalesce(freight_total, 0.0), 2) AS payment_gap
FROM o LEFT JOIN i USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN c USING (order_id)
"""
