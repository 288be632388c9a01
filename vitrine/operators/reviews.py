"""Seller and product-category review aggregates.

Both questions restrict item-review rows to orders bought in a range with a
semi join (never multiplying rows), then aggregate with partial (map-side)
aggregation, so a hot seller or category costs no more than its share of
rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.missing import is_missing_text, sql_token_list
from vitrine.functions.time import micros_between, month_start, sum_hours_mean
from vitrine.operators.dates import DateRange
from vitrine.operators.orders import kept_orders, restrict_to_orders, with_order_month


def seller_metrics(rows: DataFrame, *keys: str) -> DataFrame:
    """Per seller (and extra keys): item rows sold and mean review score."""
    return (
        rows.where(F.col("seller_id").isNotNull())
        .groupBy(*keys, "seller_id")
        .agg(F.count("order_item_id").alias("total_sales"), F.avg("review_score").alias("review_score"))
    )


def seller_performance(sales_reviews: DataFrame, orders_merged: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per seller, item rows and mean review score for orders bought in the range."""
    return seller_metrics(restrict_to_orders(sales_reviews, kept_orders(orders_merged, date_range)))


def seller_performance_monthly(sales_reviews: DataFrame, orders_merged: DataFrame) -> DataFrame:
    """Seller item rows and mean review score per purchase month of the order."""
    return seller_metrics(with_order_month(sales_reviews, orders_merged), "month").select(
        "month", "seller_id", "total_sales", "review_score")


def known_category(rows: DataFrame) -> DataFrame:
    """Rows with a real category name (not null, empty or a missing token)."""
    name = F.col("product_category_name")
    return rows.where(name.isNotNull() & ~is_missing_text(name))


def category_metrics(rows: DataFrame, *keys: str) -> DataFrame:
    """Per category (and extra keys): mean review score and scored rows."""
    return (
        known_category(rows)
        .groupBy(*keys, "product_category_name")
        .agg(F.avg("review_score").alias("avg_review_score"), F.count("review_score").alias("total_reviews"))
    )


def category_reviews(product_reviews: DataFrame, orders_merged: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per category, mean review score and scored rows for orders bought in the range (every category)."""
    return category_metrics(restrict_to_orders(product_reviews, kept_orders(orders_merged, date_range)))


def category_reviews_monthly(product_reviews: DataFrame, orders_merged: DataFrame) -> DataFrame:
    """Mean review score and scored rows per category and purchase month of the order."""
    return category_metrics(with_order_month(product_reviews, orders_merged), "month").select(
        "month", "product_category_name", "avg_review_score", "total_reviews")


# Reference SQL (DuckDB dialect) for the default range, used to test the operators.
_DEFAULT_KEPT_ORDERS = """
WITH bounds AS (
  SELECT CAST(CAST(min(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS hi
  FROM orders_merged),
kept AS (
  SELECT o.order_id FROM orders_merged o, bounds b
  WHERE o.order_purchase_timestamp BETWEEN b.lo AND b.hi)
"""

SELLER_PERFORMANCE_SQL = _DEFAULT_KEPT_ORDERS + """
SELECT seller_id, count(order_item_id) AS total_sales,
       sum(review_score) / count(review_score) AS review_score
FROM sales_reviews s
WHERE seller_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM kept k WHERE k.order_id IS NOT DISTINCT FROM s.order_id)
GROUP BY seller_id
"""

RESTRICT_TO_ORDERS_SQL = _DEFAULT_KEPT_ORDERS + """
SELECT s.* FROM sales_reviews s
WHERE EXISTS (SELECT 1 FROM kept k WHERE k.order_id IS NOT DISTINCT FROM s.order_id)
"""

CATEGORY_REVIEWS_SQL = _DEFAULT_KEPT_ORDERS + """
SELECT product_category_name,
       sum(review_score) / count(review_score) AS avg_review_score,
       count(review_score) AS total_reviews
FROM product_reviews p
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN ({tokens})
  AND EXISTS (SELECT 1 FROM kept k WHERE k.order_id IS NOT DISTINCT FROM p.order_id)
GROUP BY product_category_name
""".replace("{tokens}", sql_token_list())

_ORDER_MONTHS = """
WITH months AS (
  SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS TIMESTAMP) AS month
  FROM orders_merged WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id)
"""

SELLER_PERFORMANCE_MONTHLY_SQL = _ORDER_MONTHS + """
SELECT m.month, s.seller_id, count(s.order_item_id) AS total_sales,
       sum(s.review_score) / count(s.review_score) AS review_score
FROM sales_reviews s JOIN months m ON s.order_id = m.order_id
WHERE s.seller_id IS NOT NULL
GROUP BY m.month, s.seller_id
"""

CATEGORY_REVIEWS_MONTHLY_SQL = _ORDER_MONTHS + """
SELECT m.month, p.product_category_name,
       sum(p.review_score) / count(p.review_score) AS avg_review_score,
       count(p.review_score) AS total_reviews
FROM product_reviews p JOIN months m ON p.order_id = m.order_id
WHERE p.product_category_name IS NOT NULL AND p.product_category_name NOT IN ({tokens})
GROUP BY m.month, p.product_category_name
""".replace("{tokens}", sql_token_list())


def review_answer_hours_monthly(sales_reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, answered reviews and mean hours from review creation to answer.

    Item rows repeat a review once per item, so reviews are first reduced to
    one row per ``review_id`` (shuffled by review id, which is not skewed).
    """
    per_review = (sales_reviews.where(F.col("review_id").isNotNull())
                  .groupBy("review_id")
                  .agg(F.min("review_creation_date").alias("created"), F.min("review_answer_timestamp").alias("answered"))
                  .where(F.col("created").isNotNull()))
    micros = micros_between(F.col("created"), F.col("answered"))
    return per_review.groupBy(month_start(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("answered").alias("answered_reviews"),
        sum_hours_mean(micros).alias("mean_answer_hours"))


REVIEW_ANSWER_HOURS_MONTHLY_SQL = """
WITH per_review AS (
  SELECT review_id, min(review_creation_date) AS created, min(review_answer_timestamp) AS answered
  FROM sales_reviews WHERE review_id IS NOT NULL GROUP BY review_id)
SELECT CAST(date_trunc('month', created) AS TIMESTAMP) AS month, count(*) AS reviews,
       count(answered) AS answered_reviews,
       CAST(sum(epoch_us(answered) - epoch_us(created)) AS DOUBLE) / count(answered) / 3600000000.0
         AS mean_answer_hours
FROM per_review WHERE created IS NOT NULL GROUP BY 1
"""
