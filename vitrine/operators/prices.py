"""Item prices and freight per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.missing import null_if_missing, sql_token_list
from vitrine.functions.money import MONEY_TYPE
from vitrine.functions.numeric import coerce_numeric
from vitrine.operators.dates import DateRange
from vitrine.operators.orders import kept_orders, restrict_to_orders

CATEGORY = "product_category_name"
QUARTILES = {"price_q1": 0.25, "price_median": 0.5, "price_q3": 0.75}


def priced_items(sales_reviews: DataFrame) -> DataFrame:
    """One row per order item with a price and a freight value, however many reviews it has.

    Where an item's rows differ, the largest known value of each column counts.
    """
    known = lambda column: F.max(coerce_numeric(F.col(column))).alias(column)
    return (sales_reviews.groupBy("order_id", "order_item_id")
            .agg(F.max("product_id").alias("product_id"), known("price"), known("freight_value"))
            .where("price is not null and freight_value is not null"))


def category_price_bands(sales_reviews: DataFrame, product_reviews: DataFrame, orders_merged: DataFrame,
                         date_range: DateRange | None) -> DataFrame:
    """Per category, exact price quartiles of the items bought in the range and freight as a share of price.

    Quartiles are interpolated between the two nearest prices.  Equal prices are
    counted together, and each category's prices are ranked in bands of one
    currency unit, so no task sorts a whole category.
    """
    categories = (product_reviews.select("product_id", null_if_missing(F.col(CATEGORY)).alias(CATEGORY))
                  .where(F.col(CATEGORY).isNotNull()).groupBy("product_id").agg(F.max(CATEGORY).alias(CATEGORY)))
    items = priced_items(restrict_to_orders(sales_reviews, kept_orders(orders_merged, date_range)))
    values = (items.join(categories, "product_id").groupBy(CATEGORY, "price")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("freight_value").cast(MONEY_TYPE)).alias("freight"))
              .withColumn("band", F.floor("price")))
    whole = Window.partitionBy(CATEGORY)
    bands = values.groupBy(CATEGORY, "band").agg(F.sum("n").alias("held")).select(
        CATEGORY, "band", (F.sum("held").over(whole.orderBy("band")) - F.col("held")).alias("before"),
        F.sum("held").over(whole).alias("items"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(CATEGORY, "band").orderBy("price"))
    ranked = values.join(bands, [CATEGORY, "band"]).withColumn("upto", upto)

    def price_at(place):
        return F.max(F.when((F.col("upto") - F.col("n") <= place) & (place < F.col("upto")), F.col("price")))

    def quartile(q: float):
        place = q * (F.col("items") - 1)
        low, high = price_at(F.floor(place)), price_at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    spent = F.sum(F.col("price").cast(MONEY_TYPE) * F.col("n")).cast("double")
    return ranked.groupBy(CATEGORY).agg(
        F.sum("n").alias("items"), *(quartile(q).alias(name) for name, q in QUARTILES.items()),
        F.when(spent != 0, F.sum("freight").cast("double") / spent).alias("freight_share"))


# Reference SQL (DuckDB dialect) for the default range, used to test the operator.
CATEGORY_PRICE_BANDS_SQL = """
WITH bounds AS (
  SELECT CAST(CAST(min(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS hi
  FROM orders_merged),
kept AS (
  SELECT o.order_id FROM orders_merged o, bounds b
  WHERE o.order_purchase_timestamp BETWEEN b.lo AND b.hi),
items AS (
  SELECT order_id, order_item_id, max(product_id) AS product_id,
         max(price) FILTER (WHERE NOT isnan(price)) AS price,
         max(freight_value) FILTER (WHERE NOT isnan(freight_value)) AS freight
  FROM sales_reviews s
  WHERE EXISTS (SELECT 1 FROM kept k WHERE k.order_id IS NOT DISTINCT FROM s.order_id)
  GROUP BY order_id, order_item_id),
categories AS (
  SELECT product_id, max(product_category_name) AS product_category_name
  FROM product_reviews WHERE product_category_name NOT IN ({tokens}) GROUP BY product_id)
SELECT product_category_name, count(*) AS items, quantile_cont(price, 0.25) AS price_q1,
       quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price_q3,
       sum(freight) / nullif(sum(price), 0) AS freight_share
FROM items JOIN categories USING (product_id)
WHERE price IS NOT NULL AND freight IS NOT NULL
GROUP BY product_category_name
""".replace("{tokens}", sql_token_list())
