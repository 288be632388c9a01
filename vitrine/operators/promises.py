"""Delivery promises: late deliveries per month and late hand-overs per seller.

Both work at order or item level first (one row per order, one per item, so
payment and review repeats do not inflate counts) and then aggregate, which
keeps the shuffles keyed by order ids and the final aggregates map-side
combinable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between, month_start
from vitrine.operators.dates import PURCHASE


def order_promises(orders_merged: DataFrame) -> DataFrame:
    """One row per order: purchase month, delivery time, promised date and carrier hand-over."""
    return (orders_merged.groupBy("order_id").agg(
        F.min(PURCHASE).alias("_first_purchase"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
        F.max("order_estimated_delivery_date").alias("promised_at"),
        F.min("order_delivered_carrier_date").alias("carrier_at"))
        .withColumn("month", month_start(F.col("_first_purchase"))))


def late_deliveries_monthly(orders_merged: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered orders, orders delivered after the promised date,
    their share of delivered orders and their mean delay in days.

    Late means delivered on a calendar date after the promised date.
    """
    orders = order_promises(orders_merged).where(F.col("month").isNotNull())
    delivered = F.col("delivered_at").isNotNull() & F.col("promised_at").isNotNull()
    late = delivered & (F.col("delivered_at").cast("date") > F.col("promised_at").cast("date"))
    delay = F.when(late, micros_between(F.col("promised_at"), F.col("delivered_at")))
    late_count = F.count_if(late)
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered_orders"),
        late_count.alias("late_orders"),
        F.when(F.count_if(delivered) > 0, late_count / F.count_if(delivered)).alias("late_share"),
        F.when(late_count > 0, F.sum(delay.cast("decimal(38,0)")).cast("double") / late_count
               / F.lit(float(MICROS_PER_DAY))).alias("mean_delay_days"))


def late_deliveries_by_state(orders_merged: DataFrame, merged: DataFrame) -> DataFrame:
    """Per customer state and purchase month: delivered orders, orders delivered after the
    promised date and their share of delivered orders.

    The order-payment table carries the dates, the customer-item table the
    customer's state; an order's state is the smallest non-null state among
    its customer-item rows (one per order in clean data).  Both sides are
    reduced to one row per order before the join.
    """
    states = (merged.where(F.col("customer_state").isNotNull()).groupBy("order_id")
              .agg(F.min("customer_state").alias("customer_state")))
    orders = order_promises(orders_merged).where(F.col("month").isNotNull()).join(states, "order_id")
    delivered = F.col("delivered_at").isNotNull() & F.col("promised_at").isNotNull()
    late = delivered & (F.col("delivered_at").cast("date") > F.col("promised_at").cast("date"))
    return orders.groupBy("customer_state", "month").agg(
        F.count_if(delivered).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
        F.when(F.count_if(delivered) > 0, F.count_if(late) / F.count_if(delivered)).alias("late_share"))


def seller_shipping_delays(sales_reviews: DataFrame, orders_merged: DataFrame) -> DataFrame:
    """Per seller: distinct items, items handed to the carrier, items handed over after the
    shipping limit, their share of handed-over items and their mean delay in hours.

    Items are ``(order_id, order_item_id)``; review repeats of an item count once.
    """
    items = (sales_reviews.where(F.col("seller_id").isNotNull() & F.col("order_item_id").isNotNull())
             .groupBy("order_id", "order_item_id", "seller_id")
             .agg(F.min("shipping_limit_date").alias("limit_at")))
    handed = order_promises(orders_merged).select("order_id", "carrier_at")
    rows = items.join(handed, "order_id", "left")
    shipped = F.col("carrier_at").isNotNull() & F.col("limit_at").isNotNull()
    late = shipped & (F.col("carrier_at") > F.col("limit_at"))
    delay = F.when(late, micros_between(F.col("limit_at"), F.col("carrier_at")))
    late_count = F.count_if(late)
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(shipped).alias("shipped_items"),
        late_count.alias("late_items"),
        F.when(F.count_if(shipped) > 0, late_count / F.count_if(shipped)).alias("late_share"),
        F.when(late_count > 0, F.sum(delay.cast("decimal(38,0)")).cast("double") / late_count
               / F.lit(float(MICROS_PER_HOUR))).alias("mean_late_hours"))


# Reference SQL (DuckDB dialect), used to test the operators.
_ORDER_PROMISES_SQL = """
orders AS (
  SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS TIMESTAMP) AS month,
         max(order_delivered_customer_date) AS delivered_at, max(order_estimated_delivery_date) AS promised_at,
         min(order_delivered_carrier_date) AS carrier_at
  FROM orders_merged GROUP BY order_id)
"""

LATE_DELIVERIES_MONTHLY_SQL = f"""
WITH {_ORDER_PROMISES_SQL},
flags AS (
  SELECT month, delivered_at IS NOT NULL AND promised_at IS NOT NULL AS delivered,
         delivered_at IS NOT NULL AND promised_at IS NOT NULL
           AND CAST(delivered_at AS DATE) > CAST(promised_at AS DATE) AS late,
         epoch_us(delivered_at) - epoch_us(promised_at) AS us
  FROM orders WHERE month IS NOT NULL)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders,
       CASE WHEN count(*) FILTER (WHERE delivered) > 0
            THEN (count(*) FILTER (WHERE late)) / (count(*) FILTER (WHERE delivered)) END AS late_share,
       CASE WHEN count(*) FILTER (WHERE late) > 0
            THEN CAST(sum(us) FILTER (WHERE late) AS DOUBLE) / count(*) FILTER (WHERE late) / 86400000000.0
       END AS mean_delay_days
FROM flags GROUP BY month
"""

LATE_DELIVERIES_BY_STATE_SQL = f"""
WITH {_ORDER_PROMISES_SQL},
states AS (
  SELECT order_id, min(customer_state) AS customer_state FROM merged_data
  WHERE customer_state IS NOT NULL GROUP BY order_id),
flags AS (
  SELECT s.customer_state, o.month,
         o.delivered_at IS NOT NULL AND o.promised_at IS NOT NULL AS delivered,
         o.delivered_at IS NOT NULL AND o.promised_at IS NOT NULL
           AND CAST(o.delivered_at AS DATE) > CAST(o.promised_at AS DATE) AS late
  FROM orders o JOIN states s ON o.order_id = s.order_id WHERE o.month IS NOT NULL)
SELECT customer_state, month, count(*) FILTER (WHERE delivered) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders,
       CASE WHEN count(*) FILTER (WHERE delivered) > 0
            THEN (count(*) FILTER (WHERE late)) / (count(*) FILTER (WHERE delivered)) END AS late_share
FROM flags GROUP BY customer_state, month
"""

SELLER_SHIPPING_DELAYS_SQL = f"""
WITH {_ORDER_PROMISES_SQL},
items AS (
  SELECT order_id, order_item_id, seller_id, min(shipping_limit_date) AS limit_at
  FROM sales_reviews WHERE seller_id IS NOT NULL AND order_item_id IS NOT NULL
  GROUP BY order_id, order_item_id, seller_id),
flags AS (
  SELECT i.seller_id, o.carrier_at IS NOT NULL AND i.limit_at IS NOT NULL AS shipped,
         o.carrier_at IS NOT NULL AND i.limit_at IS NOT NULL AND o.carrier_at > i.limit_at AS late,
         epoch_us(o.carrier_at) - epoch_us(i.limit_at) AS us
  FROM items i LEFT JOIN orders o ON i.order_id = o.order_id)
SELECT seller_id, count(*) AS items, count(*) FILTER (WHERE shipped) AS shipped_items,
       count(*) FILTER (WHERE late) AS late_items,
       CASE WHEN count(*) FILTER (WHERE shipped) > 0
            THEN (count(*) FILTER (WHERE late)) / (count(*) FILTER (WHERE shipped)) END AS late_share,
       CASE WHEN count(*) FILTER (WHERE late) > 0
            THEN CAST(sum(us) FILTER (WHERE late) AS DOUBLE) / count(*) FILTER (WHERE late) / 3600000000.0
       END AS mean_late_hours
FROM flags GROUP BY seller_id
"""
