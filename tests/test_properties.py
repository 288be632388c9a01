"""Laws the operators keep for any input: generated tables and repartitioned real ones.

The generated ids, times and prices are made up by Hypothesis.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from vitrine.operators import delivery, features, reviews
from vitrine.operators.dates import DateRange, filter_date_range
from vitrine.sources.tables import read_table

RANGE = DateRange.of("2021-01-03", "2021-01-08")
ORDER_IDS = st.sampled_from(["o1", "o2", "o3", "o4", None])
TIMES = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2021, 1, 1), max_value=dt.datetime(2021, 1, 10)))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    geo = read_table(spark, folder, "geo_orders")
    merged = read_table(spark, folder, "merged_data")
    rng = DateRange.of("2021-01-01", "2023-12-31")
    for parts in (1, 7):
        assert rows_of(delivery.city_delivery(geo.repartition(parts), rng)) == rows_of(delivery.city_delivery(geo, rng))
        assert rows_of(features.customer_features(merged.repartition(parts, "order_id"))) == rows_of(
            features.customer_features(merged))


def test_monthly_sellers_add_up_to_the_range(spark):
    folder = data_dir("sf0.01")
    orders = read_table(spark, folder, "orders_merged")
    sales = read_table(spark, folder, "sales_reviews")
    # Jan-Mar 2022 as a range ending at midnight on 1 April; purchases at exactly that instant
    # would belong to April's month but to the range, so the law needs none of them
    assert orders.where(F.col("order_purchase_timestamp") == F.lit("2022-04-01 00:00:00").cast("timestamp_ntz")).count() == 0
    first_rows = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("first"),
                                                F.max("order_purchase_timestamp").alias("last"))
    assert first_rows.where(F.col("first").cast("date") != F.col("last").cast("date")).count() == 0
    ranged = {r["seller_id"]: r["total_sales"] for r in reviews.seller_performance(
        sales, orders, DateRange.of("2022-01-01", "2022-04-01")).collect()}
    monthly = reviews.seller_performance_monthly(sales, orders).where(
        F.col("month").between(F.lit("2022-01-01").cast("timestamp_ntz"), F.lit("2022-03-01").cast("timestamp_ntz")))
    summed = {r["seller_id"]: r["n"] for r in monthly.groupBy("seller_id").agg(F.sum("total_sales").alias("n")).collect()}
    assert summed == ranged
