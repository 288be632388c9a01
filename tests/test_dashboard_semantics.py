"""Edge cases of the dashboard aggregates on small hand-made tables.

All ids, times and scores below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows, frame, rows_of
from vitrine.operators import delivery, features, reviews, rfm
from vitrine.operators.dates import DateRange, filter_date_range, resolve_range
from vitrine.sources.tables import MissingColumnsError

RANGE = DateRange.of("2018-01-01", "2018-01-31")

ORDERS = """
order_id,order_purchase_timestamp,order_approved_at,payment_type
o1,2018-01-01 00:00:00,2018-01-01 01:30:00,card
o1,2018-01-01 00:00:00,2018-01-01 01:30:00,voucher
o2,2018-01-15 12:00:00,2018-01-15 11:30:00,card
o3,2018-01-20 08:00:00,,slip
o4,2018-01-31 00:00:00,2018-01-31 02:00:00,
o5,2018-01-31 00:00:01,2018-01-31 09:00:01,card
"""
ORDERS_DDL = "order_id string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, payment_type string"

SALES = """
order_id,order_item_id,seller_id,review_score
o1,1,s1,5
o1,2,s1,5
o2,1,s1,2
o3,1,s2,
o4,,s3,4
o4,1,,4
o5,1,s1,1
o9,1,s4,3
"""
SALES_DDL = "order_id string, order_item_id bigint, seller_id string, review_score double"

PRODUCTS = """
order_id,product_category_name,review_score
o1,toys,5
o2,toys,2
o3,toys,
o3,books,
o4,NA,4
o5,toys,1
o5,,3
"""
PRODUCTS_DDL = "order_id string, product_category_name string, review_score double"

GEO = """
row_seq,order_id,order_purchase_timestamp,order_delivered_customer_date,geolocation_city,geolocation_lat,geolocation_lng
1,o1,2018-01-01 00:00:00,2018-01-02 00:00:00,alfa,,-40.0
2,o2,2018-01-15 12:00:00,2018-01-17 12:00:00,alfa,-11.0,-41.0
3,o3,2018-01-20 08:00:00,,bravo,-12.0,-42.0
4,o4,2018-01-31 00:00:00,2018-01-30 18:00:00,charlie,-13.0,-43.0
5,o6,2018-01-10 00:00:00,2018-01-11 12:00:00,delta,-14.0,-44.0
6,o7,2018-01-10 00:00:00,2018-01-10 01:00:00,,-15.0,-45.0
7,o8,2018-01-10 00:00:00,2018-01-10 01:00:00,NA,-15.0,-45.0
"""
GEO_DDL = ("row_seq bigint, order_id string, order_purchase_timestamp timestamp_ntz, "
           "order_delivered_customer_date timestamp_ntz, geolocation_city string, geolocation_lat double, "
           "geolocation_lng double")

MERGED = """
order_id,customer_unique_id,order_purchase_timestamp,price,review_score
o1,c1,2018-01-01 00:00:00,10,5
o1,c1,2018-01-01 00:00:00,30,5
o2,c2,2018-01-15 12:00:00,50,2
o3,c3,2018-01-20 08:00:00,,
o8,c1,2018-02-28 23:00:00,20,2
o10,c4,2018-03-01 01:00:00,100,1
o11,c5,bad,10,5
o12,,2018-01-05 00:00:00,99,3
"""
MERGED_DDL = "order_id string, customer_unique_id string, order_purchase_timestamp string, price double, review_score double"


@pytest.fixture
def orders(spark):
    return frame(spark, ORDERS, ORDERS_DDL)


def test_range_end_is_midnight_of_end_date(spark, orders):
    kept = rows_of(filter_date_range(orders, RANGE).select("order_id"))
    assert kept == [("o1",), ("o1",), ("o2",), ("o3",), ("o4",)]


def test_default_range_comes_from_purchase_dates(spark, orders):
    assert resolve_range(orders) == DateRange.of("2018-01-01", "2018-01-31")
    assert resolve_range(orders.where("false")) is None


def test_seller_performance_semi_join_never_multiplies(spark, orders):
    got = rows_of(reviews.seller_performance(frame(spark, SALES, SALES_DDL), orders, RANGE))
    assert_rows(got, [("s1", 3, 4.0), ("s2", 1, None), ("s3", 0, 4.0)])


def test_category_reviews_drop_missing_tokens(spark, orders):
    got = rows_of(reviews.category_reviews(frame(spark, PRODUCTS, PRODUCTS_DDL), orders, RANGE))
    assert_rows(got, [("books", None, 0), ("toys", 3.5, 2)])


def test_city_delivery_and_rankings(spark):
    geo = frame(spark, GEO, GEO_DDL).repartition(3)
    cities = delivery.city_delivery(geo, RANGE)
    expected = [("alfa", 36.0, 2, -11.0, -40.0), ("bravo", None, 1, -12.0, -42.0),
                ("charlie", -6.0, 1, -13.0, -43.0), ("delta", 36.0, 1, -14.0, -44.0)]
    assert_rows(rows_of(cities), expected)
    assert rows_of(delivery.fastest_city(cities).select("geolocation_city")) == [("charlie",)]
    assert rows_of(delivery.slowest_city(cities).select("geolocation_city")) == [("alfa",)]
    top = [tuple(r) for r in delivery.top_fastest_cities(cities).select("rank", "geolocation_city").collect()]
    assert top == [(1, "charlie"), (2, "alfa"), (3, "delta"), (4, "bravo")]


def test_empty_range_gives_no_fastest_city(spark):
    geo = frame(spark, GEO, GEO_DDL)
    cities = delivery.city_delivery(geo, DateRange.of("2019-01-01", "2019-01-31"))
    assert cities.count() == 0
    assert delivery.fastest_city(cities).count() == 0


def test_rfm_customer_month_and_monthly(spark):
    merged = frame(spark, MERGED, MERGED_DDL)
    as_of = "2018-03-01 00:00:00"
    got = rows_of(rfm.rfm_customer_month(merged, as_of).selectExpr(
        "cast(month as string)", "customer_unique_id", "recency", "frequency", "monetary"))
    assert_rows(got, [
        ("2018-01-01 00:00:00", "c1", 59, 2, 40.0),
        ("2018-01-01 00:00:00", "c2", 44, 1, 50.0),
        ("2018-01-01 00:00:00", "c3", 39, 1, 0.0),
        ("2018-02-01 00:00:00", "c1", 0, 1, 20.0),
        ("2018-03-01 00:00:00", "c4", -1, 1, 100.0),
    ])
    monthly = rows_of(rfm.rfm_monthly(merged, as_of).selectExpr("cast(month as string)", "recency", "frequency",
                                                                 "monetary"))
    assert_rows(monthly, [("2018-01-01 00:00:00", 47.333333, 1.333333, 30.0),
                          ("2018-02-01 00:00:00", 0.0, 1.0, 20.0),
                          ("2018-03-01 00:00:00", -1.0, 1.0, 100.0)])


def test_rfm_names_every_missing_column(spark):
    merged = frame(spark, MERGED, MERGED_DDL).drop("price", "order_id")
    with pytest.raises(MissingColumnsError) as err:
        rfm.rfm_customer_month(merged)
    assert "order_id" in str(err.value) and "price" in str(err.value)


def test_customer_features_and_z_scores(spark):
    merged = frame(spark, MERGED, MERGED_DDL)
    raw = features.customer_features(merged)
    assert_rows(rows_of(raw), [
        ("c1", 3, 3, 20.0, 60.0, 4.0), ("c2", 1, 1, 50.0, 50.0, 2.0), ("c3", 1, 0, None, 0.0, None),
        ("c4", 1, 1, 100.0, 100.0, 1.0), ("c5", 1, 1, 10.0, 10.0, 5.0)])
    imputed = rows_of(features.impute_median(raw))
    assert_rows([r for r in imputed if r[0] == "c3"], [("c3", 1.0, 35.0, 0.0, 3.0)])
    z = rows_of(features.prepare_features(raw))
    assert_rows(z, [
        ("c1", 2.0, -0.728783, 0.443079, 0.707107), ("c2", -0.5, 0.221803, 0.166155, -0.707107),
        ("c3", -0.5, -0.253490, -1.218467, 0.0), ("c4", -0.5, 1.806114, 1.550777, -1.414214),
        ("c5", -0.5, -1.045645, -0.941543, 1.414214)])


def test_features_without_review_column(spark):
    merged = frame(spark, MERGED, MERGED_DDL).drop("review_score")
    raw = features.customer_features(merged)
    assert {r["avg_review_score"] for r in raw.collect()} == {0.0}
    assert {r["z_avg_review_score"] for r in features.prepare_features(raw).collect()} == {0.0}


def test_features_with_all_null_reviews(spark):
    merged = frame(spark, MERGED, MERGED_DDL).withColumn("review_score", F.lit(None).cast("double"))
    raw = features.customer_features(merged)
    assert {r["avg_review_score"] for r in raw.collect()} == {None}
    assert {r["z_avg_review_score"] for r in features.prepare_features(raw).collect()} == {0.0}


def test_z_scores_have_zero_mean_and_unit_variance(spark):
    merged = frame(spark, MERGED, MERGED_DDL)
    z = features.prepare_features(features.customer_features(merged))
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in features.Z_FEATURES],
                  *[F.var_pop(c).alias(f"v_{c}") for c in features.Z_FEATURES]).first()
    for c in features.Z_FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"v_{c}"] - 1.0) < 1e-9 or abs(stats[f"v_{c}"]) < 1e-12


def test_coerce_numeric(spark):
    from vitrine.functions.numeric import coerce_numeric
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,), ("-2",)], "v string")
    assert [r[0] for r in df.select(coerce_numeric(F.col("v"))).collect()] == [1.5, None, None, None, -2.0]
