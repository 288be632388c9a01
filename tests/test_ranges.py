"""Purchase ranges given to jobs, and item prices per category, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_rows, data_dir, rows_of
from vitrine import jobs
from vitrine.__main__ import main
from vitrine.operators.delivery import city_coordinates
from vitrine.operators.dates import DateRange, filter_date_range
from vitrine.operators.prices import category_price_bands


def test_full_end_timestamp_keeps_the_last_day(spark):
    orders = spark.createDataFrame(
        [("a", dt.datetime(2021, 3, 1)), ("b", dt.datetime(2021, 3, 31, 18, 30)), ("c", dt.datetime(2021, 3, 31, 18, 30, 1))],
        "order_id string, order_purchase_timestamp timestamp_ntz")
    kept = lambda end: [r[0] for r in filter_date_range(orders, DateRange.of("2021-03-01", end)).orderBy("order_id").collect()]
    assert kept("2021-03-31") == ["a"]
    assert kept("2021-03-31 18:30:00") == kept(dt.datetime(2021, 3, 31, 18, 30)) == ["a", "b"]
    with pytest.raises(ValueError):
        DateRange.of("2021-03-01", "2021-03-31T18:30:00+00:00")


def test_month_report_from_the_command_line(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "payments")
    assert main(["payment_processing", folder, "--start", "2022-03-01", "--end", "2022-04-01", "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.payment_processing(spark, folder, "2022-03-01", "2022-04-01"))
    assert rows_of(spark.read.parquet(out)) != rows_of(jobs.payment_processing(spark, folder))
    with pytest.raises(SystemExit):
        main(["date_bounds", folder, "--start", "2022-03-01"])


def test_price_bands_count_each_item_once(spark):
    orders = spark.createDataFrame([("o1", dt.datetime(2021, 1, 2)), ("o1", dt.datetime(2021, 1, 2)), ("o2", dt.datetime(2022, 1, 2))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    nan = float("nan")
    sales = spark.createDataFrame(
        [("o1", 1, "p", 10.0, 1.0), ("o1", 1, "p", 10.0, 1.0), ("o1", 2, "p", 20.0, 2.0), ("o1", 3, "q", 20.5, 3.0),
         ("o1", 4, "q", 40.0, 3.05), ("o1", 5, "q", nan, 1.0), ("o1", 6, "q", 5.0, None), ("o1", 7, "r", 5.0, 1.0),
         ("o1", 8, "free", 0.0, 1.0), ("o1", 9, None, 1.0, 1.0), ("o2", 1, "p", 99.0, 9.0)],
        "order_id string, order_item_id bigint, product_id string, price double, freight_value double")
    products = spark.createDataFrame([("p", "toys"), ("p", "art"), ("q", "toys"), ("q", "NA"), ("r", None), ("free", "gifts")],
                                     "product_id string, product_category_name string")
    got = category_price_bands(sales, products, orders, DateRange.of("2021-01-01", "2021-12-31"))
    # toys: 10, 20, 20.5, 40 with places 0.75, 1.5 and 2.25
    assert_rows(rows_of(got), [("gifts", 1, 0.0, 0.0, 0.0, None), ("toys", 4, 17.5, 20.25, 25.375, 0.1)])
    assert category_price_bands(sales, products, orders, None).count() == 0


def test_first_coordinates_without_file_order(spark):
    early, late = dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
    geo = spark.createDataFrame(
        [("o3", late, "x", 1.0, 1.0), ("o2", early, "x", 5.0, None), ("o1", early, "x", None, 8.0), ("o2", early, "x", 4.0, 7.0)],
        "order_id string, order_purchase_timestamp timestamp_ntz, geolocation_city string, geolocation_lat double, geolocation_lng double")
    assert rows_of(city_coordinates(geo, DateRange.of("2021-01-01", "2021-01-31"))) == [("x", 4.0, 8.0)]
