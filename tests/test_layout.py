"""Month-partitioned exports give the same results and prune months outside a range."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, rows_of
from vitrine.operators import delivery, reviews
from vitrine.operators.dates import DateRange
from vitrine.sources.layout import write_by_purchase_month
from vitrine.sources.tables import read_table

RANGE = DateRange.of("2022-03-01", "2022-04-15")


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    folder = data_dir("sf0.01")
    out = tmp_path_factory.mktemp("by_month")
    for name in ("orders_merged", "merged_data", "geo_orders"):
        write_by_purchase_month(read_table(spark, folder, name), str(out / f"{name}.parquet"))
    return folder, str(out)


def test_same_results_and_pruned_scan(spark, partitioned):
    flat, by_month = partitioned
    sales = read_table(spark, flat, "sales_reviews")
    plain = reviews.seller_performance(sales, read_table(spark, flat, "orders_merged"), RANGE)
    orders = read_table(spark, by_month, "orders_merged")
    pruned = reviews.seller_performance(sales, orders, RANGE)
    assert rows_of(pruned) == rows_of(plain)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    geo_plain = delivery.city_delivery(read_table(spark, flat, "geo_orders"), RANGE)
    geo_pruned = delivery.city_delivery(read_table(spark, by_month, "geo_orders"), RANGE)
    assert rows_of(geo_pruned) == rows_of(geo_plain)


def test_bounds_from_first_and_last_month(spark, partitioned):
    from vitrine.operators.dates import resolve_range
    flat, by_month = partitioned
    assert resolve_range(read_table(spark, by_month, "orders_merged")) == resolve_range(
        read_table(spark, flat, "orders_merged"))


def test_rfm_partitions_from_month_partitioned_input(spark, partitioned, tmp_path):
    from vitrine.operators.rfm import rfm_customer_month
    from vitrine.plans.incremental import rfm_month_partitions
    flat, by_month = partitioned
    stored = rfm_month_partitions(spark, read_table(spark, by_month, "merged_data"), str(tmp_path / "rfm"),
                                  "2024-01-01 00:00:00")
    expect = rfm_customer_month(read_table(spark, flat, "merged_data"), "2024-01-01 00:00:00")
    assert rows_of(stored) == rows_of(expect)
