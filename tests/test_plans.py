"""Physical plans: no Python in the hot path, pushed-down ranges, top-k without a global sort."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vitrine import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", [
    "seller_performance", "payment_processing", "category_reviews", "city_delivery", "top_fastest_cities",
    "rfm_customer_month", "rfm_monthly", "customer_features", "overview_report", "rfm_report",
    "seller_performance_monthly", "city_delivery_monthly", "approx_city_delivery_quantiles",
    "timeline_anomalies", "purchase_time_parse", "late_deliveries_monthly", "seller_shipping_delays",
    "late_deliveries_by_state", "review_answer_hours_monthly", "installment_profile", "customer_recency",
    "missing_token_report", "city_coordinates",
])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_cities_use_per_partition_top_k(spark):
    plan = _plan(jobs.top_fastest_cities(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_range_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.seller_performance(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "LessThanOrEqual(order_purchase_timestamp" in plan
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    plan = _plan(jobs.seller_performance(spark, data_dir("sf0.01")))
    assert "partial_count(order_item_id" in plan and "partial_avg(review_score" in plan
