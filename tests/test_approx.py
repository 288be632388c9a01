"""Approximate aggregates against exact brute-force answers on the generated tables."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.reference import duck_rows
from vitrine import jobs
from vitrine.operators import rfm
from vitrine.operators.delivery import approx_city_delivery_quantiles


def _whole_rank_ok(values: list[float], got: float, target: float) -> bool:
    """``got`` has a rank within one percent of ``target``, or the whole rank nearest to it where none is that close."""
    ordered, n = sorted(values), len(values)
    nearest = min(abs(rank - target) for rank in range(1, n + 1))
    ranks = range(bisect.bisect_left(ordered, got) + 1, bisect.bisect_right(ordered, got) + 1)
    return any(abs(rank - target) <= max(0.01 * n, nearest) + 1e-9 for rank in ranks)


def _rank_ok(values: list[float], got: float, target: float, slack: float) -> bool:
    """``got`` occurs in ``values`` and one of its (tied) 1-based ranks is within ``slack`` of ``target``."""
    ordered = sorted(values)
    lo = bisect.bisect_left(ordered, got)
    hi = bisect.bisect_right(ordered, got)
    if lo == hi:
        return False
    return lo + 1 - slack <= target <= hi + slack or abs(lo + 1 - target) <= slack or abs(hi - target) <= slack


def test_small_cities_get_the_nearest_whole_rank(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(f"city {n}", start, start + dt.timedelta(hours=k * k)) for n in range(1, 125) for k in range(1, n + 1)]
    table = spark.createDataFrame(rows, "geolocation_city string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    found = approx_city_delivery_quantiles(table).collect()
    assert len(found) == 124
    for r in found:
        values = [float(k * k) for k in range(1, r.deliveries + 1)]
        assert _whole_rank_ok(values, r.p50_hours, 0.5 * len(values)) and _whole_rank_ok(values, r.p90_hours, 0.9 * len(values)), r


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_city_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    _, rows = duck_rows(folder, """
        SELECT geolocation_city,
               list((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3600000000.0)
                 FILTER (WHERE order_delivered_customer_date IS NOT NULL)
        FROM geo_orders WHERE geolocation_city IS NOT NULL AND geolocation_city NOT IN ('', 'NA', 'N/A', 'n/a',
          'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND',
          '-1.#IND', '1.#QNAN', '-1.#QNAN')
        GROUP BY 1""")
    exact = {city: vals or [] for city, vals in rows}
    got = {r["geolocation_city"]: r for r in jobs.approx_city_delivery_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, vals in exact.items():
        r = got[city]
        assert r["deliveries"] == len(vals)
        if not vals:
            assert r["p50_hours"] is None and r["p90_hours"] is None
            continue
        n = len(vals)
        assert _whole_rank_ok(vals, r["p50_hours"], 0.5 * n), city
        assert _whole_rank_ok(vals, r["p90_hours"], 0.9 * n), city


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _, rows = duck_rows(folder, rfm.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL)
    exact = {m: (c, n) for m, c, n in rows}
    got = {r["month"]: (r["customers"], r["rows"]) for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (customers, n) in exact.items():
        assert got[month][1] == n
        assert abs(got[month][0] - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_medians_within_rank_error(spark, scale):
    folder = data_dir(scale)
    feats = jobs.customer_features(spark, folder).collect()
    got = {r["feature"]: r for r in jobs.approx_feature_medians(spark, folder).collect()}
    for f in ("transaction_count", "avg_order_value", "total_spending", "avg_review_score"):
        vals = [float(r[f]) for r in feats if r[f] is not None]
        assert got[f]["count"] == len(vals)
        assert _rank_ok(vals, got[f]["median"], len(vals) / 2, 0.001 * len(vals) + 1), f
