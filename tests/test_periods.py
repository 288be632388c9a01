"""Two purchase periods side by side, against the reports of each period alone."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.operators.dates import DateRange
from vitrine.plans.periods import MONTH, YEAR, resolve_periods, whole_period

OVERLAPPING = (("2022-03-01", "2022-09-15 13:00:00"), ("2022-01-10", "2022-04-02"))


def test_whole_periods_end_with_their_last_instant():
    assert whole_period(dt.date(2023, 1, 31), MONTH, 1) == DateRange(dt.date(2022, 12, 1), dt.datetime(2022, 12, 31, 23, 59, 59, 999999))
    assert whole_period(dt.date(2024, 2, 29), YEAR) == DateRange(dt.date(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999999))


def test_half_a_period_is_an_error(spark):
    with pytest.raises(ValueError, match="both"):
        resolve_periods(spark.range(0), MONTH, ("2022-01-01", None), (None, None))


def change(spark, folder, current, previous):
    return {(r.section, r.key, r.metric): (r.current, r.previous, r.ratio) for r in jobs.overview_change(
        spark, folder, *current, *previous).collect()}


def test_each_period_has_the_figures_of_its_own_report(spark):
    folder = data_dir("sf0.01")
    current, previous = OVERLAPPING
    found = change(spark, folder, current, previous)
    for place, period in enumerate(OVERLAPPING):
        report = {(r.section, r.key, r.metric): r.value for r in jobs.overview_report(spark, folder, *period).collect()
                  if r.section in ("seller", "payment", "category", "city") and not r.metric.startswith("geolocation")}
        assert report.keys() <= found.keys() and report
        assert {key: row[place] for key, row in found.items() if row[place] is not None} == {k: v for k, v in report.items() if v is not None}
    assert all(ratio == (a / b if a is not None and b else None) for a, b, ratio in found.values())
    swapped = change(spark, folder, previous, current)
    assert {key: row[:2] for key, row in swapped.items()} == {key: (b, a) for key, (a, b, _) in found.items()}


def test_customers_who_stay_arrive_and_leave_all_count(spark):
    folder = data_dir("sf0.01")
    current, previous = OVERLAPPING
    rows = jobs.segment_migration(spark, folder, *current, *previous).collect()
    came = {name: {r.customer_unique_id: r for r in jobs.rfm_scores(spark, folder, *own).collect()}
            for name, own in (("now", current), ("before", previous))}
    assert sum(r.customers for r in rows) == len(came["now"].keys() | came["before"].keys())
    assert sum(r.customers for r in rows if r.from_cluster == -1) == len(came["now"].keys() - came["before"].keys())
    assert sum(r.current_spending for r in rows) == pytest.approx(sum(r.monetary for r in came["now"].values()))
    assert (-1, -1) not in {(r.from_cluster, r.to_cluster) for r in rows}
    for cluster in {r.from_cluster for r in rows}:
        assert sum(r.share for r in rows if r.from_cluster == cluster) == pytest.approx(1)


def test_equal_periods_move_nobody(spark):
    rows = jobs.segment_migration(spark, data_dir("sf0.001"), *OVERLAPPING[0], *OVERLAPPING[0]).collect()
    assert rows and all(r.from_cluster == r.to_cluster and r.share == 1 for r in rows)
