"""Restart, rerun and idempotency of the jobs that write tables (on the generated tables)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import features
from vitrine.operators.dates import resolve_range
from vitrine.plans import incremental
from vitrine.sources.tables import read_tables

AS_OF = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("sf0.001"))


def _snapshot(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(root, f)] = os.stat(os.path.join(root, f)).st_mtime_ns
    return out


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_takes_new_days_and_late_rows_and_rewrites_nothing_twice(spark, tables, tmp_path):
    store = str(tmp_path / "features")
    merged = tables["merged_data"]
    rows = incremental.batch_day(merged)
    late = F.col("order_id").startswith("a")  # rows of applied days that arrive with a later run
    middle = rows.select(F.percentile_approx(F.unix_date("_batch"), 0.5)).first()[0]
    part = rows.where("_batch is null or unix_date(_batch) <= %d" % middle).where(~late).drop("_batch", "_purchase_ts")
    assert _rows(incremental.customer_features_upsert(spark, part, store)) == _rows(features.customer_features(part))
    before = _snapshot(store)
    incremental.customer_features_upsert(spark, part, store)
    assert _snapshot(store) == before
    assert _rows(incremental.customer_features_upsert(spark, merged, store)) == _rows(features.customer_features(merged))


PURCHASES = "customer_unique_id string, order_id string, order_purchase_timestamp string, price double, review_score double"


def test_each_daily_batch_leaves_the_right_customer_table(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "features")
    rows = [("ann", "a", "2023-01-01 10:00:00", 5.0, 4.0), ("ann", "b", "2023-01-02 10:00:00", 7.0, None), ("bob", "c", "2023-01-02 11:00:00", None, 1.0),
            ("ann", "d", None, 1.5, 3.0), (None, "e", "2023-01-02 11:00:00", 9.0, 1.0), ("eve", None, "2023-01-03 11:00:00", float("nan"), None)]

    def apply(rows):
        table = spark.createDataFrame(rows, PURCHASES)
        found = incremental.customer_features_upsert(spark, table, store)
        assert _rows(found) == _rows(features.customer_features(table))

    for day in ("2023-01-01", "2023-01-02", "2023-01-03", "9"):
        apply([row for row in rows if (row[2] or "5") <= day + "~"])
    moved = [("ann", "b", "2023-01-01 10:00:00", 7.0, None) if row[1] == "b" else row for row in rows]  # one purchase date corrected
    write = incremental.manifest.write
    monkeypatch.setattr(incremental.manifest, "write", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        apply(moved)  # stopped after its tables, before its marker
    monkeypatch.setattr(incremental.manifest, "write", write)
    apply(moved)
    apply([row for row in moved if row[0] != "bob"])  # a customer's only row withdrawn
    apply([])
    apply(rows)



def test_rfm_partitions_follow_the_as_of_back_and_forth(spark, tables, tmp_path):
    merged, store = tables["merged_data"], str(tmp_path / "rfm_back")
    from vitrine.operators.rfm import rfm_customer_month
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=366), AS_OF):
        assert _rows(incremental.rfm_month_partitions(spark, merged, store, as_of)) == _rows(rfm_customer_month(merged, as_of))


def test_rfm_partitions_recompute_only_changed_months(spark, tables, tmp_path):
    store = str(tmp_path / "rfm")
    merged = tables["merged_data"]
    first = incremental.rfm_month_partitions(spark, merged, store, AS_OF)
    before = _snapshot(store + "/data")
    incremental.rfm_month_partitions(spark, merged, store, AS_OF)
    assert _snapshot(store + "/data") == before
    month = sorted(r["month"] for r in first.select("month").distinct().collect())[3]
    text = F.col("order_purchase_timestamp")
    in_month = text.startswith(month.strftime("%Y-%m"))
    changed_input = merged.withColumn("price", F.when(in_month, F.col("price") + 1).otherwise(F.col("price")))
    result = incremental.rfm_month_partitions(spark, changed_input, store, AS_OF)
    after = _snapshot(store + "/data")
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    assert changed and all(f"month={month.date().isoformat()}" in p for p in changed)
    from vitrine.operators.rfm import rfm_customer_month
    expect = rfm_customer_month(changed_input, AS_OF)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)


def test_rfm_partitions_drop_months_without_input(spark, tables, tmp_path):
    store = str(tmp_path / "rfm_gone")
    merged = tables["merged_data"]
    incremental.rfm_month_partitions(spark, merged, store, AS_OF)
    first_month = merged.where(F.col("order_purchase_timestamp").startswith("2021-01"))
    rest = merged.exceptAll(first_month)
    result = incremental.rfm_month_partitions(spark, rest, store, AS_OF)
    from vitrine.operators.rfm import rfm_customer_month
    expect = rfm_customer_month(rest, AS_OF)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
