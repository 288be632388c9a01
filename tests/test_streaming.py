"""Streaming aggregates on small made-up location rows arriving in several files."""

from __future__ import annotations

import datetime as dt
import time

from tests.conftest import rows_of
from vitrine.operators import delivery
from vitrine.schemas import GEO_ORDERS
from vitrine.streaming import queries
from vitrine.streaming.sources import stream_table

DDL = ", ".join(f"{c} {t}" for c, t in GEO_ORDERS.items())


def _geo_row(seq, city, bought, hours):
    bought = dt.datetime.fromisoformat(bought)
    return (seq, f"o{seq}", 1, bought, bought + dt.timedelta(hours=hours), 1, city, "SP", -23.0, -46.0)


def _land(spark, landing, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(f"{landing}/slice={i:04d}")
        time.sleep(0.05)  # distinct modification times keep the arrival order


def test_rows_weeks_late_still_count(spark, tmp_path):
    batches = [
        [_geo_row(1, "alfa", "2021-03-01 10:00:00", 30), _geo_row(2, "bravo", "2021-03-02 10:00:00", 10)],
        [_geo_row(3, "alfa", "2021-03-30 10:00:00", 20)],
        # bought 25 days before the newest purchase seen so far
        [_geo_row(4, "alfa", "2021-03-05 08:00:00", 5), _geo_row(5, "alfa", "2021-03-01 11:00:00", 50)],
    ]
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, landing, batches)
    query = queries.start_city_delivery_daily(stream_table(spark, "geo_orders", landing, 1), out, ck)
    query.awaitTermination()
    got = rows_of(queries.city_delivery_daily_result(spark, out))
    whole = spark.createDataFrame([r for b in batches for r in b], DDL)
    assert got == rows_of(delivery.city_delivery_daily(whole))
    assert (dt.date(2021, 3, 1), "alfa", 40.0, 2) in got


def test_compacted_log_reads_the_same(spark, tmp_path):
    from vitrine.streaming.sinks import batch_writer, compact, latest_per_key
    schema = "k string, v bigint"
    out = str(tmp_path / "log")
    write = batch_writer(out)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact(spark, out, ["k"], schema) == 1
    write(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    write(spark.createDataFrame([("b", 4)], schema), 2)  # a replayed batch replaces its first attempt
    assert rows_of(latest_per_key(spark, out, ["k"], schema)) == [("a", 2), ("b", 4)]
    write(spark.createDataFrame([("c", 5)], schema), 3)
    assert compact(spark, out, ["k"], schema) == 3
    assert rows_of(latest_per_key(spark, out, ["k"], schema)) == [("a", 2), ("b", 4), ("c", 5)]
