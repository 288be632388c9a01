"""Streaming versions of the dashboard aggregates.

Every ``start_*`` function starts a query from a stream DataFrame and writes
to a sink folder with its own checkpoint; ``*_result`` functions read the
current result table from the sink.  Aggregates emit only changed keys
(update mode) into an upsert log, so each batch costs its own changes, not
the whole table.  State is kept in RocksDB when the session allows, which
keeps large keyed state (sellers, customer-months, distinct rows) off the
JVM heap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.money import MONEY_TYPE
from vitrine.functions.time import MICROS_PER_HOUR, micros_between, month_start, ntz, recency_days
from vitrine.operators import delivery, reviews, rfm
from vitrine.operators.dates import PURCHASE, DateRange
from vitrine.session import materialize, path_exists, read_marker, write_marker
from vitrine.streaming.sinks import appended, batch_writer, latest_per_key
from vitrine.streaming.sources import event_time, table_ddl

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _start(df: DataFrame, mode: str, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    _prefer_rocksdb(df.sparkSession)
    return (df.writeStream.outputMode(mode).foreachBatch(batch_writer(out))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


AVAILABLE_NOW = {"availableNow": True}


# --- payment approval time --------------------------------------------------------


def payment_processing_result(spark: SparkSession, out: str) -> DataFrame:
    """Current per-payment-type result of a payment stream's sink."""
    return latest_per_key(spark, out, ["payment_type"],
                          "payment_type string, processing_time double, total_orders bigint")


# --- daily city delivery ----------------------------------------------------------

def start_city_delivery_daily(geo: DataFrame, out: str, checkpoint: str, late: str = "30 days",
                              trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Daily per-city delivery hours; rows up to ``late`` behind the newest purchase still count.

    The day is grouped through an event-time window, so the state of a day is
    dropped once the watermark has passed it.
    """
    rows = delivery.known_city(geo).withColumn("_event", event_time(F.col(PURCHASE))).withWatermark("_event", late)
    micros = micros_between(F.col(PURCHASE), F.col(delivery.DELIVERED))
    count = F.count(micros)
    agg = (rows.groupBy(F.window("_event", "1 day"), F.col(PURCHASE).cast("date").alias("day"), delivery.CITY)
           .agg(F.when(count > 0, F.sum(micros.cast("decimal(38,0)")).cast("double") / count
                       / F.lit(float(MICROS_PER_HOUR))).alias("delivery_time"),
                F.count(F.lit(1)).alias("total_orders"))
           .select("day", delivery.CITY, "delivery_time", "total_orders"))
    return _start(agg, "update", out, checkpoint, trigger)


def city_delivery_daily_result(spark: SparkSession, out: str) -> DataFrame:
    """Current per-(day, city) result of a delivery stream's sink."""
    return latest_per_key(spark, out, ["day", delivery.CITY],
                          "day date, geolocation_city string, delivery_time double, total_orders bigint")


# --- monthly RFM --------------------------------------------------------------------

def start_rfm_customer_months(merged: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Per (month, customer) latest purchase, rows and spend, updated as rows arrive.

    Recency depends on ``as_of`` only, so it is derived when the result is read.
    """
    rows = rfm.with_purchase_time(merged).where(
        F.col("_purchase_ts").isNotNull() & F.col("customer_unique_id").isNotNull())
    agg = rows.groupBy(month_start(F.col("_purchase_ts")).alias("month"), "customer_unique_id").agg(
        F.max("_purchase_ts").alias("latest"), F.count("order_id").alias("frequency"),
        F.sum(F.col("price").cast(MONEY_TYPE)).cast("decimal(38,6)").alias("spend"))
    return _start(agg, "update", out, checkpoint, trigger)


def stream_as_of(spark: SparkSession, out: str, as_of: _dt.datetime) -> _dt.datetime:
    """The as-of instant fixed by the stream's first start (kept beside its sink)."""
    marker = f"{out}_as_of"
    if not path_exists(spark, marker):
        write_marker(spark, marker, as_of.strftime("%Y-%m-%d %H:%M:%S"))
    return _dt.datetime.strptime(read_marker(spark, marker).strip(), "%Y-%m-%d %H:%M:%S")


def rfm_monthly_result(spark: SparkSession, out: str, as_of: _dt.datetime) -> DataFrame:
    """Monthly RFM averages from a customer-month stream's sink and its as-of."""
    months = latest_per_key(spark, out, ["month", "customer_unique_id"],
                            "month timestamp_ntz, customer_unique_id string, latest timestamp_ntz, "
                            "frequency bigint, spend decimal(38,6)")
    customer_months = months.select(
        "month", "customer_unique_id", recency_days(F.col("latest"), ntz(as_of)).alias("recency"), "frequency",
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("monetary"))
    return rfm.rfm_monthly_from(customer_months)


# --- distinct order-payment rows ------------------------------------------------------

def start_dedup_orders(orders: DataFrame, out: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Append each distinct row once, on its first arrival; repeats may come in any later batch."""
    return _start(orders.dropDuplicates(), "append", out, checkpoint, trigger)


def dedup_orders_result(spark: SparkSession, out: str) -> DataFrame:
    """All distinct rows appended by a de-duplicating stream."""
    return appended(spark, out, table_ddl("orders_merged"))


# --- sellers and categories restricted to a range's orders -------------------------------


def seller_performance_result(spark: SparkSession, out: str) -> DataFrame:
    """Current per-seller result of a seller stream's sink."""
    return latest_per_key(spark, out, ["seller_id"], "seller_id string, total_sales bigint, review_score double")


def category_reviews_result(spark: SparkSession, out: str) -> DataFrame:
    """Current per-category result of a category stream's sink."""
    return latest_per_key(spark, out, ["product_category_name"],
                          "product_category_name string, avg_review_score double, total_reviews bigint")
