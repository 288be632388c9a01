"""Delivery speed per city.

City names are compared exactly as typed (case, accents and padding make
different cities); null, empty and missing-token names are dropped.  The
first known coordinates are taken in file order (``row_seq``, where the export
has it), latitude and longitude each on their own, with an aggregate that combines map-side so one
hot city never gathers its rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.missing import is_missing_text, sql_token_list
from vitrine.functions.time import MICROS_PER_HOUR, micros_between, month_start, sum_hours_mean
from vitrine.operators.dates import PURCHASE, DateRange, filter_date_range

CITY = "geolocation_city"
DELIVERED = "order_delivered_customer_date"
_MICROS = "_delivery_micros"
CITY_COLUMNS = [CITY, "delivery_time", "total_orders", "geolocation_lat", "geolocation_lng"]


def _with_delivery_micros(geo: DataFrame) -> DataFrame:
    return geo.withColumn(_MICROS, micros_between(F.col(PURCHASE), F.col(DELIVERED)))


def known_city(geo: DataFrame) -> DataFrame:
    """Location rows with a real city name."""
    city = F.col(CITY)
    return geo.where(city.isNotNull() & ~is_missing_text(city))


def delivery_hours(geo_orders: DataFrame) -> DataFrame:
    """Per location row, signed fractional hours from purchase to delivery."""
    position = [c for c in ("row_seq",) if c in geo_orders.columns]  # not every export has one
    return _with_delivery_micros(geo_orders).select(
        *position, "order_id", (F.col(_MICROS) / F.lit(float(MICROS_PER_HOUR))).alias("delivery_time"))


def _first_coordinates(geo: DataFrame) -> list[F.Column]:
    """First known latitude and longitude, each on its own, in file order.

    Exports without ``row_seq`` are taken in order of purchase time, order id,
    latitude and longitude.
    """
    points = ["geolocation_lat", "geolocation_lng"]
    place = F.col("row_seq") if "row_seq" in geo.columns else F.struct(PURCHASE, "order_id", *points)
    return [F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in points]


def delivery_metrics(geo: DataFrame, *keys: str, coordinates: bool = True) -> DataFrame:
    """Per city (and extra keys): mean delivery hours, row count and first coordinates."""
    aggs = [sum_hours_mean(F.col(_MICROS)).alias("delivery_time"), F.count(F.lit(1)).alias("total_orders")]
    if coordinates:
        aggs += _first_coordinates(geo)
    return _with_delivery_micros(known_city(geo)).groupBy(*keys, CITY).agg(*aggs)


def city_delivery(geo_orders: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per city, mean delivery hours, rows and first coordinates for purchases in the range."""
    return delivery_metrics(filter_date_range(geo_orders, date_range)).select(*CITY_COLUMNS)


def city_coordinates(geo_orders: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per city, the first known latitude and longitude in file order, each chosen separately."""
    return (
        known_city(filter_date_range(geo_orders, date_range))
        .groupBy(CITY)
        .agg(*_first_coordinates(geo_orders))
    )


def fastest_city(cities: DataFrame) -> DataFrame:
    """The city row with the lowest non-null mean delivery time (ties: smallest name)."""
    return cities.where(F.col("delivery_time").isNotNull()).orderBy(
        F.col("delivery_time").asc(), F.col(CITY).asc()).limit(1)


def slowest_city(cities: DataFrame) -> DataFrame:
    """The city row with the highest non-null mean delivery time (ties: smallest name)."""
    return cities.where(F.col("delivery_time").isNotNull()).orderBy(
        F.col("delivery_time").desc(), F.col(CITY).asc()).limit(1)


def top_fastest_cities(cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest cities, nulls last, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no global sort happens; the rank is numbered on the k rows left.
    """
    order = [F.col("delivery_time").asc_nulls_last(), F.col(CITY).asc()]
    top = cities.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *CITY_COLUMNS)


def city_delivery_monthly(geo_orders: DataFrame) -> DataFrame:
    """Mean delivery hours and location rows per city and purchase month."""
    rows = geo_orders.withColumn("month", month_start(F.col(PURCHASE)))
    return delivery_metrics(rows, "month", coordinates=False).select(
        "month", CITY, "delivery_time", "total_orders")


def city_delivery_daily(geo_orders: DataFrame) -> DataFrame:
    """Mean delivery hours and location rows per city and purchase day."""
    rows = geo_orders.withColumn("day", F.col(PURCHASE).cast("date"))
    return delivery_metrics(rows, "day", coordinates=False).select("day", CITY, "delivery_time", "total_orders")


# Quantiles read from each city's sketch, in steps of half a percent.
SKETCH_STEPS = 200


def approx_city_delivery_quantiles(geo_orders: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per city, approximate median and 90th percentile of delivery hours.

    Quantile sketches merge map-side, so a hot city is summarised in pieces and
    its rank error is at most ``deliveries / accuracy`` and one.  A city with few
    deliveries gets the value at the whole rank nearest to the quantile.
    """
    hours = F.col(_MICROS) / F.lit(float(MICROS_PER_HOUR))
    n = F.col("deliveries")

    def value(quantile: float) -> F.Column:
        rank = F.greatest(F.round(quantile * n), F.lit(1))
        step = F.when(n > SKETCH_STEPS // 2, round(quantile * SKETCH_STEPS)).otherwise(F.ceil((rank - 0.5) / n * SKETCH_STEPS))
        return F.when(n > 0, F.get("_sketch", step.cast("int") - 1))

    return (
        _with_delivery_micros(known_city(geo_orders))
        .groupBy(CITY)
        .agg(F.count(F.col(_MICROS)).alias("deliveries"),
             F.percentile_approx(hours, [k / SKETCH_STEPS for k in range(1, SKETCH_STEPS + 1)], accuracy).alias("_sketch"))
        .select(CITY, "deliveries", value(0.5).alias("p50_hours"), value(0.9).alias("p90_hours"))
    )


# Reference SQL (DuckDB dialect) for the default range, used to test the operators.
_RANGE_CITY_ROWS = """
WITH bounds AS (
  SELECT CAST(CAST(min(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS hi
  FROM orders_merged),
rows AS (
  SELECT g.*, epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us
  FROM geo_orders g, bounds b
  WHERE g.order_purchase_timestamp BETWEEN b.lo AND b.hi
    AND geolocation_city IS NOT NULL AND geolocation_city NOT IN ({tokens})),
cities AS (
  SELECT geolocation_city,
         CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0 AS delivery_time,
         count(*) AS total_orders,
         arg_min(geolocation_lat, row_seq) FILTER (WHERE geolocation_lat IS NOT NULL) AS geolocation_lat,
         arg_min(geolocation_lng, row_seq) FILTER (WHERE geolocation_lng IS NOT NULL) AS geolocation_lng
  FROM rows GROUP BY geolocation_city)
""".replace("{tokens}", sql_token_list())

CITY_DELIVERY_SQL = _RANGE_CITY_ROWS + "SELECT * FROM cities"

CITY_COORDINATES_SQL = _RANGE_CITY_ROWS + "SELECT geolocation_city, geolocation_lat, geolocation_lng FROM cities"

FASTEST_CITY_SQL = _RANGE_CITY_ROWS + """
SELECT * FROM cities WHERE delivery_time IS NOT NULL
ORDER BY delivery_time ASC, geolocation_city ASC LIMIT 1
"""

SLOWEST_CITY_SQL = _RANGE_CITY_ROWS + """
SELECT * FROM cities WHERE delivery_time IS NOT NULL
ORDER BY delivery_time DESC, geolocation_city ASC LIMIT 1
"""

TOP_FASTEST_CITIES_SQL = _RANGE_CITY_ROWS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delivery_time ASC NULLS LAST, geolocation_city ASC) AS INTEGER) AS rank,
         geolocation_city, delivery_time, total_orders, geolocation_lat, geolocation_lng
  FROM cities) WHERE rank <= 10
"""

DELIVERY_HOURS_SQL = """
SELECT row_seq, order_id,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3600000000.0 AS delivery_time
FROM geo_orders
"""

CITY_DELIVERY_MONTHLY_SQL = """
WITH rows AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, geolocation_city,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us
  FROM geo_orders
  WHERE geolocation_city IS NOT NULL AND geolocation_city NOT IN ({tokens}))
SELECT month, geolocation_city,
       CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0 AS delivery_time,
       count(*) AS total_orders
FROM rows GROUP BY month, geolocation_city
""".replace("{tokens}", sql_token_list())
