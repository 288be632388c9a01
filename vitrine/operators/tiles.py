"""Deliveries per tile of a web map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import MICROS_PER_HOUR, micros_between
from vitrine.operators.dates import PURCHASE, DateRange, filter_date_range
from vitrine.operators.delivery import DELIVERED

DEEPEST = 12
EDGE = 85.05  # degrees of latitude; a square web map ends there


def delivery_map(geo_orders: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per zoom level and tile, location rows and mean delivery hours of purchases in the range.

    A tile is the sum of its four tiles at the next zoom.  Rows are therefore
    summed once, per tile of the deepest zoom, and only those sums are carried
    up.  Rows without a point on the map are left out.
    """
    lat, lng = F.radians("lat"), F.col("lng")
    down = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    points = filter_date_range(geo_orders, date_range).select(
        coerce_numeric(F.col("geolocation_lat")).alias("lat"), coerce_numeric(F.col("geolocation_lng")).alias("lng"),
        micros_between(F.col(PURCHASE), F.col(DELIVERED)).alias("micros"))
    deepest = points.where(F.col("lat").between(-EDGE, EDGE) & (lng >= -180) & (lng < 180)).groupBy(
        F.floor(2**DEEPEST * (lng + 180) / 360).cast("int").alias("x"), F.floor(2**DEEPEST * down).cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("micros").alias("delivered"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"))
    up = F.explode(F.array(*[F.struct(F.lit(z).alias("zoom"), F.shiftright("x", DEEPEST - z).alias("tile_x"), F.shiftright("y", DEEPEST - z).alias("tile_y"))
                             for z in range(DEEPEST + 1)]))
    hours = F.sum("micros").cast("double") / F.sum("delivered") / F.lit(float(MICROS_PER_HOUR))
    return deepest.select("*", up.alias("tile")).groupBy("tile.zoom", "tile.tile_x", "tile.tile_y").agg(
        F.when(F.sum("delivered") > 0, hours).alias("delivery_time"), F.sum("rows").alias("total_orders"))


# Reference SQL (DuckDB dialect) for the default range, used to test the operator.
DELIVERY_MAP_SQL = """
WITH bounds AS (
  SELECT CAST(CAST(min(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS lo,
         CAST(CAST(max(order_purchase_timestamp) AS DATE) AS TIMESTAMP) AS hi
  FROM orders_merged),
p AS (
  SELECT CAST(z AS INTEGER) AS zoom, radians(geolocation_lat) AS lat, geolocation_lng AS lng,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us
  FROM geo_orders, bounds, range(13) AS zooms(z)
  WHERE order_purchase_timestamp BETWEEN lo AND hi AND abs(geolocation_lat) <= 85.05 AND geolocation_lng >= -180 AND geolocation_lng < 180)
SELECT zoom, CAST(floor(2 ** zoom * (lng + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(2 ** zoom * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2) AS INTEGER) AS tile_y,
       CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0 AS delivery_time, count(*) AS total_orders
FROM p GROUP BY ALL
"""
