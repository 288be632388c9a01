"""One entry per real city, whatever case, accents and padding its name was typed with."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.missing import sql_token_list
from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import MICROS_PER_HOUR, micros_between
from vitrine.operators.dates import PURCHASE
from vitrine.operators.delivery import CITY, DELIVERED, known_city

STATE = "geolocation_state"


def fold_name(name: str) -> str:
    """The name in lower case without accents, its white space single spaces."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return " ".join(bare.lower().split())


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def _first_known(column: str) -> F.Column:
    """The first known value in order of purchase time, order, latitude and longitude, unknown ones last."""
    place = F.struct(PURCHASE, "order_id", F.col("lat").isNull(), "lat", F.col("lng").isNull(), "lng")
    return F.min(F.when(F.col(column).isNotNull(), F.struct(place.alias("place"), F.col(column).alias("value")))).alias(column)


def city_gazetteer(geo_orders: DataFrame) -> DataFrame:
    """Per state and folded city name: its usual spelling, spellings, orders, mean delivery hours and first coordinates.

    Needs no row position.  Only the distinct spellings pass through Python;
    rows are summed per spelling before spellings are united.
    """
    rows = known_city(geo_orders).select(
        STATE, CITY, "order_id", PURCHASE, micros_between(F.col(PURCHASE), F.col(DELIVERED)).alias("micros"),
        coerce_numeric(F.col("geolocation_lat")).alias("lat"), coerce_numeric(F.col("geolocation_lng")).alias("lng"))
    keys = rows.select(CITY).distinct().select(CITY, _folded(CITY).alias("city_key")).where("city_key <> ''")
    spellings = rows.groupBy(STATE, CITY).agg(
        F.count(F.lit(1)).alias("n"), F.count("micros").alias("delivered"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"),
        _first_known("lat"), _first_known("lng"))
    cities = spellings.join(keys, CITY).groupBy(STATE, "city_key").agg(
        F.min(F.struct(-F.col("n"), CITY))[CITY].alias("city_name"), F.count(F.lit(1)).alias("spellings"),
        F.sum("delivered").alias("delivered"), F.sum("micros").cast("double").alias("micros"), F.min("lat").alias("lat"), F.min("lng").alias("lng"))
    orders = rows.select(STATE, CITY, "order_id").distinct().join(keys, CITY).groupBy(STATE, "city_key").agg(
        F.count_distinct("order_id").alias("orders"))
    same = cities[STATE].eqNullSafe(orders[STATE]) & (cities["city_key"] == orders["city_key"])
    return cities.join(orders, same).select(
        cities[STATE], cities["city_key"], "city_name", "spellings", "orders",
        F.when(F.col("delivered") > 0, F.col("micros") / F.col("delivered") / F.lit(float(MICROS_PER_HOUR))).alias("delivery_time"),
        F.col("lat.value").alias("geolocation_lat"), F.col("lng.value").alias("geolocation_lng"))


# Reference SQL (DuckDB dialect), used to test the operator.
CITY_GAZETTEER_SQL = """
WITH rows AS (
  SELECT *, trim(regexp_replace(lower(strip_accents(geolocation_city)), '\\s+', ' ', 'g')) AS city_key,
         epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
         CASE WHEN NOT isnan(geolocation_lat) THEN geolocation_lat END AS lat, CASE WHEN NOT isnan(geolocation_lng) THEN geolocation_lng END AS lng
  FROM geo_orders WHERE geolocation_city IS NOT NULL AND geolocation_city NOT IN ({tokens})),
named AS (
  SELECT geolocation_state, city_key, geolocation_city,
         row_number() OVER (PARTITION BY geolocation_state, city_key ORDER BY count(*) DESC, geolocation_city) AS place
  FROM rows WHERE city_key <> '' GROUP BY geolocation_state, city_key, geolocation_city)
SELECT geolocation_state, city_key, max(geolocation_city) FILTER (WHERE place = 1) AS city_name, max(place) AS spellings, orders, delivery_time,
       geolocation_lat, geolocation_lng
FROM named JOIN (
  SELECT geolocation_state, city_key, count(DISTINCT order_id) AS orders, CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0 AS delivery_time,
         first(lat ORDER BY order_purchase_timestamp, order_id, lat NULLS LAST, lng NULLS LAST) FILTER (WHERE lat IS NOT NULL) AS geolocation_lat,
         first(lng ORDER BY order_purchase_timestamp, order_id, lat NULLS LAST, lng NULLS LAST) FILTER (WHERE lng IS NOT NULL) AS geolocation_lng
  FROM rows GROUP BY ALL) USING (geolocation_state, city_key)
GROUP BY ALL
""".replace("{tokens}", sql_token_list())
