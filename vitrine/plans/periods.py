"""Comparing two purchase periods: the overview's figures side by side, and customers' moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import exact_sum
from vitrine.operators import delivery, features, payments, reviews, segments
from vitrine.operators.dates import PURCHASE, DateRange, date_bounds
from vitrine.operators.features import CUSTOMER
from vitrine.plans import scoring
from vitrine.plans.overview import SECTION_LAYOUT, stack_section
from vitrine.plans.reports import rows_in_range

#: What a caller gets who names no periods: the last one of this kind in the history, and the one before it.
MONTH, YEAR = 1, 12


def whole_period(day: dt.date, months: int, back: int = 0) -> DateRange:
    """The calendar month or year of ``day``, or the one ``back`` periods before, to its last instant."""
    first = (day.year * 12 + day.month - 1) // months * months - back * months
    start, end = (dt.datetime(m // 12, m % 12 + 1, 1) for m in (first, first + months))
    return DateRange.of(start, end - dt.timedelta(microseconds=1))


def resolve_periods(orders_merged: DataFrame, months: int, current: tuple, previous: tuple) -> tuple[DateRange, DateRange] | None:
    """Both periods as given, each as (first instant, last instant); one that is not given is the default.

    A period with only one end is an error.  Returns ``None`` when a default is
    needed and the table has no purchase.
    """
    for given in (current, previous):
        if (given[0] is None) != (given[1] is None):
            raise ValueError("a period needs both its first and its last instant")
    if None not in (*current, *previous):
        return DateRange.of(*current), DateRange.of(*previous)
    latest = date_bounds(orders_merged).first()["max_date"]
    if latest is None:
        return None
    return tuple(whole_period(latest.date(), months, back) if given[0] is None else DateRange.of(*given)
                 for back, given in enumerate((current, previous)))


def _in_periods(df: DataFrame, current: DateRange, previous: DateRange) -> DataFrame:
    """Rows bought in either period, once for each that holds them, named by ``period``."""
    inside = {name: own.contains(F.col(PURCHASE)) for name, own in (("current", current), ("previous", previous))}
    named = F.array_compact(F.array(*[F.when(cond, name) for name, cond in inside.items()]))
    return df.where(inside["current"] | inside["previous"]).withColumn("period", F.explode(named))


def overview_change(orders_merged: DataFrame, sales_reviews: DataFrame, product_reviews: DataFrame, geo_orders: DataFrame,
                    periods: tuple[DateRange, DateRange] | None) -> DataFrame:
    """The overview's seller, payment, category and city figures in both periods, and the ratio of the two.

    Each table is read once for both periods, which may overlap.  A figure that
    one period lacks is null there.
    """
    current, previous = periods or (DateRange.of("1970-01-02", "1970-01-01"),) * 2  # no purchases: nothing lies in either
    orders = _in_periods(orders_merged, current, previous)
    kept = orders.select(F.col("order_id").alias("kept"), "period").distinct()
    of_kept = lambda rows: rows.join(kept, rows["order_id"].eqNullSafe(kept["kept"]))
    tables = {
        "seller": reviews.seller_metrics(of_kept(sales_reviews), "period"),
        "payment": payments.payment_metrics(orders, "period"),
        "category": reviews.category_metrics(of_kept(product_reviews), "period"),
        "city": delivery.delivery_metrics(_in_periods(geo_orders, current, previous), "period", coordinates=False),
    }
    found = None
    for section, table in tables.items():
        key, metrics = SECTION_LAYOUT[section]
        for period in ("current", "previous"):
            own = stack_section(table.where(F.col("period") == period), section, key, [m for m in metrics if m in table.columns])
            own = own.select("section", "key", "metric", *(F.when(F.lit(period == p), F.col("value")).alias(p) for p in ("current", "previous")))
            found = own if found is None else found.unionByName(own)
    ratio = F.when(F.col("previous") != 0, F.col("current") / F.col("previous"))
    return found.groupBy("section", "key", "metric").agg(F.max("current").alias("current"), F.max("previous").alias("previous")).withColumn("ratio", ratio)


def segment_migration(merged: DataFrame, periods: tuple[DateRange, DateRange] | None, path: str,
                      centres=segments.SEGMENT_PROTOTYPES) -> DataFrame:
    """Customers by their segment in the previous and the current period (-1: no purchase in it), with what they spent.

    One model, fitted on the previous period and saved under ``path``, labels both.
    """
    spark = merged.sparkSession
    current, previous = periods or (None, None)
    scoring.save_model(spark, scoring.fit_model(merged, previous, centres), path)
    model = scoring.load_model(spark, path)
    both = None
    for period, own in (("from", previous), ("to", current)):
        z = features.prepare_features(features.customer_features(rows_in_range(merged, own)), model.stats, keep=("total_spending",))
        found = segments.assign_clusters(z, model.centres).select(CUSTOMER, "cluster", "total_spending", F.lit(period).alias("period"))
        both = found if both is None else both.unionByName(found)
    label = lambda period: F.coalesce(F.max(F.when(F.col("period") == period, F.col("cluster"))), F.lit(-1)).alias(f"{period}_cluster")
    spent = lambda period: F.coalesce(F.max(F.when(F.col("period") == period, F.col("total_spending"))), F.lit(0.0)).alias(f"{period}_spending")
    moves = both.groupBy(CUSTOMER).agg(label("from"), label("to"), spent("from"), spent("to")).groupBy("from_cluster", "to_cluster").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum(F.col("from_spending")).alias("previous_spending"),
        exact_sum(F.col("to_spending")).alias("current_spending"))
    whole = F.sum("customers").over(Window.partitionBy("from_cluster"))
    return moves.select("from_cluster", "to_cluster", "customers", (F.col("customers") / whole).alias("share"), "previous_spending", "current_spending")
