"""Ready-to-run jobs: one function per dashboard query.

Every job takes a session and the folder holding the five order tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  Jobs over a range
of purchases take ``start_date`` and ``end_date``, dates or full timestamps, by
default the dates of :func:`date_bounds`; RFM jobs take ``as_of``, by default
:func:`report_as_of`.
Jobs that write tables put them under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import (companions, conflicts, dates, delivery, facts, features, gazetteer, loyalty, payments, prices, promises, quality,
                               reviews, rfm, segments, tiles, timestamps, words)
from vitrine.operators import orders as order_ops
from vitrine.plans import backfill, checks, incremental, periods, refresh, reports, scoring
from vitrine.plans import overview as overview_plan
from vitrine.plans import publish as publish_plan
from vitrine.schemas import TABLES
from vitrine.session import materialize, work_path
from vitrine.sources import csv_exports
from vitrine.sources.tables import read_table


def _range(spark: SparkSession, folder: str, start_date=None, end_date=None) -> dates.DateRange | None:
    """The given purchase-date range; a missing end is taken from the order table in ``folder``."""
    return dates.resolve_range(read_table(spark, folder, "orders_merged"), start_date, end_date)


def report_as_of() -> _dt.datetime:
    """The as-of instant of scheduled RFM runs: midnight at the start of the run's day.

    A day-aligned instant keeps a day's reruns identical, while interactive
    callers of the operators get the query's start time by default.
    """
    return _dt.datetime.combine(_dt.date.today(), _dt.time())


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest purchase time of the order-payment table (the default range)."""
    return dates.date_bounds(read_table(spark, folder, "orders_merged"))


def filter_date_range(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Order-payment rows purchased within the default range, all columns unchanged."""
    return dates.filter_date_range(read_table(spark, folder, "orders_merged"), _range(spark, folder, start_date, end_date))


def restrict_to_orders(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Item-review rows whose order was bought within the default range, never multiplied."""
    orders = read_table(spark, folder, "orders_merged")
    return order_ops.restrict_to_orders(read_table(spark, folder, "sales_reviews"),
                                        order_ops.kept_orders(orders, _range(spark, folder, start_date, end_date)))


def seller_performance(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per seller, item rows sold and mean review score for orders bought in the default range."""
    orders = read_table(spark, folder, "orders_merged")
    return reviews.seller_performance(read_table(spark, folder, "sales_reviews"), orders, _range(spark, folder, start_date, end_date))


def seller_performance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Seller item rows and mean review score per purchase month of the order."""
    return reviews.seller_performance_monthly(read_table(spark, folder, "sales_reviews"),
                                              read_table(spark, folder, "orders_merged"))


def category_reviews(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per product category, mean review score and scored rows for orders bought in the default range."""
    orders = read_table(spark, folder, "orders_merged")
    return reviews.category_reviews(read_table(spark, folder, "product_reviews"), orders,
                                    _range(spark, folder, start_date, end_date))


def category_reviews_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Category mean review score and scored rows per purchase month of the order."""
    return reviews.category_reviews_monthly(read_table(spark, folder, "product_reviews"),
                                            read_table(spark, folder, "orders_merged"))


def processing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per order-payment row, absolute fractional hours from purchase to approval."""
    return payments.processing_hours(read_table(spark, folder, "orders_merged"))


def payment_processing(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per payment type, mean approval hours and row count within the default range."""
    return payments.payment_processing(read_table(spark, folder, "orders_merged"), _range(spark, folder, start_date, end_date))


def payment_processing_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment type and purchase month, mean approval hours and row count."""
    return payments.payment_processing_monthly(read_table(spark, folder, "orders_merged"))


def delivery_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per location row, signed fractional hours from purchase to delivery."""
    return delivery.delivery_hours(read_table(spark, folder, "geo_orders"))


def _cities(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return delivery.city_delivery(read_table(spark, folder, "geo_orders"), _range(spark, folder, start_date, end_date))


def city_delivery(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per city, mean delivery hours, rows and first known coordinates within the default range."""
    return _cities(spark, folder, start_date, end_date)


def city_coordinates(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per city, first known latitude and longitude in file order, each chosen separately."""
    return delivery.city_coordinates(read_table(spark, folder, "geo_orders"), _range(spark, folder, start_date, end_date))


def fastest_city(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """The city with the lowest mean delivery hours within the default range."""
    return delivery.fastest_city(_cities(spark, folder, start_date, end_date))


def slowest_city(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """The city with the highest mean delivery hours within the default range."""
    return delivery.slowest_city(_cities(spark, folder, start_date, end_date))


def top_fastest_cities(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """The ten cities with the lowest mean delivery hours, ranked."""
    return delivery.top_fastest_cities(_cities(spark, folder, start_date, end_date))


def city_delivery_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and purchase month, mean delivery hours and location rows."""
    return delivery.city_delivery_monthly(read_table(spark, folder, "geo_orders"))


def approx_city_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, approximate median and 90th percentile of delivery hours."""
    return delivery.approx_city_delivery_quantiles(read_table(spark, folder, "geo_orders"))


def rfm_customer_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per customer and purchase month: recency in days, purchase rows and spend."""
    return rfm.rfm_customer_month(read_table(spark, folder, "merged_data"), as_of or report_as_of())


def rfm_monthly(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per purchase month, average recency, frequency and monetary value of its customers."""
    return rfm.rfm_monthly(read_table(spark, folder, "merged_data"), as_of or report_as_of())


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, estimated distinct customers and exact row count."""
    return rfm.approx_distinct_customers_by_month(read_table(spark, folder, "merged_data"))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: purchase rows, priced rows, mean and total price."""
    return features.customer_spend(read_table(spark, folder, "merged_data"))


def customer_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, mean review score over their rows."""
    return features.customer_review_score(read_table(spark, folder, "merged_data"))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, spend measures and mean review score used for segmentation (unimputed)."""
    return features.customer_features(read_table(spark, folder, "merged_data"))


def _stored_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features written once to the checkpoint folder, for jobs that scan them several times."""
    return materialize(features.customer_features(read_table(spark, folder, "merged_data")))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features with each feature's missing values filled by its exact median."""
    return features.impute_median(_stored_customer_features(spark, folder))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Median-imputed, standardised customer features (one z-vector per customer)."""
    return features.prepare_features(_stored_customer_features(spark, folder))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and exact non-null count of each segmentation feature."""
    return features.approx_feature_medians(features.customer_features(read_table(spark, folder, "merged_data")))


# --- composed reports -------------------------------------------------------

def overview_report(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """The overview page for the default range as one (section, key, metric, value) table."""
    orders = read_table(spark, folder, "orders_merged")
    return overview_plan.overview_report(orders, read_table(spark, folder, "sales_reviews"),
                                         read_table(spark, folder, "product_reviews"),
                                         read_table(spark, folder, "geo_orders"), _range(spark, folder, start_date, end_date))


def rfm_report(spark: SparkSession, folder: str, start_date=None, end_date=None, as_of=None) -> DataFrame:
    """Monthly average recency, frequency and monetary value of the default range's customers."""
    return reports.rfm_report(read_table(spark, folder, "merged_data"), _range(spark, folder, start_date, end_date), as_of or report_as_of())


def segmentation_report(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Every customer of the default range with raw features, z-values and k-means segment."""
    return reports.segmentation_report(read_table(spark, folder, "merged_data"), _range(spark, folder, start_date, end_date))


# --- segments ---------------------------------------------------------------

def _z_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    return features.prepare_features(_stored_customer_features(spark, folder), keep=features.FEATURES)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means centres fitted to all customers' z-vectors, with their sizes."""
    z = features.prepare_features(_stored_customer_features(spark, folder))
    return segments.kmeans_fit_frame(spark, z, segments.fit_kmeans(z))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the label of the nearest of the four segment prototypes."""
    return segments.assign_clusters(_z_with_raw(spark, folder), segments.SEGMENT_PROTOTYPES).select(
        "customer_unique_id", "cluster")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per prototype segment, largest first."""
    return segments.cluster_sizes(segments.assign_clusters(_z_with_raw(spark, folder), segments.SEGMENT_PROTOTYPES))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per prototype segment, mean of each raw segmentation feature."""
    return segments.cluster_profiles(segments.assign_clusters(_z_with_raw(spark, folder), segments.SEGMENT_PROTOTYPES))


def cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, purchase rows, mean price and prototype segment, for a scatter view."""
    return segments.cluster_points(segments.assign_clusters(_z_with_raw(spark, folder), segments.SEGMENT_PROTOTYPES))


def feature_statistics(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Fit preprocessing and centres on the default range and save them as a model."""
    model = scoring.fit_model(read_table(spark, folder, "merged_data"), _range(spark, folder, start_date, end_date))
    scoring.save_model(spark, model, _store(spark, "model_feature_statistics", folder))
    return scoring.statistics_frame(spark, model)


def segment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the first half of the history, save, reload and label the second half."""
    merged = read_table(spark, folder, "merged_data")
    fit_range, score_range = scoring.split_range(_range(spark, folder))
    path = _store(spark, "model_segment_scoring", folder)
    scoring.save_model(spark, scoring.fit_model(merged, fit_range, segments.SEGMENT_PROTOTYPES), path)
    return scoring.score(merged, score_range, scoring.load_model(spark, path))


# --- input checks -------------------------------------------------------------

def _five_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in TABLES}


def purchase_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Classify purchase text and write the invalid rows to the quarantine folder."""
    merged = read_table(spark, folder, "merged_data")
    checks.write_purchase_quarantine(merged, _store(spark, "quarantine_purchase_time", folder))
    return quality.purchase_time_parse(merged)


def source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route the five tables' rows to cleaned copies and a quarantine; rows per table and reason."""
    return checks.quarantine_sources(spark, _five_tables(spark, folder), _store(spark, "quarantine_sources", folder))


def dedupe_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write copies of the five tables without repeated rows; rows in, out and repeated per table."""
    return checks.dedupe_tables(spark, _five_tables(spark, folder), _store(spark, "deduplicated", folder))


def missing_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null and missing-token counts of every text column of the five tables."""
    return checks.missing_token_report(_five_tables(spark, folder))


def timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose approval or delivery time precedes the purchase time."""
    return quality.timeline_anomalies(read_table(spark, folder, "orders_merged"))


# --- persisted results ---------------------------------------------------------

STORE_LAYOUT = "layout-3"


def _store(spark: SparkSession, kind: str, folder: str) -> str:
    """A store under the checkpoint folder, one per source folder so different inputs never mix.

    The layout version is part of the path, so a store written in an older
    layout is never resumed by a job expecting a newer one.
    """
    return work_path(spark, "stores", STORE_LAYOUT, kind, hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])


def dashboard_publish(spark: SparkSession, folder: str, start_date=None, end_date=None, as_of=None) -> DataFrame:
    """Compute both dashboard pages for the default range and publish the nine tables."""
    tables = _five_tables(spark, folder)
    return publish_plan.dashboard_publish(spark, tables, _range(spark, folder, start_date, end_date), as_of or report_as_of(),
                   _store(spark, "dashboard", folder))


def overview_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly overview partitions for every month of the history (pending months only)."""
    tables = _five_tables(spark, folder)
    bounds = _range(spark, folder)
    if bounds is None:
        return spark.createDataFrame([], "month timestamp_ntz, section string, key string, metric string, value double")
    return backfill.overview_backfill(spark, tables, _store(spark, "overview_backfill", folder), bounds.start,
                                      bounds.end)


def customer_features_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the new and changed daily batches of the customer-item table to the feature store."""
    return incremental.customer_features_upsert(spark, read_table(spark, folder, "merged_data"),
                                                _store(spark, "customer_features", folder))


def rfm_month_partitions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Keep a month-partitioned customer-month RFM store current, recomputing changed months."""
    return incremental.rfm_month_partitions(spark, read_table(spark, folder, "merged_data"),
                                            _store(spark, "rfm_months", folder), as_of or report_as_of())


# --- per-row time columns -------------------------------------------------------

def try_parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-item rows with their purchase text parsed leniently."""
    return timestamps.try_parse_timestamp(read_table(spark, folder, "merged_data"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-item rows with their purchase text parsed strictly (malformed text fails)."""
    return timestamps.parse_timestamp(read_table(spark, folder, "merged_data"))


def purchase_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Order-payment rows with the day start and month start of their purchase time."""
    return timestamps.purchase_buckets(read_table(spark, folder, "orders_merged"))


def customer_recency(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per customer, latest valid purchase and whole days from it to the run's as-of instant."""
    return rfm.customer_recency(read_table(spark, folder, "merged_data"), as_of or report_as_of())


# --- delivery promises ------------------------------------------------------------

def late_deliveries_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, orders delivered after their promised date and their share."""
    return promises.late_deliveries_monthly(read_table(spark, folder, "orders_merged"))


def seller_shipping_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, items handed to the carrier after the shipping limit and the mean delay."""
    return promises.seller_shipping_delays(read_table(spark, folder, "sales_reviews"),
                                           read_table(spark, folder, "orders_merged"))


def late_deliveries_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state and purchase month, orders delivered late and their share."""
    return promises.late_deliveries_by_state(read_table(spark, folder, "orders_merged"),
                                             read_table(spark, folder, "merged_data"))


def review_answer_hours_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per review month, reviews, answered reviews and mean hours from creation to answer."""
    return reviews.review_answer_hours_monthly(read_table(spark, folder, "sales_reviews"))


def category_price_bands(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per product category, item price quartiles and freight as a share of price for orders bought in the range."""
    return prices.category_price_bands(read_table(spark, folder, "sales_reviews"),
                                       read_table(spark, folder, "product_reviews"),
                                       read_table(spark, folder, "orders_merged"),
                                       _range(spark, folder, start_date, end_date))


def installment_profile(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per payment type and installment count, payment rows and mean payment value in the default range."""
    return payments.installment_profile(read_table(spark, folder, "orders_merged"), _range(spark, folder, start_date, end_date))


# --- orders and customers -----------------------------------------------------------

def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its true item, freight, payment and review figures, however often the exports repeat them."""
    return facts.order_facts(*(read_table(spark, folder, name) for name in ("orders_merged", "sales_reviews", "merged_data")))


def review_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly delivery time, delay, order size, price and freight each move the review score."""
    return facts.review_drivers(order_facts(spark, folder))


def rfm_scores(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Every customer of the range, scored from 1 to 5 on recency, frequency and monetary value."""
    return loyalty.rfm_scores(reports.rows_in_range(read_table(spark, folder, "merged_data"), _range(spark, folder, start_date, end_date)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase, the customers who bought again in each later month and what they spent."""
    return loyalty.cohort_retention(rfm.rfm_customer_month(read_table(spark, folder, "merged_data")))


def segment_count_scan(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """The range's customers in two to ten segments, each clustering rated, to choose the number of segments."""
    rows = reports.rows_in_range(read_table(spark, folder, "merged_data"), _range(spark, folder, start_date, end_date))
    return segments.rate_clusterings(features.prepare_features(materialize(features.customer_features(rows))))


def city_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Per real city, whatever its spelling: orders, delivery time and coordinates."""
    return gazetteer.city_gazetteer(read_table(spark, folder, "geo_orders").drop("row_seq"))


# --- two periods ---------------------------------------------------------------------

def overview_change(spark: SparkSession, folder: str, start_date=None, end_date=None, previous_start=None, previous_end=None) -> DataFrame:
    """The overview's figures of one purchase period beside those of another; by default the last two months."""
    tables = [read_table(spark, folder, name) for name in ("orders_merged", "sales_reviews", "product_reviews", "geo_orders")]
    return periods.overview_change(*tables, periods.resolve_periods(
        tables[0], periods.MONTH, (start_date, end_date), (previous_start, previous_end)))


def segment_migration(spark: SparkSession, folder: str, start_date=None, end_date=None, previous_start=None, previous_end=None) -> DataFrame:
    """How customers moved between segments from one purchase period to another; by default the last two years."""
    both = periods.resolve_periods(read_table(spark, folder, "orders_merged"), periods.YEAR, (start_date, end_date), (previous_start, previous_end))
    return periods.segment_migration(read_table(spark, folder, "merged_data"), both, _store(spark, "model_segment_migration", folder))


# --- maps, words and conflicts ---------------------------------------------------------

def delivery_map(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Delivery times and location rows per map tile at every zoom level, for purchases in the range."""
    return tiles.delivery_map(read_table(spark, folder, "geo_orders"), _range(spark, folder, start_date, end_date))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the ten others that most of its buyers also bought."""
    return companions.bought_together(read_table(spark, folder, "merged_data"))


def category_review_words(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Per product category, how reviews that use a word score against the category's other written reviews."""
    return words.category_review_words(*(read_table(spark, folder, name) for name in ("sales_reviews", "product_reviews", "orders_merged")),
                                       _range(spark, folder, start_date, end_date))


def export_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every order and field on which the five exports disagree."""
    return conflicts.export_conflicts(_five_tables(spark, folder))


OVERVIEW_EXPORTS = ("orders_merged", "sales_reviews", "product_reviews", "geo_orders")


def overview_refresh(spark: SparkSession, folder: str, first_month=None, last_month=None) -> DataFrame:
    """Refresh the stored monthly overviews from the CSV exports ``<folder>/<table>.csv``.

    Months are given as a date or text like ``2023-05``; by default all months with purchases.
    """
    tables = csv_exports.load_csv_exports(spark, {name: f"{folder.rstrip('/')}/{name}.csv" for name in OVERVIEW_EXPORTS}, tables=OVERVIEW_EXPORTS)
    tables = {name: materialize(table) for name, table in tables.items()}
    bounds = dates.date_bounds(tables["orders_merged"]).first()
    first, last = (_dt.date.fromisoformat(f"{given}"[:7] + "-01") if given else own and own.date()
                   for given, own in ((first_month, bounds["min_date"]), (last_month, bounds["max_date"])))
    store = _store(spark, "overview_refresh", folder)
    return refresh.overview_refresh(spark, tables, store, first or _dt.date.max, last or _dt.date.min)
