"""Customer features for segmentation, their imputation and standardisation.

Features per customer (``customer_unique_id``): ``transaction_count`` (rows),
``avg_order_value`` (mean row price), ``total_spending`` (price sum) and
``avg_review_score``.  ``unique_product_count`` counts priced rows and is
reported but not clustered on.

Missing features are filled with the exact median over all customers, then
each feature is standardised by its mean and population standard deviation
(constant features become 0).  The statistics are a handful of numbers; they
are computed with distributed aggregates and applied as literals, so the
per-customer work is a pure projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_mean, exact_sum
from vitrine.functions.numeric import coerce_numeric
from vitrine.operators.selection import exact_medians

CUSTOMER = "customer_unique_id"
# z-scores, fitted means and deviations and segment means are reported to
# this many decimals: their floating-point sums depend on the order rows are
# added in, so only the digits that every partitioning agrees on are kept.
REPORTED_DECIMALS = 9
FEATURES = ("transaction_count", "avg_order_value", "total_spending", "avg_review_score")
Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)


def _spend_aggs():
    return [F.count("order_id").alias("transaction_count"), F.count(coerce_numeric(F.col("price"))).alias("unique_product_count"),
            exact_mean(F.col("price")).alias("avg_order_value"), exact_sum(F.col("price")).alias("total_spending")]


def customer_spend(merged: DataFrame) -> DataFrame:
    """Per customer: purchase rows, priced rows, mean and total price."""
    return merged.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*_spend_aggs())


def customer_review_score(merged: DataFrame) -> DataFrame:
    """Per customer, the mean of the non-null review scores over their rows."""
    return merged.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.avg("review_score").alias("avg_review_score"))


def customer_features(merged: DataFrame) -> DataFrame:
    """Spend measures and mean review score per customer, unimputed, in one aggregate.

    An input without a ``review_score`` column gives 0.0 for every customer.
    """
    review = F.avg("review_score") if "review_score" in merged.columns else F.lit(0.0)
    return merged.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        *_spend_aggs(), review.cast("double").alias("avg_review_score"))


@dataclass(frozen=True)
class FeatureStats:
    """Fitted preprocessing: per-feature median (fill value), mean and population deviation."""

    medians: dict
    means: dict
    stds: dict
    customers: int

    def rows(self) -> list[tuple]:
        return [(f, self.medians[f], self.means[f], self.stds[f], self.customers) for f in FEATURES]


def feature_medians(features: DataFrame, only_with_nulls: bool = False) -> dict[str, float]:
    """Exact median of each feature over the customers; 0.0 for an all-null feature.

    With ``only_with_nulls`` the median is skipped for features without
    nulls, whose fill value is never used.
    """
    columns = list(FEATURES)
    if only_with_nulls:
        row = features.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).first()
        columns = [f for f in FEATURES if row[f] > 0]
    found = {}
    if columns:
        found, _ = exact_medians(features.select(*[F.col(f).cast("double").alias(f) for f in columns]), columns)
    return {f: (found.get(f) if found.get(f) is not None else 0.0) for f in FEATURES}


def impute(features: DataFrame, medians: dict) -> DataFrame:
    """Replace each feature's nulls with its fill value; features become double."""
    return features.select(CUSTOMER, *[
        F.coalesce(F.col(f).cast("double"), F.lit(float(medians[f]))).alias(f) for f in FEATURES])


def impute_median(features: DataFrame) -> DataFrame:
    """Fill each feature's nulls with its exact median over all customers."""
    return impute(features, feature_medians(features, only_with_nulls=True))


def fit_feature_stats(features: DataFrame) -> FeatureStats:
    """Fit medians on raw features, then mean and population deviation of the imputed values.

    One pass yields, per feature, the non-null count, mean and population
    variance (Spark's stable moment aggregates) next to the first median
    pivots.  Imputation adds ``n - count`` copies of the median, whose
    effect on mean and variance is exact by the pairwise combination of
    moments (Chan et al.), so no second pass over the imputed values is needed.
    """
    values = features.select(*[F.col(f).cast("double").alias(f) for f in FEATURES])
    extra = [F.count(F.lit(1)).alias("_rows")]
    for f in FEATURES:
        extra += [F.count(f).alias(f"_count_{f}"), F.avg(f).alias(f"_mean_{f}"), F.var_pop(f).alias(f"_var_{f}"),
                  F.min(f).alias(f"_min_{f}"), F.max(f).alias(f"_max_{f}")]
    found, row = exact_medians(values, list(FEATURES), tuple(extra))
    n = int(row["_rows"])
    medians, means, stds = {}, {}, {}
    for f in FEATURES:
        median = found[f] if found[f] is not None else 0.0
        medians[f] = median
        n_a = int(row[f"_count_{f}"])
        if n == 0:
            means[f], stds[f] = None, None
            continue
        if not n_a or row[f"_min_{f}"] == row[f"_max_{f}"] == median:
            means[f], stds[f] = median, 0.0  # constant; moments would carry rounding noise
            continue
        mean_a = row[f"_mean_{f}"]
        m2_a = row[f"_var_{f}"] * n_a
        n_b = n - n_a
        delta = median - mean_a
        means[f] = mean_a + delta * n_b / n
        m2 = m2_a + delta * delta * n_a * n_b / n
        stds[f] = (max(m2, 0.0) / n) ** 0.5
    return FeatureStats(medians, means, stds, n)


def z_columns(stats: FeatureStats) -> list:
    """``z_*`` columns from raw features: fill with the median, then (x - mean) / std.

    A feature whose deviation is 0 (or undefined) gives 0.0.
    """
    zs = []
    for f in FEATURES:
        x = F.coalesce(F.col(f).cast("double"), F.lit(float(stats.medians[f])))
        mean, std = stats.means[f], stats.stds[f]
        if mean is None or std is None or std == 0.0:
            zs.append(F.lit(0.0).alias(f"z_{f}"))
        else:
            zs.append(F.round((x - F.lit(float(mean))) / F.lit(float(std)), REPORTED_DECIMALS).alias(f"z_{f}"))
    return zs


def prepare_features(features: DataFrame, stats: FeatureStats | None = None, keep: tuple = ()) -> DataFrame:
    """Median-imputed, standardised features: one z-vector per customer.

    ``stats`` defaults to statistics fitted on ``features`` themselves;
    passing saved statistics scores new customers without refitting.  Raw
    columns named in ``keep`` are carried along, so later summaries of raw
    features need no join back to the customers.
    """
    stats = stats or fit_feature_stats(features)
    return features.select(CUSTOMER, *keep, *z_columns(stats))


def feature_statistics_frame(spark, stats: FeatureStats) -> DataFrame:
    """The fitted statistics as a table, mean and deviation to :data:`REPORTED_DECIMALS` places."""
    frame = spark.createDataFrame(
        stats.rows(), "feature string, median double, mean double, std_pop double, customers bigint")
    return frame.select("feature", "median", F.round("mean", REPORTED_DECIMALS).alias("mean"),
                        F.round("std_pop", REPORTED_DECIMALS).alias("std_pop"), "customers")


def approx_feature_medians(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (a value that occurs, rank error <= count / accuracy) and exact count per feature."""
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"{f}_m"), F.count(x).alias(f"{f}_n")]
    wide = features.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f"{f}_m"), F.lit(0.0)).alias("median"),
                 F.col(f"{f}_n").alias("count")) for f in FEATURES])).alias("s")).select("s.*")


def customer_features_sql(source: str = "merged_data") -> str:
    """Reference SQL (DuckDB dialect) for :func:`customer_features` over ``source``."""
    return f"""
SELECT customer_unique_id,
       count(order_id) AS transaction_count,
       count(price) AS unique_product_count,
       CAST(sum(CAST(price AS DECIMAL(22,6))) AS DOUBLE) / count(price) AS avg_order_value,
       coalesce(CAST(sum(CAST(price AS DECIMAL(22,6))) AS DOUBLE), 0.0) AS total_spending,
       sum(review_score) / count(review_score) AS avg_review_score
FROM {source} WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""


CUSTOMER_FEATURES_SQL = customer_features_sql()

CUSTOMER_SPEND_SQL = f"""
SELECT customer_unique_id, transaction_count, unique_product_count, avg_order_value, total_spending
FROM ({CUSTOMER_FEATURES_SQL})
"""

CUSTOMER_REVIEW_SCORE_SQL = f"SELECT customer_unique_id, avg_review_score FROM ({CUSTOMER_FEATURES_SQL})"


def imputed_features_sql(features_sql: str) -> str:
    """Reference SQL: exact-median imputation over the rows of ``features_sql``."""
    fill = ", ".join(f"coalesce(median({f}), 0.0) AS m_{f}" for f in FEATURES)
    cols = ", ".join(f"coalesce(CAST(f.{f} AS DOUBLE), m.m_{f}) AS {f}" for f in FEATURES)
    return f"""
WITH f AS ({features_sql}), m AS (SELECT {fill} FROM f)
SELECT f.customer_unique_id, {cols} FROM f, m
"""


def z_features_sql(features_sql: str) -> str:
    """Reference SQL: raw features and their standardised imputed values (``z_*``) per customer."""
    fill = ", ".join(f"coalesce(median({f}), 0.0) AS m_{f}" for f in FEATURES)
    imputed = ", ".join(f"coalesce(CAST(f.{f} AS DOUBLE), m.m_{f}) AS i_{f}" for f in FEATURES)
    stats = ", ".join(f"avg(i_{f}) AS a_{f}, stddev_pop(i_{f}) AS s_{f}" for f in FEATURES)
    zs = ", ".join(
        f"CASE WHEN s.s_{f} = 0 OR s.s_{f} IS NULL THEN 0.0 ELSE round((i.i_{f} - s.a_{f}) / s.s_{f}, 9) END AS z_{f}"
        for f in FEATURES)
    raw = ", ".join(f"i.{f}" for f in FEATURES)
    return f"""
WITH f AS ({features_sql}), m AS (SELECT {fill} FROM f),
i AS (SELECT f.*, {imputed} FROM f, m), s AS (SELECT {stats} FROM i)
SELECT i.customer_unique_id, {raw}, {zs} FROM i, s
"""


def feature_statistics_sql(features_sql: str) -> str:
    """Reference SQL: per feature, fill median, mean and population deviation of the imputed values."""
    parts = []
    for f in FEATURES:
        parts.append(f"""
SELECT '{f}' AS feature, coalesce(median({f}), 0.0) AS median,
       round(avg(coalesce(CAST({f} AS DOUBLE), (SELECT coalesce(median({f}), 0.0) FROM f))), 9) AS mean,
       round(stddev_pop(coalesce(CAST({f} AS DOUBLE), (SELECT coalesce(median({f}), 0.0) FROM f))), 9) AS std_pop,
       count(*) AS customers
FROM f""")
    return f"WITH f AS ({features_sql})" + "\nUNION ALL".join(parts)


IMPUTE_MEDIAN_SQL = imputed_features_sql(CUSTOMER_FEATURES_SQL)
Z_FEATURES_SQL = z_features_sql(CUSTOMER_FEATURES_SQL)
PREPARE_FEATURES_SQL = ("SELECT customer_unique_id, " + ", ".join(Z_FEATURES) + f" FROM ({Z_FEATURES_SQL})")
