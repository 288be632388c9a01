"""Saved segmentation models: fit preprocessing once, score later ranges without refitting.

A model is one small table, one row per feature: the fill median, mean and
population deviation fitted on a range's customers, the number of those
customers, and each centre's coordinate for that feature.  It is written in
a single Spark job, so a reader finds either the whole model or none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import features as feats
from vitrine.operators import segments
from vitrine.operators.dates import DateRange
from vitrine.operators.rfm import parsed_rows_sql
from vitrine.plans.reports import rows_in_range
from vitrine.session import materialize

STATISTICS_COLUMNS = ["feature", "median", "mean", "std_pop", "customers"]


@dataclass(frozen=True)
class SegmentationModel:
    stats: feats.FeatureStats
    centres: tuple


def fit_model(merged: DataFrame, fit_range: DateRange | None, centres=None, k: int = 4, seed: int = 42) -> SegmentationModel:
    """Fit the preprocessing on the range's customers; fit ``k`` centres unless given."""
    features = materialize(feats.customer_features(rows_in_range(merged, fit_range)))
    stats = feats.fit_feature_stats(features)
    if centres is None:
        centres = segments.fit_kmeans(feats.prepare_features(features, stats), k=k, seed=seed)
    return SegmentationModel(stats, tuple(tuple(float(v) for v in c) for c in centres))


def statistics_frame(spark: SparkSession, model: SegmentationModel) -> DataFrame:
    """The model's fitted statistics as a table, one row per feature."""
    return feats.feature_statistics_frame(spark, model.stats)


def save_model(spark: SparkSession, model: SegmentationModel, path: str) -> None:
    """Write the model (statistics and centres) as one small Parquet table."""
    rows = []
    for i, f in enumerate(feats.FEATURES):
        rows.append((f, float(model.stats.medians[f]), model.stats.means[f], model.stats.stds[f],
                     int(model.stats.customers), [float(c[i]) for c in model.centres]))
    spark.createDataFrame(rows, "feature string, median double, mean double, std_pop double, customers bigint, "
                                "centre array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> SegmentationModel:
    """Read a model written by :func:`save_model`."""
    rows = {r["feature"]: r for r in spark.read.parquet(path).collect()}
    missing = [f for f in feats.FEATURES if f not in rows]
    if missing:
        raise ValueError(f"segmentation model at {path} lacks feature(s): {', '.join(missing)}")
    stats = feats.FeatureStats({f: rows[f]["median"] for f in feats.FEATURES},
                               {f: rows[f]["mean"] for f in feats.FEATURES},
                               {f: rows[f]["std_pop"] for f in feats.FEATURES},
                               int(rows[feats.FEATURES[0]]["customers"]))
    k = len(rows[feats.FEATURES[0]]["centre"])
    centres = tuple(tuple(rows[f]["centre"][j] for f in feats.FEATURES) for j in range(k))
    return SegmentationModel(stats, centres)


def score(merged: DataFrame, score_range: DateRange | None, model: SegmentationModel) -> DataFrame:
    """Label the score range's customers with a saved model: saved medians, means, deviations and centres."""
    features = feats.customer_features(rows_in_range(merged, score_range))
    z = feats.prepare_features(features, model.stats)
    return segments.assign_clusters(z, model.centres).select("customer_unique_id", *feats.Z_FEATURES, "cluster")


def split_range(bounds: DateRange) -> tuple[DateRange, DateRange]:
    """Split a range at its middle date: the first half fits, the second half is scored."""
    import datetime as dt
    middle = bounds.start + dt.timedelta(days=(bounds.end - bounds.start).days // 2)
    return DateRange(bounds.start, middle), DateRange(middle + dt.timedelta(days=1), bounds.end)




def _range_features_sql(where: str) -> str:
    return feats.customer_features_sql(f"({parsed_rows_sql(where, strict=True)})")


_LO = "(SELECT CAST(min(order_purchase_timestamp) AS DATE) FROM orders_merged)"
_HI = "(SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM orders_merged)"
_MID = f"({_LO} + CAST(({_HI} - {_LO}) // 2 AS INTEGER))"

# Reference SQL (DuckDB dialect): statistics over the default range.
FEATURE_STATISTICS_SQL = feats.feature_statistics_sql(
    _range_features_sql(f"ts BETWEEN CAST({_LO} AS TIMESTAMP) AND CAST({_HI} AS TIMESTAMP)"))


def _segment_scoring_sql() -> str:
    fit = _range_features_sql(f"ts BETWEEN CAST({_LO} AS TIMESTAMP) AND CAST({_MID} AS TIMESTAMP)")
    score = _range_features_sql(f"ts BETWEEN CAST({_MID} + 1 AS TIMESTAMP) AND CAST({_HI} AS TIMESTAMP)")
    fill = ", ".join(f"coalesce(median({f}), 0.0) AS m_{f}" for f in feats.FEATURES)
    imputed = ", ".join(f"coalesce(CAST(fit.{f} AS DOUBLE), m.m_{f}) AS i_{f}" for f in feats.FEATURES)
    stats = ", ".join(f"avg(i_{f}) AS a_{f}, stddev_pop(i_{f}) AS s_{f}" for f in feats.FEATURES)
    zs = ", ".join(
        f"CASE WHEN s.s_{f} = 0 OR s.s_{f} IS NULL THEN 0.0 "
        f"ELSE round((coalesce(CAST(sc.{f} AS DOUBLE), m.m_{f}) - s.a_{f}) / s.s_{f}, 9) END AS z_{f}"
        for f in feats.FEATURES)
    z_sql = f"""
WITH fit AS ({fit}), m AS (SELECT {fill} FROM fit),
i AS (SELECT {imputed} FROM fit, m), s AS (SELECT {stats} FROM i), sc AS ({score})
SELECT sc.customer_unique_id, {zs} FROM sc, m, s
"""
    return (f"SELECT customer_unique_id, {', '.join(feats.Z_FEATURES)}, cluster "
            f"FROM ({segments.labelled_sql(z_sql)})")


SEGMENT_SCORING_SQL = _segment_scoring_sql()
