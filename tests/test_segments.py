"""k-means segmentation on separable customer groups, and nearest-centre labels.

The customers and prices are made up: four groups whose members differ only slightly.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.operators import features
from vitrine.operators.dates import DateRange


def separable_rows():
    rows = []
    for b, size in enumerate([40, 30, 20, 10]):
        for i in range(size):
            for r in range(1 + 3 * b):
                rows.append((f"o{b}_{i}_{r}", f"c{b}_{i}", "2018-01-10 10:00:00",
                             10.0 * (b + 1) ** 2 + 0.1 * (i % 5), float(5 - b)))
    return rows


@pytest.fixture
def merged(spark):
    return spark.createDataFrame(
        separable_rows(), "order_id string, customer_unique_id string, order_purchase_timestamp string, "
                          "price double, review_score double").repartition(4)


def _z_rows(spark, vectors):
    return spark.createDataFrame([(f"c{i}", *v) for i, v in enumerate(vectors)],
                                 "customer_unique_id string, " + ", ".join(f"{z} double" for z in features.Z_FEATURES))


def _check_partition(rows, k=4):
    """Every cluster non-empty, each row nearest its own cluster mean (ties to the smaller label),
    labels ascending by mean z-vector; returns the means."""
    import numpy as np
    z = np.array([[r[c] for c in features.Z_FEATURES] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    assert sorted(set(labels.tolist())) == list(range(k))
    means = np.array([z[labels == c].mean(axis=0) for c in range(k)])
    assert [tuple(m) for m in means] == sorted(tuple(m) for m in means)
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()
    return means


def test_segmentation_report_partition_properties(spark):
    from tests.conftest import data_dir
    from vitrine import jobs
    rows = jobs.segmentation_report(spark, data_dir("sf0.01")).collect()
    assert len({r["customer_unique_id"] for r in rows}) == len(rows)
    _check_partition(rows)


def test_constant_feature_with_a_missing_value_scores_zero(spark):
    from vitrine.operators.features import prepare_features
    rows = [(f"c{k}", 1, 1, 19.99 if k else None, float(k), 4.0) for k in range(12)]
    frame = spark.createDataFrame(rows, "customer_unique_id string, transaction_count bigint, unique_product_count bigint, "
                                        "avg_order_value double, total_spending double, avg_review_score double")
    assert {r["z_avg_order_value"] for r in prepare_features(frame).collect()} == {0.0}


def test_nan_prices_count_as_missing(spark):
    from pyspark.sql import functions as F
    from vitrine.functions.money import exact_mean, exact_sum
    frame = spark.createDataFrame([(float("nan"),), (10.0,), (None,)], "price double")
    assert tuple(frame.agg(exact_mean(F.col("price")), exact_sum(F.col("price"))).first()) == (10.0, 10.0)
