"""Order facts, review drivers, customer scores and cohorts on small tables worked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.conftest import frame, rows_of
from vitrine.operators.facts import DRIVERS, order_facts, review_drivers
from vitrine.operators.loyalty import cohort_retention, rfm_scores
from vitrine.operators.rfm import rfm_customer_month, with_purchase_time

ORDERS = """order_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date,payment_sequential,payment_value
a,delivered,2023-01-01 10:00:00,2023-01-03 10:00:00,2023-01-05 00:00:00,1,30.0
a,delivered,2023-01-01 10:00:00,2023-01-03 10:00:00,2023-01-05 00:00:00,2,12.5
a,delivered,2023-01-01 10:00:00,2023-01-03 10:00:00,2023-01-05 00:00:00,2,
b,created,2023-01-02 10:00:00,,2023-01-09 00:00:00,,
"""
ORDERS_DDL = ("order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
              "order_estimated_delivery_date timestamp_ntz, payment_sequential bigint, payment_value double")
SALES = """order_id,order_item_id,price,freight_value,review_id,review_score
a,1,10.0,1.5,r1,5
a,1,10.0,1.5,r2,2
a,2,25.0,,r1,5
a,2,25.0,4.0,r2,
c,1,99.0,9.0,r9,1
"""
SALES_DDL = "order_id string, order_item_id bigint, price double, freight_value double, review_id string, review_score double"


def test_each_item_payment_and_review_counts_once(spark):
    orders, sales = frame(spark, ORDERS, ORDERS_DDL), frame(spark, SALES, SALES_DDL)
    merged = spark.createDataFrame([("a", "ann"), ("a", None), ("a", "ann")], "order_id string, customer_unique_id string")
    found = rows_of(order_facts(orders, sales, merged))
    at = lambda day, hour=10: dt.datetime(2023, 1, day, hour)
    assert found == [("a", "ann", "delivered", at(1), at(3), at(5, 0), 2, 2, 2, 35.0, 5.5, 42.5, 3.5, 2.0),
                     ("b", None, "created", at(2), None, at(9, 0), 0, 0, 0, 0.0, 0.0, 0.0, None, 0.0)]
    again = order_facts(*(df.union(df).union(df) for df in (orders, sales, merged)))
    assert rows_of(again) == found


FACTS = "purchased_at timestamp_ntz, delivered_at timestamp_ntz, promised_at timestamp_ntz, items bigint, price_total double, freight_total double, review_score double"


def facts_of(n, seed, freight):
    rng, start = random.Random(seed), dt.datetime(2023, 1, 1)
    rows = []
    for _ in range(n):
        bought = start + dt.timedelta(minutes=rng.randrange(90_000))
        price = round(rng.uniform(1, 300), 2)
        rows.append((bought, bought + dt.timedelta(hours=rng.randrange(10, 900)), bought + dt.timedelta(days=rng.randrange(5, 30)),
                     rng.randrange(1, 5), price, freight(price, rng), float(rng.randrange(1, 6))))
    return rows


@pytest.mark.parametrize("freight", [lambda price, rng: rng.uniform(0, 40), lambda price, rng: 7.5, lambda price, rng: 2 * price + 1])
def test_coefficients_equal_a_direct_least_squares_solution(spark, freight):
    rows = facts_of(300, 3, freight)
    x = np.array([[(d - b).total_seconds() / 86_400, (d - p).total_seconds() / 86_400, n, price, f] for b, d, p, n, price, f, _ in rows])
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0)
    y = np.array([row[-1] for row in rows])
    wanted = np.linalg.lstsq(z, y - y.mean(), rcond=1e-9)[0]
    unusable = [(rows[0][0], None, *rows[0][2:]), (*rows[0][:-1], None)]
    found = {r.feature: r for r in review_drivers(spark.createDataFrame(rows + unusable, FACTS)).collect()}
    assert list(found) == list(DRIVERS) and {r.orders for r in found.values()} == {300}
    for k, name in enumerate(DRIVERS):
        assert [found[name].mean, found[name].std_pop, found[name].coefficient] == pytest.approx([x[:, k].mean(), std[k], wanted[k]], abs=1e-6)


def test_no_reviewed_delivery_has_no_drivers(spark):
    assert review_drivers(spark.createDataFrame([], FACTS)).count() == 0


MERGED = "customer_unique_id string, order_purchase_timestamp string, order_id string, price double"


@pytest.mark.parametrize("customers", [1, 4, 7])
def test_scores_count_the_customers_who_do_worse(spark, customers):
    rng = random.Random(customers)
    rows = [(f"c{k}", f"2023-01-{rng.choice((1, 1, 1, 2, 9)):02} 10:00:00", "o", rng.choice((None, 0.0, 5.0, 5.0, float(k))))
            for k in range(customers) for _ in range(rng.choice((1, 1, 1, 4)))]
    rows += [(None, "2023-01-01 10:00:00", "o", 1.0), ("late", None, "o", 1.0)]
    found = rfm_scores(with_purchase_time(spark.createDataFrame(rows, MERGED))).collect()
    assert len(found) == customers
    for value, score in (("last_purchase", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        values = sorted(row[value] for row in found)
        assert all(row[score] == 1 + 5 * values.index(row[value]) // customers for row in found)


def test_cohorts_account_for_every_customer_and_all_spend(spark):
    rng = random.Random(2)
    rows = [(f"c{rng.randrange(40)}", f"20{rng.randrange(21, 24)}-{rng.randrange(1, 13):02}-28 10:00:00", "o", float(rng.randrange(9))) for _ in range(300)]
    months = rfm_customer_month(spark.createDataFrame(rows, MERGED))
    found = cohort_retention(months).collect()
    starts = [row for row in found if row.months_since == 0]
    assert all(row.customers == row.cohort_size and row.retention == 1.0 for row in starts)
    assert sum(row.customers for row in starts) == len({row[0] for row in rows})
    assert sum(row.monetary for row in found) == sum(row[3] for row in rows)
    first = {c: min(row[1][:7] for row in rows if row[0] == c) for c, *_ in rows}
    for row in found:
        month = row.cohort.year * 12 + row.cohort.month - 1 + row.months_since
        came = {c for c, time, *_ in rows if first[c] == f"{row.cohort:%Y-%m}" and time[:7] == f"{month // 12}-{month % 12 + 1:02}"}
        assert row.customers == len(came) > 0
