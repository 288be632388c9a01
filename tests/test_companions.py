"""Products bought together, on made-up purchases, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from vitrine.operators.companions import bought_together


def test_companions_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    rows = [(f"c{draw.randrange(40)}", f"p{int(draw.paretovariate(0.6)) % 50}") for _ in range(300)]
    rows += [("collector", f"only{k}") for k in range(30)] + [("collector", "p1"), ("x", "alone"), (None, "p1"), ("c1", None)]
    buyers = defaultdict(set)
    for customer, product in rows:
        if customer and product:
            buyers[product].add(customer)
    customers = len(set().union(*buyers.values()))
    expected = set()
    for product, own in buyers.items():
        found = sorted((-len(own & other), len(other), name) for name, other in buyers.items() if name != product and own & other)
        expected.update((product, rank, name, len(own), n, -c, -c * customers / (len(own) * n)) for rank, (c, n, name) in enumerate(found[:10], 1))
    table = spark.createDataFrame(rows + rows[:50], "customer_unique_id string, product_id string")
    result = bought_together(table).collect()
    assert len(result) == len(expected) and {tuple(r) for r in result} == expected
    assert bought_together(table.limit(0)).count() == 0
