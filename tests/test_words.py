"""Words of reviews made up for the tests, against a plain count."""

from __future__ import annotations

import datetime as dt


from vitrine.operators.dates import DateRange
from vitrine.operators.words import category_review_words, words_of

AT = dt.datetime(2023, 5, 1)


def test_words_are_runs_of_letters_without_case_and_accents():
    assert words_of("Ótimo, ÓTIMO produto!! 2x chegou_bem não\r\nnão 🎉 ½kg") == sorted(
        ["otimo", "produto", "x", "chegou", "bem", "nao", "kg"])
    assert words_of("") == []


def test_each_review_counts_once_per_category(spark):
    orders = spark.createDataFrame([("a", AT), ("a", AT), ("b", AT), ("c", AT), ("old", dt.datetime(2020, 1, 1))], "order_id string, order_purchase_timestamp timestamp_ntz")
    sales = spark.createDataFrame(
        [("a", "r1", 5.0, "Bom", "bom bom produto"), ("a", "r1", 5.0, "Bom", "bom bom produto"), ("b", "r2", 1.0, None, "BÓM? nao"), ("c", "r3", 3.0, None, "nao"),
         ("c", "r4", None, None, "nao"), ("c", "r5", 2.0, None, "!!"), ("old", "r6", 1.0, None, "bom"), ("c", None, 1.0, None, "bom")],
        "order_id string, review_id string, review_score double, review_comment_title string, review_comment_message string")
    products = spark.createDataFrame([("a", "r1", "toys"), ("a", "r1", "toys"), ("a", "r1", "books"), ("b", "r2", "toys"), ("c", "r3", "toys"), ("b", "r2", "NA")],
                                     "order_id string, review_id string, product_category_name string")
    rows = category_review_words(sales, products, orders, DateRange.of("2023-01-01", "2023-12-31")).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == {
        ("toys", "bom"): (2, 3.0, 1, 3.0), ("toys", "produto"): (1, 5.0, 2, 2.0), ("toys", "nao"): (2, 2.0, 1, 5.0),
        ("books", "bom"): (1, 5.0, 0, None), ("books", "produto"): (1, 5.0, 0, None)}
