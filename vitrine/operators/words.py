"""What customers of a product category praise or complain about, word by word."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vitrine.functions.numeric import coerce_numeric
from vitrine.operators.dates import DateRange
from vitrine.operators.orders import kept_orders, restrict_to_orders
from vitrine.operators.reviews import known_category


def words_of(text: str) -> list[str]:
    """The distinct words of a text: unbroken runs of letters, in lower case and without accents."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    return sorted(set("".join(c if c.isalpha() else " " for c in bare.lower()).split()))


@F.pandas_udf(ArrayType(StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(words_of)


def category_review_words(sales_reviews: DataFrame, product_reviews: DataFrame, orders_merged: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Per category and word: reviews that use it and their mean score, beside the category's other written reviews.

    A review counts once however often the exports repeat it, and belongs to
    every category that it names.  The other reviews' figures are the
    category's totals less the word's own, so no review meets another.
    """
    known = lambda column: F.max(column).alias(column)
    reviews = (restrict_to_orders(sales_reviews, kept_orders(orders_merged, date_range)).where("review_id is not null").groupBy("order_id", "review_id")
               .agg(F.max(coerce_numeric(F.col("review_score"))).alias("score"), known("review_comment_title"), known("review_comment_message"))
               .where("score is not null")
               .select("order_id", "review_id", "score", _words(F.concat_ws(" ", "review_comment_title", "review_comment_message")).alias("words"))
               .where("size(words) > 0"))
    categories = known_category(product_reviews).select("order_id", "review_id", "product_category_name").distinct()
    written = reviews.join(categories, ["order_id", "review_id"])
    score = F.sum(F.col("score").cast("decimal(22,6)"))
    totals = written.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("all_reviews"), score.alias("all_scores"))
    used = written.select("product_category_name", "score", F.explode("words").alias("word")).groupBy("product_category_name", "word").agg(
        F.count(F.lit(1)).alias("reviews"), score.alias("scores"))
    others = F.col("all_reviews") - F.col("reviews")
    return used.join(totals, "product_category_name").select(
        "product_category_name", "word", "reviews", (F.col("scores").cast("double") / F.col("reviews")).alias("review_score"),
        others.alias("other_reviews"), F.when(others > 0, (F.col("all_scores") - F.col("scores")).cast("double") / others).alias("other_score"))
