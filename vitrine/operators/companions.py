"""Products bought by the same customers, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

BOUGHT_TOGETHER_SQL = """
WITH purchases AS (
    SELECT DISTINCT customer_unique_id, product_id FROM merged_data WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL),
products AS (SELECT product_id, count(*) AS buyers FROM purchases GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_buyers
    FROM purchases a JOIN purchases b ON a.customer_unique_id = b.customer_unique_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
    SELECT pairs.*, p.buyers, c.buyers AS companion_buyers,
           row_number() OVER (PARTITION BY pairs.product_id ORDER BY common_buyers DESC, c.buyers, companion_id) AS rank
    FROM pairs JOIN products p ON p.product_id = pairs.product_id JOIN products c ON c.product_id = companion_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, buyers, companion_buyers, common_buyers,
       CAST(common_buyers * (SELECT count(DISTINCT customer_unique_id) FROM purchases) AS DOUBLE) / (buyers * companion_buyers) AS lift
FROM ranked WHERE rank <= 10
"""


def bought_together(merged_data: DataFrame, companions: int = 10) -> DataFrame:
    """For every product the others that most of its buyers also bought: most common buyers first, then the rarer, then by id.

    Repeated purchases count once; rows without a customer or a product don't
    count.  Products with exactly the same buyers have the same companions, so
    they are compared as one: a customer who alone bought thousands of products
    adds a single entry to the comparison instead of a pair for each two of them.
    Buyers are taken as the same if their number and two 64-bit checksums agree.
    """
    purchases = merged_data.select("customer_unique_id", "product_id").dropna().distinct()
    checksum = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "customer_unique_id"))
    audiences = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), checksum(1).alias("x"), checksum(2).alias("y"))
    bought = materialize(purchases.join(audiences.select("product_id", F.struct("buyers", "x", "y").alias("audience")), "product_id"))
    customers = bought.agg(F.count_distinct("customer_unique_id"))
    products = bought.select("product_id", "audience").distinct()
    baskets = bought.select("customer_unique_id", "audience").distinct()
    common = baskets.join(baskets.withColumnRenamed("audience", "other"), "customer_unique_id").groupBy("audience", "other").agg(
        F.count(F.lit(1)).alias("common_buyers"))

    # a product is among its own audience's companions until the last step, hence one more
    first = lambda df, key, *order: df.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(
        F.col("place") <= companions + 1)
    offered = first(products, "audience", "product_id").select(F.col("audience").alias("other"), F.col("product_id").alias("companion_id"))
    best = first(common.join(offered, "other"), "audience", F.desc("common_buyers"), "other.buyers", "companion_id")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy("place"))
    buyers, companion_buyers = F.col("audience.buyers"), F.col("other.buyers")
    return products.join(best, "audience").where("product_id <> companion_id").withColumn("rank", rank).where(F.col("rank") <= companions).select(
        "product_id", "rank", "companion_id", buyers.alias("buyers"), companion_buyers.alias("companion_buyers"), "common_buyers",
        (F.col("common_buyers") * customers.scalar() / (buyers * companion_buyers)).alias("lift"))
