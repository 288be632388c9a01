"""Month-partitioned storage of the exports, so date ranges prune whole folders.

A table written with :func:`write_by_purchase_month` carries a
``purchase_month`` partition column (the first day of the purchase month).
The range filters of :mod:`vitrine.operators.dates` add a predicate on it,
which Spark turns into partition pruning: a one-month report over years of
history lists and reads one month's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.time import parse_purchase_lenient

PARTITION = "purchase_month"
PURCHASE = "order_purchase_timestamp"


def purchase_month(df: DataFrame) -> F.Column:
    """First day of the purchase month; purchase text is parsed leniently (unparseable text: null)."""
    ts = F.col(PURCHASE)
    if dict(df.dtypes).get(PURCHASE) == "string":
        ts = parse_purchase_lenient(ts)
    return F.trunc(ts.cast("date"), "month")


def write_by_purchase_month(df: DataFrame, path: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by purchase month, replacing the months it contains.

    No shuffle: every task sorts its own rows by month and writes one file
    per month it holds (split at ``max_rows_per_file``), so a month with a
    large share of the data is written by all the tasks that hold it rather
    than by one.
    """
    (df.withColumn(PARTITION, purchase_month(df)).sortWithinPartitions(PARTITION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(PARTITION).parquet(path))
