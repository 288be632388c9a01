"""Incrementally maintained tables: customer features from daily batches and RFM by month.

Customer features are kept as one table of additive sums per customer (rows,
priced rows, exact price and score sums).  The same sums are kept for every
applied daily batch, so a batch that changed or vanished can be taken back out.

The customer-month RFM table is stored partitioned by month.  A cheap pass
fingerprints each month's input rows; only months whose fingerprint (or the
``as_of``) changed are recomputed, and dynamic partition overwrite replaces
exactly those partitions.
"""

from __future__ import annotations

import datetime as _dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY_TYPE
from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import month_start
from vitrine.operators import rfm
from vitrine.operators.dates import MONTH_PARTITION
from vitrine.operators.features import CUSTOMER
from vitrine.plans import manifest
from vitrine.session import path_exists

STATE_SUM = "decimal(38,6)"
NULL_BATCH = "none"
COUNTS, SUMS = ("seen", "rows", "priced", "scored"), ("price_sum", "score_sum")
STATE_SCHEMA = f"{CUSTOMER} string, " + ", ".join([f"{c} bigint" for c in COUNTS] + [f"{c} {STATE_SUM}" for c in SUMS])


# --- customer features from daily batches ---------------------------------------

def batch_day(merged: DataFrame) -> DataFrame:
    """Customer-item rows with ``_batch``: the calendar date of the leniently parsed purchase time."""
    return rfm.with_purchase_time(merged).withColumn("_batch", F.col("_purchase_ts").cast("date"))


def _sums(rows: DataFrame) -> DataFrame:
    """Additive state of every customer in each batch of ``rows``."""
    price = coerce_numeric(F.col("price"))
    score = coerce_numeric(F.col("review_score")) if "review_score" in rows.columns else F.lit(None).cast("double")
    exact = lambda value: F.coalesce(F.sum(value.cast(MONEY_TYPE)), F.lit(0)).cast(STATE_SUM)
    return rows.groupBy("_batch", CUSTOMER).agg(
        F.count(F.lit(1)).alias("seen"), F.count("order_id").alias("rows"), F.count(price).alias("priced"), F.count(score).alias("scored"),
        exact(price).alias("price_sum"), exact(score).alias("score_sum"))


def features_from_state(state: DataFrame, has_review: bool) -> DataFrame:
    """Customer features (as :func:`vitrine.operators.features.customer_features`) from the state."""
    mean = lambda total, count: F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))
    return state.select(
        CUSTOMER, F.col("rows").alias("transaction_count"), F.col("priced").alias("unique_product_count"),
        mean("price_sum", "priced").alias("avg_order_value"), F.col("price_sum").cast("double").alias("total_spending"),
        (mean("score_sum", "scored") if has_review else F.lit(0.0)).alias("avg_review_score"))


def customer_features_upsert(spark: SparkSession, merged: DataFrame, store: str) -> DataFrame:
    """Bring the stored customer table up to date with the daily batches of ``merged`` and return its features.

    A batch is the rows of one purchase date, or those without a purchase time.
    New batches are added to the customers' sums.  One whose rows changed adds
    its new sums less those it had before, and one that ``merged`` no longer
    holds is taken out; customers without rows go.  A run reads the rows of
    new and changed batches only, beside one pass that finds them.

    A run writes its tables to new folders and then one marker that names them
    and the batches they hold.  A stopped run leaves no marker and counts for
    nothing; a repeated one finds nothing to do.  Folders of earlier runs stay.
    """
    has_review = "review_score" in merged.columns
    used = [c for c in (CUSTOMER, "order_id", "price", "review_score") if c in merged.columns]
    rows = batch_day(merged).where(F.col(CUSTOMER).isNotNull()).select(
        *used, F.coalesce(F.col("_batch").cast("string"), F.lit(NULL_BATCH)).alias("_batch"))
    current = manifest.fingerprints(rows, F.col("_batch"), used)
    applied = manifest.read(spark, f"{store}/_manifest")  # batch -> fingerprint@run; the customer table's run under ""
    latest = applied.pop("", None)
    held = {batch: mark.split("@") for batch, mark in applied.items()}
    stale = sorted(batch for batch, mark in current.items() if batch not in held or held[batch][0] != mark)
    gone = [(run, batch) for batch, (_, run) in held.items() if batch in stale or batch not in current]
    if stale or gone or latest is None:
        run = uuid4().hex
        (_sums(rows.where(F.col("_batch").isin(stale)) if held else rows).withColumn("run", F.lit(run))
         .write.parquet(f"{store}/batches/{run}"))
        changes = _stored_batches(spark, store, [run])
        if gone:
            old = _stored_batches(spark, store, sorted({own for own, _ in gone})).where(F.concat_ws("@", "run", "_batch").isin(
                ["@".join(pair) for pair in gone]))
            changes = changes.unionByName(old.select(CUSTOMER, "_batch", "run", *((-F.col(c)).cast(old.schema[c].dataType).alias(c) for c in COUNTS + SUMS)))
        changes = changes.select(CUSTOMER, *COUNTS, *SUMS)
        if latest is not None:
            changes = changes.unionByName(_stored_customers(spark, store, latest))
        (changes.groupBy(CUSTOMER).agg(*(F.sum(c).cast("bigint").alias(c) for c in COUNTS), *(F.sum(c).cast(STATE_SUM).alias(c) for c in SUMS))
         .where("seen > 0").write.parquet(f"{store}/customers/{run}"))
        kept = {batch: applied[batch] for batch in held if batch in current and batch not in stale}
        manifest.write(spark, f"{store}/_manifest", kept | {batch: f"{current[batch]}@{run}" for batch in stale} | {"": run})
        latest = run
    return features_from_state(_stored_customers(spark, store, latest), has_review)


def _stored_batches(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(f"_batch string, {STATE_SCHEMA}, run string").parquet(*(f"{store}/batches/{run}" for run in runs))


def _stored_customers(spark: SparkSession, store: str, run: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(f"{store}/customers/{run}")


# --- customer-month RFM by month partition --------------------------------------

RFM_STORE_SCHEMA = "customer_unique_id string, recency bigint, frequency bigint, monetary double, month date"


def rfm_month_partitions(spark: SparkSession, merged: DataFrame, store: str, as_of,
                         rerun: list[_dt.date] = ()) -> DataFrame:
    """Keep ``store`` equal to the customer-month RFM table for ``as_of``, partitioned by month.

    Months whose input fingerprint or ``as_of`` changed since they were
    written (or listed in ``rerun``) are recomputed in one pass; other
    partitions are untouched.  Returns the stored table restricted to the
    months that still have input.
    """
    rows = rfm.with_purchase_time(merged).where(F.col("_purchase_ts").isNotNull())
    used = [CUSTOMER, "order_id", "_purchase_ts", "price"]
    months = manifest.fingerprints(rows, month_start(F.col("_purchase_ts")).cast("date"), used)
    current = {m.isoformat(): f"{mark}|{as_of}" for m, mark in months.items()}

    def write(names: list[str]) -> None:
        stale = [F.lit(_dt.date.fromisoformat(m)) for m in names]
        # month-partitioned input: read only the stale months' folders
        source = merged.where(F.col(MONTH_PARTITION).isin(*stale)) if MONTH_PARTITION in merged.columns else merged
        table = rfm.rfm_customer_month(source, as_of).withColumn("month", F.col("month").cast("date"))
        (table.where(F.col("month").isin(*stale)).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/data"))

    manifest.update(spark, f"{store}/_manifest", current, write, {_dt.date(m.year, m.month, 1).isoformat() for m in rerun})
    if not path_exists(spark, f"{store}/data"):
        return spark.createDataFrame([], "month timestamp_ntz, customer_unique_id string, recency bigint, "
                                         "frequency bigint, monetary double")
    # a month whose input has gone keeps its old partition on disk but is not part of the table
    stored = spark.read.schema(RFM_STORE_SCHEMA).parquet(f"{store}/data").where(
        F.col("month").isin(*[F.lit(m) for m in sorted(months)]) if months else F.lit(False))
    return stored.select(F.col("month").cast("timestamp_ntz").alias("month"), CUSTOMER, "recency", "frequency",
                         "monetary")


