"""Idempotent sinks for micro-batches.

Each micro-batch is written to its own partition ``batch_id=<n>`` with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own earlier attempt instead of adding to it.

* An *upsert log* receives the changed keys of an update-mode aggregation;
  the current table is, per key, the row of the highest batch.  Compaction
  writes that table as a snapshot, after which reads skip older batches.
* An *append log* receives rows to be appended exactly once; the table is the
  union of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import list_dir, path_exists


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Newest complete compaction snapshot of an upsert log: (last batch, folder)."""
    done = []
    for name in list_dir(spark, f"{path}_snapshots"):
        if name.startswith("through=") and path_exists(spark, f"{path}_snapshots/{name}/_SUCCESS"):
            done.append((int(name.split("=", 1)[1]), f"{path}_snapshots/{name}"))
    return max(done) if done else None


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current rows of an upsert log: for each key, the row written by the newest batch.

    When the log has been compacted, the newest snapshot stands for every
    batch up to its own, and only later batches are read (the ``batch_id``
    predicate prunes the older partitions).
    """
    order = spark.createDataFrame([], schema).columns
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    snap = _snapshot(spark, path)
    if snap is not None:
        through, folder = snap
        base = spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(through).cast("long"))
        log = base.unionByName(log.where(F.col("batch_id") > F.lit(through)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*order)


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> int | None:
    """Write the current rows of an upsert log as a snapshot; returns the last batch it covers.

    Snapshots are write-once folders named after their last batch, so a
    stopped compaction leaves no complete snapshot and readers keep using the
    previous one.
    """
    if not path_exists(spark, path):
        return None
    last = spark.read.schema(schema + ", batch_id bigint").parquet(path).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    snap = _snapshot(spark, path)
    if snap is not None and snap[0] >= last:
        return snap[0]
    current = latest_per_key(spark, path, keys, schema)
    current.write.mode("overwrite").parquet(f"{path}_snapshots/through={last}")
    return int(last)


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an append log, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")
