"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import remove_own, work_path

#: Spark's setting for the bytes of rows given to a Python worker at once, and what is enough for texts.
BATCH_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Give texts to Python a few megabytes at a time, unless the session asks for less.

    Batches of 10,000 documents are held several times over outside Spark's heap:
    by the executor, and by each of its Python workers.
    """
    before = spark.conf.get(BATCH_KEY)
    size = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before))
    if 0 < size <= BATCH_BYTES:
        yield
        return
    spark.conf.set(BATCH_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the stored rows.

    Later passes read the stored columns they need, and a lost executor costs a
    read instead of the work before it.
    """
    path = work_path(df.sparkSession, "llm", uuid4().hex)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.stored_in = path
    return stored


def release(*tables: DataFrame) -> None:
    """Delete tables made by :func:`store` that no unfinished result reads any more.

    Spark deletes the shuffle files of finished work only once its driver has
    collected the objects that stand for them, so that is asked for too.
    """
    for table in tables:
        remove_own(table.sparkSession, table.stored_in)
    tables[0].sparkSession.sparkContext._jvm.System.gc()
