"""Streaming reads of the order exports from landing folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.time import micros_between, ntz
from vitrine.schemas import TABLES


def table_ddl(table: str) -> str:
    """The DDL schema of one of the five exports."""
    return ", ".join(f"{c} {t}" for c, t in TABLES[table].items())


def stream_table(spark: SparkSession, table: str, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` from Parquet files arriving under ``landing``.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(table_ddl(table)).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def event_time(ts: Column) -> Column:
    """A zoned timestamp for watermarks holding the wall-clock value of a ``timestamp_ntz``.

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps
    day boundaries and delays independent of the session time zone.
    """
    return F.timestamp_micros(micros_between(ntz("1970-01-01 00:00:00"), ts))
