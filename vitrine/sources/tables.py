"""Parquet tables of the order exports, bound by column name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import TABLES


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; the message names all of them."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"table {table} is missing column(s): {', '.join(self.missing)}")


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every absent column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def table_path(folder: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one export from ``folder``; Catalyst prunes the columns a job does not use."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Read several exports from ``folder``, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}
