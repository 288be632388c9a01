"""Orders on which the joined exports disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.missing import null_if_missing, sql_token_list
from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import parse_purchase_lenient
from vitrine.operators.dates import PURCHASE
from vitrine.operators.rfm import LENIENT_PURCHASE_SQL
from vitrine.schemas import TABLES


def shared_fields() -> dict[str, list[str]]:
    """Columns that several exports have, each with those exports in alphabetical order; ``order_id`` aside."""
    holders = {}
    for table in sorted(TABLES):
        for column in TABLES[table]:
            holders.setdefault(column, []).append(table)
    return {column: tables for column, tables in holders.items() if len(tables) > 1 and column != "order_id"}


def _known(table: str, column: str) -> Column:
    """The value as text, equal for equal values of any export; missing values are null."""
    value, kind = F.col(column), TABLES[table][column]
    if column == PURCHASE and kind == "string":
        return parse_purchase_lenient(value).cast("string")
    if kind == "double":
        return (coerce_numeric(value) + F.lit(0.0)).cast("string")  # 0.0 and -0.0 are one value
    return null_if_missing(value) if kind == "string" else value.cast("string")


def export_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per order and field, how many values the exports hold, how many they share, and which exports lack one.

    Every export marks the values it holds with its own bit.  Values are first
    made distinct per order and field, so repeated rows cost nothing later on.
    """
    fields, bit = shared_fields(), {table: 1 << k for k, table in enumerate(sorted(TABLES))}
    held = []
    for table, df in tables.items():
        own = [F.struct(F.lit(f).alias("field"), _known(table, f).alias("value")) for f, holders in fields.items() if table in holders]
        held.append(df.select("order_id", F.explode(F.array(*own)).alias("v")).select("order_id", "v.field", "v.value", F.lit(bit[table]).alias("held"))
                    .where("value is not null"))
    everyone = F.coalesce(*[F.when(F.col("field") == f, sum(bit[t] for t in holders)) for f, holders in fields.items()])
    values = reduce(DataFrame.unionByName, held).groupBy("order_id", "field", "value").agg(F.bit_or("held").alias("held"))
    lacks = everyone.bitwiseXOR(F.col("held"))
    found = values.groupBy("order_id", "field").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_if(lacks == 0).alias("shared_values"), F.bit_or(lacks).alias("lacks"))
    names = F.concat_ws(",", *[F.when(F.col("lacks").bitwiseAND(F.lit(b)) != 0, t) for t, b in bit.items()])
    return found.where("lacks <> 0").select("order_id", "field", "distinct_values", "shared_values", names.alias("lacking"))


def _export_conflicts_sql() -> str:
    """Reference SQL (DuckDB dialect), used to test the operator."""
    parts, holders = [], []
    for field, tables in shared_fields().items():
        for table in tables:
            kind, value = TABLES[table][field], field
            if field == PURCHASE and kind == "string":
                value = LENIENT_PURCHASE_SQL
            elif kind == "double":
                value = f"CASE WHEN NOT isnan({field}) THEN {field} + 0.0 END"
            elif kind == "string":
                value = f"CASE WHEN {field} NOT IN ({sql_token_list()}) THEN {field} END"
            parts.append(f"SELECT DISTINCT order_id, '{field}' AS field, CAST({value} AS VARCHAR) AS value, '{table}' AS holder FROM {table}")
            holders.append(f"('{field}', '{table}')")
    return f"""
WITH v AS ({" UNION ALL ".join(parts)}),
h(field, holder) AS (VALUES {", ".join(holders)}),
d AS (SELECT DISTINCT order_id, field, value FROM v WHERE value IS NOT NULL),
m AS (
  SELECT d.order_id, d.field, d.value, h.holder, v.holder IS NULL AS lacks
  FROM d JOIN h USING (field) LEFT JOIN v ON v.order_id = d.order_id AND v.field = d.field AND v.value = d.value AND v.holder = h.holder)
SELECT order_id, field, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) - count(DISTINCT value) FILTER (WHERE lacks) AS shared_values,
       string_agg(DISTINCT holder, ',' ORDER BY holder) FILTER (WHERE lacks) AS lacking
FROM m GROUP BY order_id, field HAVING bool_or(lacks)
"""


EXPORT_CONFLICTS_SQL = _export_conflicts_sql()
