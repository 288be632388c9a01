"""Missing-value tokens found in exported text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet and dataframe tools write for a missing value.  A field
# equal to one of these (case-sensitive, untrimmed) or empty is missing.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def is_missing_text(col: Column) -> Column:
    """True for an empty string or a missing token; null stays null."""
    return (col == F.lit("")) | col.isin(*MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The value, or null when it is empty or a missing token."""
    return F.when(~is_missing_text(col), col)


def sql_token_list() -> str:
    """The empty string and the tokens as a SQL ``IN`` list, for SQL written against the same rules."""
    return ", ".join("'" + token.replace("'", "''") + "'" for token in ("",) + MISSING_TOKENS)
