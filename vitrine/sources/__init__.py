"""Reading the order exports."""

from vitrine.sources.tables import MissingColumnsError, read_table, read_tables, require_columns

__all__ = ["MissingColumnsError", "read_table", "read_tables", "require_columns"]
