"""Declared schemas, table loading and versioned snapshot storage."""

from inkwell.sources.schemas import DERIVED_COLUMNS, FEEDS, KEYS, SCHEMAS
from inkwell.sources.tables import (
    SchemaMismatch,
    Tables,
    books,
    distinct_rows,
    purchase_lines,
    read_table,
    sales_lines,
    table_path,
)

__all__ = [
    "DERIVED_COLUMNS", "FEEDS", "KEYS", "SCHEMAS", "SchemaMismatch", "Tables", "books", "distinct_rows",
    "purchase_lines", "read_table", "sales_lines", "table_path",
]
