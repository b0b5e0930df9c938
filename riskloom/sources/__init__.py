"""Readers, declared schemas, ingestion and sinks."""

from riskloom.sources.tables import (
    DAYS_SENTINEL, HISTORY_TABLES, ID_COLUMNS, RAW_TABLES, SCHEMAS_DDL, Tables,
    nan_to_null, read_table, schema_of, table_path,
)

__all__ = [
    "DAYS_SENTINEL", "HISTORY_TABLES", "ID_COLUMNS", "RAW_TABLES", "SCHEMAS_DDL", "Tables",
    "nan_to_null", "read_table", "schema_of", "table_path",
]
