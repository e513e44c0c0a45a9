"""Table readers: declared-schema Parquet, catalog, JDBC and JSON documents."""

from tagsmith.sources.tables import (
    ACTIVITY_TABLES,
    PROFILE_ATTRIBUTES,
    TABLE_SCHEMAS,
    TableSet,
    jdbc_scan,
    read_table,
    table_path,
    table_scan,
)

__all__ = [
    "ACTIVITY_TABLES",
    "PROFILE_ATTRIBUTES",
    "TABLE_SCHEMAS",
    "TableSet",
    "jdbc_scan",
    "read_table",
    "table_path",
    "table_scan",
]
