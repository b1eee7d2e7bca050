"""Reading, checking and storing tables."""

from audience_engine.sources.tables import (
    ADLOG_SCHEMA, KeyedTable, SchemaMismatch, check_schema, conform_table, log_records,
    read_dated_report, read_table, require_table, split_null_keys, table_path, write_dated_report,
)

__all__ = [
    "ADLOG_SCHEMA", "KeyedTable", "SchemaMismatch", "check_schema", "conform_table", "log_records",
    "read_dated_report", "read_table", "require_table", "split_null_keys", "table_path",
    "write_dated_report",
]
