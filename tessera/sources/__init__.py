"""Readers, writers and catalog helpers."""

from tessera.sources.files import (read_csv, read_data, read_many, read_table, read_with_schema,
                                   table_path, SchemaMismatch)
from tessera.sources.sinks import (write_landing, write_lakehouse, write_partitioned, write_report,
                                   write_table, landing_path, FormatUnavailable)
from tessera.sources.catalog import register_table

__all__ = [
    "read_csv", "read_data", "read_many", "read_table", "read_with_schema", "table_path", "SchemaMismatch",
    "write_landing", "write_lakehouse", "write_partitioned", "write_report", "write_table", "landing_path",
    "FormatUnavailable", "register_table",
]
