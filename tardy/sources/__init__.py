"""Table loading, required-column checks, and file readers and writers."""

from tardy.sources.files import (
    CSV_NULL_TOKENS,
    infer_types,
    read_csv_folder_as_text,
    read_csv_table,
    read_csv_text,
    read_written,
    write_csv,
    write_table,
)
from tardy.sources.tables import (
    RAW_TABLES,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    MissingTableError,
    check_columns,
    conform,
    load_stage,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "CSV_NULL_TOKENS",
    "RAW_TABLES",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "MissingTableError",
    "check_columns",
    "conform",
    "infer_types",
    "load_stage",
    "read_csv_folder_as_text",
    "read_csv_table",
    "read_csv_text",
    "read_table",
    "read_tables",
    "read_written",
    "table_path",
    "write_csv",
    "write_table",
]
