"""Readers and writers for the sales tables and their file exports."""

from demandkit.sources.tables import (
    read_csv_inferred,
    read_csv_text,
    read_table,
    read_text_table,
    write_csv,
    write_table,
)

__all__ = ["read_csv_inferred", "read_csv_text", "read_table", "read_text_table", "write_csv", "write_table"]
