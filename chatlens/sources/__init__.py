"""Readers and writers for the library's tables."""

from chatlens.sources.tables import read_table, table_path
from chatlens.sources.sinks import write_csv, write_snapshot, read_csv

__all__ = ["read_table", "table_path", "write_csv", "write_snapshot", "read_csv"]
