"""Readers and writers: Parquet tables, header CSV and LIBSVM text."""
from streetcourt.sources.libsvm import parse_libsvm_lines, read_libsvm_text
from streetcourt.sources.tables import read_table, shared_work_dir, table_path

__all__ = [
    "parse_libsvm_lines",
    "read_libsvm_text",
    "read_table",
    "shared_work_dir",
    "table_path",
]
