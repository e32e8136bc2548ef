"""Readers: text files through Spark's line reader, and tables kept as Parquet."""

from countwise.sources.text import text_scan
from countwise.sources.tables import read_table
from countwise.sources.landing import is_read_by_line_reader, landing_file_inventory

__all__ = ["text_scan", "read_table", "is_read_by_line_reader", "landing_file_inventory"]
