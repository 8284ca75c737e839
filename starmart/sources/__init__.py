"""Readers and writers: Parquet star tables, headed CSV, and generated dimensions."""

from starmart.sources.calendar import calendar_dimension
from starmart.sources.csv import csv_scan, csv_sink
from starmart.sources.tables import Star, load_raw_star, read_table, write_table

__all__ = [
    "Star",
    "calendar_dimension",
    "csv_scan",
    "csv_sink",
    "load_raw_star",
    "read_table",
    "write_table",
]
