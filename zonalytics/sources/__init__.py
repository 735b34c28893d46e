"""Readers and writers: Parquet tables, delimited text, JSON reports."""

from zonalytics.sources.tables import (
    read_delimited,
    read_landed_zone_files,
    read_table,
    read_thefts,
    write_delimited,
    write_json,
    write_parquet,
)

__all__ = [
    "read_delimited",
    "read_landed_zone_files",
    "read_table",
    "read_thefts",
    "write_delimited",
    "write_json",
    "write_parquet",
]
