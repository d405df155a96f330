"""Readers for the shop's source tables and landed topics."""

from lakeshift.sources.parquet_tables import read_table

__all__ = ["read_table"]
