"""Declared schemas and readers for the star tables and their feeds."""

from starmart.sources.star import (
    SchemaMismatch, Star, read_csv_table, read_star, read_table, register_views, table_path,
)

__all__ = [
    "SchemaMismatch", "Star", "read_csv_table", "read_star", "read_table", "register_views", "table_path",
]
