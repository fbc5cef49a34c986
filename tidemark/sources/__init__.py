"""Sources: landed change logs, table snapshots and their log positions."""

from tidemark.sources.tables import read_table, Tables
from tidemark.sources.select import table_select, change_dedup, only_table

__all__ = ["read_table", "Tables", "table_select", "change_dedup", "only_table"]
