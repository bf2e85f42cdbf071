"""Table storage: Parquet and CSV catalog tables, and versioned tables that retain their history."""

from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lake import Lake
from tarnhouse.tables.versioned import VersionedTable

__all__ = ["KeyedTable", "Lake", "VersionedTable"]
