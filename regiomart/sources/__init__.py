"""Reading the raw tables, storing derived tables, and CSV exchange with BI tools."""

from regiomart.sources.mart_csv import read_mart_csv, write_mart_csv
from regiomart.sources.store import read_stored, store_table, work_root
from regiomart.sources.tables import MarketplaceTables, read_tables

__all__ = [
    "MarketplaceTables", "read_mart_csv", "read_stored", "read_tables", "store_table",
    "work_root", "write_mart_csv",
]
