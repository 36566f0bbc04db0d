"""Table sources: declared schemas, loaders and inventories."""

from quarry.sources.tables import ALL_TABLES, SCHEMAS, STORE_TABLES, load_tables, read_table, table_path

__all__ = ["ALL_TABLES", "SCHEMAS", "STORE_TABLES", "load_tables", "read_table", "table_path"]
