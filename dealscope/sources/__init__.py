"""Source schemas, readers and loaders."""

from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import CrmTables, read_csv_dir, read_csv_table, read_table, write_table

__all__ = ["SCHEMAS", "CrmTables", "read_csv_dir", "read_csv_table", "read_table", "write_table"]
