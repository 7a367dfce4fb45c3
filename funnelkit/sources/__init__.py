"""Reading the raw tables against declared schemas, and storing results as
versioned snapshot tables that readers only see once complete."""

from funnelkit.sources.csv import import_csv_tables, load_csv, write_csv
from funnelkit.sources.raw import (
    SchemaDriftError,
    load_raw_tables,
    read_raw_table,
    raw_table_path,
)
from funnelkit.sources.tables import SnapshotTable, TableStore, publish_view, work_root
from funnelkit.sources.upsert import merge_upsert, sync_columns

__all__ = [
    "SchemaDriftError",
    "import_csv_tables",
    "load_csv",
    "write_csv",
    "load_raw_tables",
    "read_raw_table",
    "raw_table_path",
    "SnapshotTable",
    "TableStore",
    "work_root",
    "publish_view",
    "merge_upsert",
    "sync_columns",
]
