"""Sources and sinks: stored tables, CSV ingestion with quarantine, layer snapshots."""

from .session import ensure_checkpoint_dir, shared_dir, warehouse_dir
from .snapshots import LoadError, SnapshotStore, load_timings
from .tables import files_fingerprint, publish_views, read_bronze, read_table, table_path

__all__ = ["LoadError", "SnapshotStore", "load_timings", "ensure_checkpoint_dir", "files_fingerprint", "publish_views", "read_bronze", "read_table", "shared_dir", "table_path", "warehouse_dir"]
