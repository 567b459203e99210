"""Reading the wide and long tables and writing partitioned Parquet tables."""

from casegrid.sources.sinks import (
    compact_partition_files,
    materialize,
    overwrite_table,
    replace_partitions,
    stage_rows,
)
from casegrid.sources.tables import (
    MEASURE_TABLES,
    read_csv,
    read_revisions,
    read_table,
    read_trusted,
    read_wide,
    read_wide_csv,
    require_readable,
)
from casegrid.sources.workspace import new_run_dir, workspace_root

__all__ = [
    "MEASURE_TABLES",
    "compact_partition_files",
    "read_csv",
    "materialize",
    "new_run_dir",
    "overwrite_table",
    "replace_partitions",
    "stage_rows",
    "read_revisions",
    "read_table",
    "read_trusted",
    "read_wide",
    "read_wide_csv",
    "require_readable",
    "workspace_root",
]
