"""Readers and writers: declared schemas, ordered fallbacks and report sinks."""

from creditlake.sources.readers import (
    APPLICATION_SCHEMA,
    read_applications,
    read_table,
    read_with_fallback,
    require_columns,
)
from creditlake.sources.sinks import (
    output_dir,
    save_model,
    state_dir,
    write_csv_report,
    write_json_lines,
    write_partitioned_parquet,
)

__all__ = [
    "APPLICATION_SCHEMA",
    "output_dir",
    "read_applications",
    "read_table",
    "read_with_fallback",
    "require_columns",
    "save_model",
    "state_dir",
    "write_csv_report",
    "write_json_lines",
    "write_partitioned_parquet",
]
