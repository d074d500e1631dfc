"""Sources and sinks: source extracts, CSV trees, layer tables and JDBC."""

from starloom.sources.extracts import (
    EXTRACTS,
    available_extracts,
    extract_path,
    read_extract,
    split_name,
)
from starloom.sources.files import (
    layer_path,
    list_children,
    path_exists,
    read_csv,
    read_sources,
    read_table,
    source_files,
    write_jdbc,
    write_parquet,
)

__all__ = [
    "EXTRACTS",
    "available_extracts",
    "extract_path",
    "layer_path",
    "list_children",
    "path_exists",
    "read_csv",
    "read_extract",
    "read_sources",
    "read_table",
    "source_files",
    "split_name",
    "write_jdbc",
    "write_parquet",
]
