"""Reading the raw extract under fixed schemas, and writing result tables."""

from matterlens.sources.extract import (
    Extract,
    read_table,
    register_views,
    table_path,
    write_table,
)

__all__ = ["Extract", "read_table", "write_table", "register_views", "table_path"]
