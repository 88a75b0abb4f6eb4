"""Batch and stream sources with fixed schemas."""

from rivulet.sources.lines import read_numbered_lines
from rivulet.sources.tables import (SCHEMAS, read_lines, read_table, read_typed_csv,
                                    sequence, stream_table, table_path)

__all__ = ["SCHEMAS", "read_lines", "read_numbered_lines", "read_table", "read_typed_csv",
           "sequence", "stream_table", "table_path"]
