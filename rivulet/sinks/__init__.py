"""Batch file sinks (streaming sinks live in :mod:`rivulet.streaming`)."""

from rivulet.sinks.files import (DEFAULT_MODE, fan_out, write_delimited, write_lines,
                                 write_table, write_tuples)

__all__ = ["DEFAULT_MODE", "fan_out", "write_delimited", "write_lines", "write_table",
           "write_tuples"]
