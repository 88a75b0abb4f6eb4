"""File sinks: raw delimited lines, tuple text, tables, and one input to several outputs.

Lines are written as they are, with no quoting or escaping, by formatting
each row into one string column and writing it as text (Spark's CSV writer
would quote separators and empty strings).  Every sink refuses to overwrite
an existing path unless another ``mode`` is asked for.  Outputs are folders of
part files, so compare them as multisets of lines.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from rivulet.functions.text import delimited_text, tuple_text

DEFAULT_MODE = "errorifexists"


def write_lines(df: DataFrame, line: Column, path: str, mode: str = DEFAULT_MODE) -> None:
    """Write one text line per row, the line given by the expression ``line``."""
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                    sep: str = ",", mode: str = DEFAULT_MODE) -> None:
    """Write ``a<sep>b<sep>c`` lines with no header and no quoting."""
    cols = list(columns or df.columns)
    write_lines(df, delimited_text(*cols, sep=sep), path, mode)


def write_tuples(df: DataFrame, path: str, columns: Sequence[Column | str] | None = None,
                 mode: str = DEFAULT_MODE) -> None:
    """Write ``(a,b,c)`` lines, the text form of tuples; a missing value prints as null."""
    cols = list(columns or df.columns)
    write_lines(df, tuple_text(*cols), path, mode)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = DEFAULT_MODE,
                partition_by: Sequence[str] = ()) -> None:
    """Write a typed table (Parquet by default)."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def print_rows(df: DataFrame) -> None:
    """Print every row, one partition in the driver's memory at a time: text as it is, others as ``(a,b,c)``."""
    line = df.columns[0] if df.dtypes[0][1] == "string" and len(df.columns) == 1 else tuple_text(*df.columns)
    for row in df.select(line).toLocalIterator():
        print(row[0])


def fan_out(shared: DataFrame, writes: Mapping[str, callable],
            level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> None:
    """Run several writes that read one shared input, computing the input once.

    ``writes`` maps a label to a function taking the shared DataFrame and
    writing one output.  The shared input is persisted (spilling to disk when
    memory is short) for the duration of the writes and released afterwards;
    a lost cached block is recomputed from its lineage.
    """
    shared.persist(level)
    try:
        for write in writes.values():
            write(shared)
    finally:
        shared.unpersist()
