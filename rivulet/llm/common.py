"""Helpers that the operators share: reading tables and working on batches of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import table_path

# Python works on slices of about this many bytes of text, whatever the rows per batch.
SLICE_BYTES = 2 << 20

_TEXT = "_text_to_map"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def column(name: str) -> Column:
    """The column called exactly ``name``, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def drawn(key: Column, share: Column) -> Column:
    """Whether a row belongs to a sample of this share, by the whole 64-bit hash of its key.

    Shares may be as small as 10 ** -15, so a sample of some thousand rows can be drawn from any table.
    """
    return (F.xxhash64(key).cast("double") + 2.0 ** 63) / 2.0 ** 64 < share


def read_bytes(path: str) -> bytes:
    """A small local file, read on the driver to be sent to the tasks with their code."""
    with open(path, "rb") as file:
        return file.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice has at most ``limit`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, text: str, fields: list[T.StructField],
              function: Callable[[list[str]], list[pa.Array]]) -> DataFrame:
    """Add columns that ``function`` computes from lists of texts (null: empty).

    Existing columns of the same names, in any case, are replaced; the others pass through.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in names]
    source = df.select(*(column(c) for c in kept), F.coalesce(column(text), F.lit("")).alias(_TEXT))
    schema = T.StructType([*source.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(kept)):
                made = function(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def lists(values: pa.Array, lengths: list[int] | np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
