"""Inner equi-joins with a chosen build side.

``strategy``:

* ``auto`` leaves the choice to the optimizer and adaptive execution, which
  broadcasts a side only when its measured size is under
  ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed
  partitions of a sort-merge join.
* ``broadcast_left`` builds the hash table from the left (first) input, the
  way a small dimension table is joined, but only after checking that the
  left side really is small: at most ``max_broadcast_rows`` rows and
  ``max_broadcast_bytes`` of text.  A larger left side falls back to ``auto``.
* ``shuffle_hash_left`` hashes the left side per partition after a shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of a spread join that may be sent to every task, and the parts their rows are cut into.
MOST_HOT_KEYS = 10_000
HOT_PARTS = 4096

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame, max_rows: int) -> tuple[int, int | None]:
    """Rows and approximate bytes of ``df``.

    Rows are counted first, with no column read (Parquet answers from its
    metadata) and one number sent by each task.  Bytes are summed
    only when the row bound holds, so a large table never gets a full pass;
    they are ``None`` otherwise.  Strings count their UTF-8 length, other
    columns 8 bytes, plus a fixed per-row overhead.
    """
    rows = df.count()
    if rows > max_rows:
        return rows, None
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long"))
        else:
            parts.append(F.lit(8).cast("long"))
    width = F.lit(16).cast("long")
    for p in parts:
        width = width + p
    size = df.agg(F.sum(width).alias("bytes")).first()["bytes"]
    return rows, int(size or 0)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven small enough to copy to every executor."""
    rows, size = estimated_size(df, max_rows)
    return rows <= max_rows and size is not None and size <= max_bytes


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str],
               strategy: str = "auto",
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Inner equi-join on the columns ``on``; one output row per matching pair."""
    if strategy == "broadcast_left":
        if fits_broadcast(left, max_broadcast_rows, max_broadcast_bytes):
            left = F.broadcast(left)
    elif strategy == "shuffle_hash_left":
        left = left.hint("shuffle_hash")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right, on=list(on), how="inner")


def join_spread(rows: DataFrame, per_key: DataFrame, on: str, count: str, total: int) -> DataFrame:
    """Inner join of many rows per key to one row per key, with the rows of hot keys in many tasks.

    ``per_key`` holds each key at most once, with the number of its rows in ``count``; ``total`` is
    at least the sum of these numbers.  Keys with more than a 10,000th of it are hot.  There can't
    be more than 10,000 of them, so they are sent to every task; all others meet by a shuffle, in
    which the rows of hot keys are dealt evenly.  Null keys match nothing.
    """
    others = [c for c in per_key.columns if c != on]
    is_hot = F.col(count) * MOST_HOT_KEYS > total
    hot = per_key.where(is_hot).select(on, F.struct(*others).alias("__hot"))
    # Part 0 of a cold key, as an expression: the optimizer would drop a constant from the join's keys.
    cold = per_key.where(~is_hot).select(on, is_hot.cast("long").alias("__part"), F.struct(*others).alias("__cold"))
    dealt = F.when(F.col("__hot").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_PARTS)) + 1)
    return (rows.where(F.col(on).isNotNull()).join(F.broadcast(hot), on, "left").withColumn("__part", dealt.cast("long"))
            .join(cold, [on, "__part"], "left").withColumn("__found", F.coalesce("__hot", "__cold"))
            .where("__found IS NOT NULL").select(*rows.columns, "__found.*"))
