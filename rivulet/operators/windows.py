"""Event-time tumbling windows over epoch-millisecond times, with late-row handling.

Windows are aligned to epoch 0 and half-open, ``[start, start + size)``.  A
row is *late* when some row that arrived before it (smaller ``order``) already
had an event time at or beyond the end of the row's window: by then a
watermark trailing the largest time seen has closed that window.  The batch
form below makes this exact: the largest earlier time is an exclusive running
maximum over arrival order, computed with the blocked scan, so no step puts
the whole feed in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK, running, running_max


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``ms`` (exact integer arithmetic)."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return m - F.pmod(m, F.lit(size_ms).cast("long"))


def mark_late(df: DataFrame, order: str, ms: str, size_ms: int,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
              seen_before: int | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``seen_ms`` (largest earlier time) and ``late``.

    ``seen_before`` is the largest time seen before the first row of ``df``.
    """
    with_seen = running(df, [], order, [running_max("seen_ms", ms)], frame="before",
                        rows_per_block=rows_per_block)
    if seen_before is not None:
        with_seen = with_seen.withColumn("seen_ms", F.greatest("seen_ms", F.lit(seen_before)))
    start = window_start_ms(ms, size_ms)
    return (with_seen
            .withColumn("window_start_ms", start)
            .withColumn("late", F.coalesce(F.col("seen_ms") >= start + F.lit(size_ms),
                                           F.lit(False))))


def window_sums(df: DataFrame, order: str, ms: str, value: str, size_ms: int) -> DataFrame:
    """Per window: bounds as UTC timestamps, the earliest-arrived row's time, and the sum.

    ``first_ms`` is the time of the window's row with the smallest ``order``
    (``min_by`` is a hash aggregate, so this is one partial + final aggregation).
    """
    start = window_start_ms(ms, size_ms)
    grouped = (df.groupBy(start.alias("window_start_ms"))
               .agg(F.min_by(F.col(ms), F.col(order)).alias("first_ms"),
                    F.sum(F.col(value).cast("long")).alias("total")))
    return window_bounds(grouped, size_ms)


def window_bounds(sums: DataFrame, size_ms: int, keys: Sequence[str] = ()) -> DataFrame:
    """``(window_start, window_end, *keys, first_ms, total)`` with both bounds as timestamps."""
    return sums.select(
        F.timestamp_millis(F.col("window_start_ms")).alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
        *keys, "first_ms", "total")
