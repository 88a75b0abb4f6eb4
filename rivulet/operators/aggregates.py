"""Grouped aggregates and the top row of a grouped result.

All of these are hash aggregates with a map-side partial step, so a hot key
is combined inside each task before the shuffle and never lands whole on one
reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Number of rows per key (a grouped count)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact 64-bit sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def totals_by(df: DataFrame, keys: Sequence[str], value: str, rows_name: str = "rows",
              total_name: str = "total", mean_name: str | None = None) -> DataFrame:
    """Rows and sum per key in one pass, and optionally the mean (sum / rows, double)."""
    total = F.sum(F.col(value).cast("long"))
    rows = F.count(F.lit(1))
    cols = [rows.alias(rows_name), total.alias(total_name)]
    out = df.groupBy(*keys).agg(*cols)
    if mean_name:
        out = out.withColumn(mean_name, F.col(total_name).cast("double") / F.col(rows_name))
    return out


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean of ``value`` per key as integer sum over row count, as a double."""
    return (df.groupBy(*keys)
            .agg((F.sum(F.col(value).cast("long")).cast("double") / F.count(F.lit(1)))
                 .alias(name)))


def top_one(df: DataFrame, by: Column | str, tie: Sequence[Column | str],
            descending: bool = True) -> DataFrame:
    """The single row with the largest (or smallest) ``by``; ``tie`` orders equal rows.

    Plans as a top-k of one (each task keeps its best row, then one merge), so
    the grouped input is never sorted or gathered whole.  Empty input gives no row.
    """
    key = F.col(by) if isinstance(by, str) else by
    first = key.desc() if descending else key.asc()
    rest = [(F.col(t) if isinstance(t, str) else t).asc() for t in tie]
    return df.orderBy(first, *rest).limit(1)
