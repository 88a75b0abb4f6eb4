"""Stateless row filters and two-way splits (the same code serves batch and streams)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def starts_with(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows whose ``column`` starts with ``prefix`` (case and accents as written).

    A literal prefix is pushed to Parquet scans as a ``StringStartsWith`` filter.
    """
    return df.filter(F.col(column).startswith(prefix))


def without_text(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop rows whose ``column`` contains ``marker`` anywhere (a plain substring test)."""
    return df.filter(~F.col(column).contains(marker))


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two complementary outputs: rows where ``predicate`` holds, and all others.

    A null predicate counts as false, so every row lands in exactly one output.
    """
    p = F.coalesce(predicate, F.lit(False))
    return df.filter(p), df.filter(~p)


def tag_by(df: DataFrame, predicate: Column, name: str, if_true: str, if_false: str) -> DataFrame:
    """One output with a tag column instead of two, for a single partitioned write."""
    p = F.coalesce(predicate, F.lit(False))
    return df.withColumn(name, F.when(p, F.lit(if_true)).otherwise(F.lit(if_false)))
