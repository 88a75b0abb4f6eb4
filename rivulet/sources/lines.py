"""Text lines numbered in order across files, for jobs that depend on the order of lines."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)``: the lines of all files of ``path``, numbered from 1 without gaps.

    Files follow each other by path.  Lines end at a line feed; one carriage
    return right before it is dropped, any other stays in the line.

    Large files are read in splits by many tasks.  A first pass counts the lines
    of every split; their running sum says at which number each split starts.
    Should the files be split differently in the second pass (they changed in
    between), the query fails instead of numbering wrongly.
    """
    lines = placed_lines(spark.read.schema("value STRING").option("lineSep", "\n").text(path)
                         .select("value", F.col("_metadata.file_path").alias("file"),
                                 F.col("_metadata.file_block_start").alias("start")))
    return number_lines(lines, count_splits(lines, ["file", "start"]))


_SPLIT = ["file", "start", "task"]


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``file`` and ``start`` of their split, plus the task and place they are read at."""
    return lines.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("id"))


def count_splits(lines: DataFrame, order: Sequence[str], numbered: int = 0) -> DataFrame:
    """One row per split: its ``lines``, and ``last_no``, the number of the last one.

    ``order`` says how splits follow each other, and ``numbered`` how many lines came before them all.
    """
    so_far = F.sum("lines").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (lines.groupBy(*dict.fromkeys([*order, *_SPLIT])).agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first_id"))
            .withColumn("last_no", so_far + numbered))


def number_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """``(line_no, value)`` for :func:`placed_lines`, given their :func:`count_splits`."""
    shifts = splits.select(*_SPLIT, (F.col("last_no") - F.col("lines") + 1 - F.col("first_id")).alias("shift"))
    number = F.when(F.col("shift").isNull(), F.raise_error(F.lit("the text files changed while they were read")))
    # One short row per split, all of which Spark's driver lists anyway; so the lines needn't be shuffled.
    return (lines.join(F.broadcast(shifts), _SPLIT, "left")
            .select(number.otherwise(F.col("id") + F.col("shift")).cast("long").alias("line_no"),
                    F.regexp_replace("value", r"\r\z", "").alias("value")))
