"""Name counts over name-file lines.

A line's name is the whole line, minus one trailing carriage return (files
written with CRLF endings); it is never split into words.  Only lines whose
first character is the prefix (capital ``N`` by default) are kept; case,
leading white space and Unicode form all matter, so ``nora``, `` Nora`` and
empty lines are dropped and composed and decomposed accents differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import strip_one_trailing_cr
from rivulet.operators.aggregates import count_by, top_one
from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK, running, running_count
from rivulet.sources.tables import read_table

DEFAULT_PREFIX = "N"


def kept_names(lines: DataFrame, prefix: str = DEFAULT_PREFIX,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, name)`` for every line that starts with ``prefix``.

    The prefix test is applied to the raw line first, where Parquet can use it
    as a pushed filter; removing a final carriage return never changes a
    line's start, and the test is repeated on the name to stay exact.
    """
    raw = lines
    if "\r" not in prefix:
        raw = raw.filter(F.col("value").startswith(prefix))
    named = raw.select(*keep, strip_one_trailing_cr("value").alias("name"))
    return named.filter(F.col("name").startswith(prefix))


def count_names(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(name, count)``: kept lines per distinct name (a grouped count)."""
    return count_by(kept_names(lines, prefix), ["name"], "count")


def count_names_by_source(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(source, name, count, crlf)``: kept lines per file and name, and how many ended in CR.

    Files written with CRLF endings show up with ``crlf == count``; one name
    dominating a file shows up as a large count.
    """
    kept = kept_names(lines, prefix, keep=("source", "value"))
    return kept.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.when(F.col("value").endswith("\r"), 1).otherwise(0)).cast("long").alias("crlf"))


def top_name(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(name, count)``: the most frequent name; smallest name by code point on ties."""
    return top_one(count_names(lines, prefix), "count", ["name"])


def running_name_counts(lines: DataFrame, prefix: str = DEFAULT_PREFIX,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(line_id, name, count)``: one update per kept line, in ``line_id`` order."""
    kept = kept_names(lines, prefix, keep=("line_id",))
    return running(kept, ["name"], "line_id", [running_count("count")],
                   rows_per_block=rows_per_block)


def name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_names(read_table(spark, base_dir, "name_lines"))


def name_count_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_names_by_source(read_table(spark, base_dir, "name_lines"))


def most_frequent_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_name(read_table(spark, base_dir, "name_lines"))


def name_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_name_counts(read_table(spark, base_dir, "name_lines"))


# --- reference SQL (DuckDB, over a view named name_lines) ------------------------

_KEPT = """
kept AS (
  SELECT line_id,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
              ELSE value END AS name
  FROM name_lines)"""

NAME_COUNT_SQL = f"""
WITH {_KEPT}
SELECT name, CAST(count(*) AS BIGINT) AS count FROM kept
WHERE left(name, 1) = 'N' GROUP BY name
"""

NAME_COUNT_BY_SOURCE_SQL = """
SELECT source,
       CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
            ELSE value END AS name,
       CAST(count(*) AS BIGINT) AS count,
       CAST(sum(CASE WHEN suffix(value, chr(13)) THEN 1 ELSE 0 END) AS BIGINT) AS crlf
FROM name_lines WHERE left(value, 1) = 'N'
GROUP BY 1, 2
"""

MOST_FREQUENT_NAME_SQL = f"""
WITH {_KEPT}
SELECT name, CAST(count(*) AS BIGINT) AS count FROM kept
WHERE left(name, 1) = 'N' GROUP BY name
ORDER BY count DESC, name LIMIT 1
"""

NAME_COUNT_RUNNING_SQL = f"""
WITH {_KEPT}
SELECT line_id, name,
       CAST(count(*) OVER (PARTITION BY name ORDER BY line_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM kept WHERE left(name, 1) = 'N'
"""
