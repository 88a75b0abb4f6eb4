"""Event-time window sums over a feed of timed values.

Input: ``ticks(seq, ms, value)``: ``seq`` is arrival order and ``ms`` event
time in epoch milliseconds.  Windows are tumbling, aligned to epoch 0 and
half-open.  A row is late, and left out of the windowed sums, when a row that
arrived earlier already had a time at or beyond the end of the row's window
(a watermark trailing the largest time seen closes a window once time passes
its end).  Windows are emitted once, with the time of the earliest-arrived
row in them (``first_ms``) and the sum of their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK, running, running_sum
from rivulet.operators.windows import mark_late, window_sums
from rivulet.sources.tables import read_table

FIVE_SECONDS_MS = 5_000
ONE_HOUR_MS = 3_600_000


def on_time_window_sums(ticks: DataFrame, size_ms: int = FIVE_SECONDS_MS,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(window_start, window_end, first_ms, total)`` over rows that are not late."""
    marked = mark_late(ticks.select("seq", "ms", "value"), "seq", "ms", size_ms,
                       rows_per_block=rows_per_block)
    return window_sums(marked.filter(~F.col("late")), "seq", "ms", "value", size_ms)


def all_rows_window_sums(ticks: DataFrame, size_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Window sums counting every row, late ones included, whatever the arrival order."""
    return window_sums(ticks.select("seq", "ms", "value"), "seq", "ms", "value", size_ms)


def late_rows(ticks: DataFrame, size_ms: int = FIVE_SECONDS_MS,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(seq, ms, value, window_start, seen_ms)`` for every late row (the audit side output)."""
    marked = mark_late(ticks.select("seq", "ms", "value"), "seq", "ms", size_ms,
                       rows_per_block=rows_per_block)
    return marked.filter("late").select(
        "seq", "ms", "value", F.timestamp_millis("window_start_ms").alias("window_start"),
        "seen_ms")


def late_totals(ticks: DataFrame, size_ms: int = FIVE_SECONDS_MS,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(window_start, late_rows, late_total)``: what each window lost to lateness.

    Adding ``late_total`` to a window's on-time total gives the sum over all
    of its rows, which reconciles the on-time and all-rows window sums.
    """
    marked = mark_late(ticks.select("seq", "ms", "value"), "seq", "ms", size_ms,
                       rows_per_block=rows_per_block)
    return (marked.filter("late").groupBy("window_start_ms")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.sum(F.col("value").cast("long")).alias("late_total"))
            .select(F.timestamp_millis("window_start_ms").alias("window_start"),
                    "late_rows", "late_total"))


def running_total(ticks: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(seq, total)``: exact running sum of every value in arrival order, no key."""
    r = running(ticks.select("seq", "value"), [], "seq",
                [running_sum("total", F.col("value").cast("long"))],
                rows_per_block=rows_per_block)
    return r.select("seq", "total")


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def tick_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return on_time_window_sums(_ticks(spark, base_dir), FIVE_SECONDS_MS)


def tick_window_sums_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return on_time_window_sums(_ticks(spark, base_dir), ONE_HOUR_MS)


def tick_window_sums_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_rows_window_sums(_ticks(spark, base_dir), FIVE_SECONDS_MS)


def late_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_rows(_ticks(spark, base_dir), FIVE_SECONDS_MS)


def late_tick_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_totals(_ticks(spark, base_dir), FIVE_SECONDS_MS)


def tick_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_total(_ticks(spark, base_dir))


# --- reference SQL (DuckDB, over a view named ticks) ------------------------------

def _on_time_sql(size_ms: int) -> str:
    return f"""
WITH seen AS (
  SELECT seq, ms, value, ms - (ms % {size_ms} + {size_ms}) % {size_ms} AS ws,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM ticks),
kept AS (SELECT * FROM seen WHERE seen_ms IS NULL OR seen_ms < ws + {size_ms})
SELECT make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {size_ms}) * 1000) AS window_end,
       arg_min(ms, seq) AS first_ms,
       CAST(sum(value) AS BIGINT) AS total
FROM kept GROUP BY ws
"""


TICK_WINDOW_SUMS_SQL = _on_time_sql(FIVE_SECONDS_MS)

TICK_WINDOW_SUMS_HOURLY_SQL = _on_time_sql(ONE_HOUR_MS)

TICK_WINDOW_SUMS_ALL_ROWS_SQL = f"""
WITH w AS (SELECT seq, ms, value,
                  ms - (ms % {FIVE_SECONDS_MS} + {FIVE_SECONDS_MS}) % {FIVE_SECONDS_MS} AS ws
           FROM ticks)
SELECT make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {FIVE_SECONDS_MS}) * 1000) AS window_end,
       arg_min(ms, seq) AS first_ms,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY ws
"""

LATE_TICKS_SQL = f"""
WITH seen AS (
  SELECT seq, ms, value,
         ms - (ms % {FIVE_SECONDS_MS} + {FIVE_SECONDS_MS}) % {FIVE_SECONDS_MS} AS ws,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM ticks)
SELECT seq, ms, value, make_timestamp(ws * 1000) AS window_start, seen_ms
FROM seen WHERE seen_ms >= ws + {FIVE_SECONDS_MS}
"""

LATE_TICK_TOTALS_SQL = f"""
WITH seen AS (
  SELECT seq, ms, value,
         ms - (ms % {FIVE_SECONDS_MS} + {FIVE_SECONDS_MS}) % {FIVE_SECONDS_MS} AS ws,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM ticks)
SELECT make_timestamp(ws * 1000) AS window_start, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(sum(value) AS BIGINT) AS late_total
FROM seen WHERE seen_ms >= ws + {FIVE_SECONDS_MS} GROUP BY ws
"""

TICK_RUNNING_TOTAL_SQL = """
SELECT seq, CAST(sum(value) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS BIGINT) AS total
FROM ticks
"""
