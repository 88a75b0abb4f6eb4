"""Comparing the senders of one feed of timed values.

Input: ``keyed_ticks(seq, ms, key, value)``: ``key`` is the sender, ``seq``
arrival order and ``ms`` event time in epoch milliseconds.  Rows count at their
own time, however late they arrived.  A sender may hold most of the feed: all
scans over time run in blocks, so no task gets a whole sender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK, running, running_max, running_sum
from rivulet.sources.tables import read_table

# A sender that says nothing for longer than this is out.
SILENCE_MS = 5_000
FOLLOWED, COMPARED = 1, 2


def outages(ticks: DataFrame, silence_ms: int = SILENCE_MS, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(key, silent_from, silent_until, silent_ms, other_rows)``: pauses of a sender longer than ``silence_ms``.

    ``other_rows`` counts what all other senders sent strictly inside the pause,
    so 0 means that the whole feed was silent.  It is the difference of two
    running row counts of the feed, one carried along from the sender's last
    time, so no pause is ever joined with the rows inside it.
    """
    times = ticks.groupBy("key", "ms").agg(F.count(F.lit(1)).alias("n"))
    times = times.withColumn("at_once", F.sum("n").over(Window.partitionBy("ms")))
    counted = running(times, [], "ms", [running_sum("so_far", "n")], frame="range", rows_per_block=rows_per_block)
    paired = running(counted, ["key"], "ms", [running_max("last", F.struct("ms", "so_far"))], frame="before",
                     rows_per_block=rows_per_block)
    silent = F.col("ms") - F.col("last.ms")
    return paired.where(silent > silence_ms).select(
        "key", F.timestamp_millis("last.ms").alias("silent_from"), F.timestamp_millis("ms").alias("silent_until"),
        silent.alias("silent_ms"), (F.col("so_far") - F.col("at_once") - F.col("last.so_far")).alias("other_rows"))


def side_by_side(ticks: DataFrame, followed: int = FOLLOWED, compared: int = COMPARED,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(seq, ms, value, other_ms, other_value)``: each row of one sender beside the other's latest by then.

    The latest has the largest time up to the row's, then the largest ``seq``.
    An as-of join by one running maximum over both senders' rows.
    """
    both = ticks.where(F.col("key").isin(followed, compared)).select("seq", "ms", "key", "value")
    other = F.when(F.col("key") == compared, F.struct("ms", "seq", "value"))
    found = running(both, [], "ms", [running_max("other", other)], frame="range", rows_per_block=rows_per_block)
    return found.where(F.col("key") == followed).select(
        "seq", "ms", "value", F.col("other.ms").alias("other_ms"), F.col("other.value").alias("other_value"))


def sender_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages(read_table(spark, base_dir, "keyed_ticks"))


def senders_side_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    return side_by_side(read_table(spark, base_dir, "keyed_ticks"))


# --- reference SQL (DuckDB, over a view named keyed_ticks) -------------------------

SENDER_OUTAGES_SQL = """
WITH times AS (SELECT DISTINCT key, ms FROM keyed_ticks),
pauses AS (SELECT key, lag(ms) OVER (PARTITION BY key ORDER BY ms) AS a, ms AS b FROM times),
silent AS (SELECT * FROM pauses WHERE b - a > 5000)
SELECT s.key, make_timestamp(a * 1000) AS silent_from, make_timestamp(b * 1000) AS silent_until,
       b - a AS silent_ms, count(o.ms) AS other_rows
FROM silent s LEFT JOIN keyed_ticks o ON o.key <> s.key AND o.ms > a AND o.ms < b
GROUP BY s.key, a, b
"""

SENDERS_SIDE_BY_SIDE_SQL = """
WITH other AS (SELECT ms, arg_max(value, seq) AS value FROM keyed_ticks WHERE key = 2 GROUP BY ms)
SELECT t.seq, t.ms, t.value, o.ms AS other_ms, o.value AS other_value
FROM (SELECT * FROM keyed_ticks WHERE key = 1) t ASOF LEFT JOIN other o ON t.ms >= o.ms
"""
