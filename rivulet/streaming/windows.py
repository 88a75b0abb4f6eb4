"""Event-time windows on streams, with the same exact late-row rule as the batch job.

A watermark moves only between micro-batches, so which rows it drops depends on
where the stream is cut.  Here each micro-batch is a batch DataFrame: lateness
is judged row by row in arrival order, and the sums of windows that are still
open are carried to the next micro-batch.  However the stream is cut, the
result is that of :func:`rivulet.operators.windows.window_sums`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import tuple_text
from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK
from rivulet.operators.windows import mark_late, window_bounds
from rivulet.session import scratch_path
from rivulet.sinks.files import print_rows
from rivulet.sources.tables import stream_table
from rivulet.streaming.batches import start_batches
from rivulet.streaming.jobs import text_ticks
from rivulet.streaming.live import LiveBatch
from rivulet.streaming.versions import Versions, current

FIVE_SECONDS_MS = 5_000


def _last_seen(sums: DataFrame) -> int | None:
    return sums.agg(F.max("last_ms")).first()[0]


def start_window_batches(ticks: DataFrame, output: str | None, checkpoint: str,
                         size_ms: int = FIVE_SECONDS_MS, keys: Sequence[str] = (),
                         trigger: str = "available_now", as_text: bool = False,
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> StreamingQuery:
    """Tumbling window sums of a stream ``(seq, ms, value, *keys)``, each emitted when it closes.

    A window closes once a time at or beyond its end was seen, under any key;
    rows of closed windows are late and dropped.  Closed windows go to
    ``output/batch_id=<n>``, as text ``(first_ms,total)`` with ``as_text``, or
    are printed when ``output`` is ``None``.  The sums of a micro-batch go to ``<checkpoint>/sums``: its open windows are
    the state, one per key at most, because no time lies beyond the largest one
    seen, and only the last two micro-batches' sums are kept.
    Micro-batches must arrive in ``seq`` order.  A :func:`rivulet.streaming.text_feed` of
    ``ms,value`` lines is numbered in that order first.
    """
    keys = list(keys)
    spark = ticks.sparkSession
    group = ["window_start_ms", *keys]
    sums_of = Versions(spark, f"{checkpoint.rstrip('/')}/sums", keep=2)
    kept_lines = Versions(spark, f"{checkpoint.rstrip('/')}/lines", keep=2)
    closed_windows = Versions(spark, output, fmt="text" if as_text else "parquet") if output else None
    schema = T.StructType([T.StructField("window_start_ms", T.LongType()),
                           *[ticks.schema[k] for k in keys],
                           *[T.StructField(n, T.LongType()) for n in ("first_ms", "total", "last_ms")]])

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = seen = None
        if batch_id > 0:
            before = sums_of.read(batch_id - 1, schema)
            seen = _last_seen(before)
            if seen is not None:
                carried = before.where(F.col("window_start_ms") + size_ms > seen)
        if "seq" not in batch.columns:
            batch = text_ticks(LiveBatch(batch, batch_id, lambda _: kept_lines).numbered().rows)
        marked = mark_late(batch, "seq", "ms", size_ms, rows_per_block=rows_per_block, seen_before=seen)
        sums = (marked.where("NOT late").groupBy(*group)
                .agg(F.min_by("ms", "seq").alias("first_ms"),
                     F.sum(F.col("value").cast("long")).alias("total"), F.max("ms").alias("last_ms")))
        if carried is not None:
            # The first row of a carried window came before every row of this micro-batch.
            both = (carried.withColumn("old_first", F.col("first_ms"))
                    .unionByName(sums.withColumn("old_first", F.lit(None).cast("long"))))
            sums = both.groupBy(*group).agg(
                F.coalesce(F.max("old_first"), F.max("first_ms")).alias("first_ms"),
                F.sum("total").alias("total"), F.max("last_ms").alias("last_ms"))
        written = sums_of.save(sums.select(schema.fieldNames()), batch_id)
        closed = window_bounds(written.where(F.col("window_start_ms") + size_ms <= F.lit(_last_seen(written))),
                               size_ms, keys)
        if as_text or not output:
            closed = closed.select(tuple_text("first_ms", "total").alias("value"))
        if closed_windows:
            closed_windows.save(closed, batch_id)
        else:
            print_rows(closed)

    return start_batches(ticks, process, checkpoint, trigger)


def open_windows(spark: SparkSession, checkpoint: str, size_ms: int = FIVE_SECONDS_MS,
                 keys: Sequence[str] = ()) -> DataFrame:
    """The sums so far of windows that have not closed, to flush a feed that has ended.

    Only reads the state of a stopped query, so the feed may still go on later.
    """
    newest = current(spark, f"{checkpoint.rstrip('/')}/sums")
    return window_bounds(newest.where(F.col("window_start_ms") + size_ms > F.lit(_last_seen(newest))),
                         size_ms, keys)


def _streamed_sums(spark: SparkSession, base_dir: str, table: str, keys: Sequence[str]) -> DataFrame:
    output = scratch_path(spark, "windows")
    checkpoint = scratch_path(spark, "windows-state")
    start_window_batches(stream_table(spark, base_dir, table), output, checkpoint,
                         keys=keys).awaitTermination()
    return (spark.read.parquet(output).drop("batch_id")
            .unionByName(open_windows(spark, checkpoint, keys=keys)))


def tick_window_sums_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-second sums of the ticks read as a stream, open windows flushed at its end."""
    return _streamed_sums(spark, base_dir, "ticks", [])


def tick_window_sums_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-second sums per key; a time seen under one key closes the windows of all keys."""
    return _streamed_sums(spark, base_dir, "keyed_ticks", ["key"])


# --- reference SQL (DuckDB, over a view named keyed_ticks) --------------------------

TICK_WINDOW_SUMS_KEYED_SQL = """
WITH seen AS (
  SELECT *, ms - (ms % 5000 + 5000) % 5000 AS ws,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM keyed_ticks)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       key, arg_min(ms, seq) AS first_ms, CAST(sum(value) AS BIGINT) AS total
FROM seen WHERE seen_ms IS NULL OR seen_ms < ws + 5000 GROUP BY ws, key
"""
