"""The running leader of a stream: a second query over the log that a first one writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.running import (DEFAULT_ROWS_PER_BLOCK, running, running_max, running_min)
from rivulet.plans.clicks import MOST_CLICKED_SITE_RUNNING_SQL, site_running_counts
from rivulet.session import scratch_path
from rivulet.sinks.files import print_rows
from rivulet.sources.tables import read_table
from rivulet.streaming.batches import start_batches

SITE_LOG_SCHEMA = "hit_id long, site string, clicks long"


def start_leader_batches(site_log: DataFrame, output: str | None, checkpoint: str,
                         which: str = "leader", trigger: str = "available_now",
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> StreamingQuery:
    """Running leader (or trailer) over a streaming site count log, spread over tasks.

    Each micro-batch of ``site_log`` (``hit_id, site, clicks``) is a batch
    DataFrame inside ``foreachBatch``: the blocked running scan computes the
    best entry so far within the batch, in parallel, and one carried row, the
    answer after the previous batch, is merged in.  Output rows go to
    ``output/batch_id=<n>`` (or are printed when ``output`` is ``None``) and the
    carry to ``<checkpoint>/carry/batch_id=<n>``, both overwritten when a batch is run again after a failure, so the result
    is written exactly once.  Micro-batches must arrive in ``hit_id`` order.
    """
    if which not in ("leader", "trailer"):
        raise ValueError("which must be 'leader' or 'trailer'")
    spark = site_log.sparkSession
    carry_root = f"{checkpoint.rstrip('/')}/carry"
    entry_ddl = "clicks long, at long, site string"

    def entry(clicks, hit_id, site):
        at = F.bitwise_not(hit_id) if which == "leader" else hit_id
        return F.struct(clicks.alias("clicks"), at.alias("at"), site.alias("site"))

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = None
        if batch_id > 0:
            prior = (spark.read.schema(entry_ddl)
                     .parquet(f"{carry_root}/batch_id={batch_id - 1}").first())
        value = entry(F.col("clicks"), F.col("hit_id"), F.col("site"))
        agg = running_max("best", value) if which == "leader" else running_min("best", value)
        led = running(batch.select("hit_id", "site", "clicks"), [], "hit_id", [agg],
                      tiebreak=["clicks"], rows_per_block=rows_per_block)
        if prior is not None:
            carried = F.struct(F.lit(prior["clicks"]).cast("long").alias("clicks"),
                               F.lit(prior["at"]).cast("long").alias("at"),
                               F.lit(prior["site"]).cast("string").alias("site"))
            pick = F.greatest if which == "leader" else F.least
            led = led.withColumn("best", pick(F.col("best"), carried))
        out = led.select("hit_id", F.col("best.site").alias("site"),
                         F.col("best.clicks").alias("clicks"))
        if output is None:
            print_rows(out)
        else:
            out.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
        best = led.select("best")
        if prior is not None:  # a batch without rows keeps the answer
            best = best.union(spark.range(1).select(carried))
        final = (best.agg((F.max if which == "leader" else F.min)("best").alias("b"))
                 .where("b IS NOT NULL").select("b.clicks", "b.at", "b.site"))
        final.coalesce(1).write.mode("overwrite").parquet(f"{carry_root}/batch_id={batch_id}")

    return start_batches(site_log, process, checkpoint, trigger)


def clickstream_leader_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log of clicks per site, then follow it as a stream for the site in the lead."""
    log = scratch_path(spark, "site-log")
    output = scratch_path(spark, "site-leader")
    site_running_counts(read_table(spark, base_dir, "site_hits")).write.parquet(log)
    start_leader_batches(spark.readStream.schema(SITE_LOG_SCHEMA).parquet(log), output,
                         scratch_path(spark, "site-leader-state")).awaitTermination()
    return spark.read.parquet(output).drop("batch_id")


# --- reference SQL (DuckDB, over a view named site_hits) ----------------------------

# Following the log gives the same answers as the batch job.
CLICKSTREAM_LEADER_STREAM_SQL = MOST_CLICKED_SITE_RUNNING_SQL
