"""The daily audience of each site, kept current from a stream of clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.aggregates import top_one
from rivulet.session import scratch_path
from rivulet.sources.tables import stream_table
from rivulet.streaming.live import LiveBatch, start_live
from rivulet.streaming.versions import current


def _audience(batch: LiveBatch) -> dict[str, DataFrame]:
    clicks = batch.write("clicks", batch.rows.withColumn("day", F.to_date("seen_at")))
    seen = batch.add_up("visits", ["site", "user_id", "day"],
                        clicks.groupBy("site", "user_id", "day").agg(F.count(F.lit(1)).alias("clicks")), {"clicks": F.sum})
    # A late click may move a user's first day, so it is found anew among all their days.
    first = F.min("day").over(Window.partitionBy("site", "user_id"))
    figures = seen.withColumn("new", F.when(F.col("day") == first, 1)).groupBy("site", "day").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), F.count("new").alias("new_users"))
    return {"audience": figures}


def start_site_audience(hits: DataFrame, output: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Write two tables from one stream of clicks: ``clicks`` and ``audience``.

    ``clicks`` gets every click with a time once, however often it was delivered, with its ``day``.
    ``audience`` is replaced by every micro-batch and holds clicks, users and first-time users per site
    and day; read it with :func:`rivulet.streaming.current`. Late clicks count for their own day and put
    right what was reported before.

    Spark keeps the ids of all clicks in its state store, and one row per site, user and day is
    kept beside it, so take few, large micro-batches when these are many.
    """
    once = hits.where("seen_at IS NOT NULL").dropDuplicates(["hit_id"])
    return start_live(once, _audience, output, checkpoint, trigger, replaced=["audience"])


def site_daily_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(site, day, clicks, users, new_users)`` after all clicks of the table came as a stream."""
    output = scratch_path(spark, "audience")
    start_site_audience(stream_table(spark, base_dir, "site_hits"), output,
                        scratch_path(spark, "audience-state")).awaitTermination()
    return current(spark, f"{output}/audience")


def _users(batch: LiveBatch) -> dict[str, DataFrame]:
    return {"": batch.add_up("users", ["site"], batch.rows.groupBy("site").agg(F.count(F.lit(1)).alias("users")),
                             {"users": F.sum})}


def start_site_users(hits: DataFrame, output: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Distinct users per site so far, ``(site, users)``, in a table that every micro-batch replaces.

    Spark's deduplication lets only the first click of each site and user through, so one query and
    one row per site are enough to count them.
    """
    return start_live(hits.select("site", "user_id").dropDuplicates(), _users, output, checkpoint, trigger, replaced=[""])


def _totals(batch: LiveBatch) -> dict[str, DataFrame]:
    totals = batch.rows.groupBy("site").agg(F.count(F.lit(1)).alias("clicks"), F.max("hit_id").alias("reached_at"))
    return {"": batch.add_up("totals", ["site"], totals, {"clicks": F.sum, "reached_at": F.max})}


def start_site_totals(hits: DataFrame, output: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Clicks per site so far, ``(site, clicks, reached_at)``, in a table that every micro-batch replaces.

    ``reached_at`` is the site's last click. See :func:`leading_site` for the site in the lead.
    """
    return start_live(hits, _totals, output, checkpoint, trigger, replaced=[""])


def leading_site(spark: SparkSession, totals: str) -> DataFrame:
    """``(site, clicks)``: the site with the most clicks now, the first to reach them on a tie."""
    return top_one(current(spark, totals), "clicks", ["reached_at"]).select("site", "clicks")


# --- reference SQL (DuckDB, over a view named site_hits) ----------------------------

SITE_DAILY_AUDIENCE_SQL = """
WITH clicks AS (
  SELECT DISTINCT hit_id, site, user_id, CAST(seen_at AS DATE) AS day FROM site_hits WHERE seen_at IS NOT NULL),
visits AS (
  SELECT site, user_id, day, count(*) AS n, min(day) OVER (PARTITION BY site, user_id) AS first_day
  FROM clicks GROUP BY site, user_id, day)
SELECT site, day, CAST(sum(n) AS BIGINT) AS clicks, count(*) AS users,
       count(*) FILTER (day = first_day) AS new_users
FROM visits GROUP BY site, day
"""
