"""Clickstream jobs over site hits: totals, running counts, leaders and distinct users.

Input: ``site_hits(hit_id, user_id, ..., site, ...)`` in ``hit_id`` order.
Every row counts, both copies of a twice-delivered row included (copies share
``hit_id`` and every other column).  Site and user are compared as written.
A (site, user) pair is two columns, never one joined text, so
``('cart_eu.test', 'x')`` and ``('cart', 'eu.test_x')`` stay apart.

Running jobs emit one row per hit through the blocked running scan, so the
hot site (or, for the leader, the whole feed) is spread over many tasks.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_fields
from rivulet.operators.aggregates import count_by, top_one
from rivulet.operators.components import components
from rivulet.operators.joins import join_spread
from rivulet.operators.running import (DEFAULT_ROWS_PER_BLOCK, BlockCut, block_cut,
                                       running, running_count, running_max, running_min,
                                       running_sum, spare_small_keys, with_block)
from rivulet.sources.tables import read_table

# Size of the distinct-user sketch: 2^14 HyperLogLog buckets, a relative
# standard error of about 0.8%, so a 5% error is six standard errors away.
SKETCH_LG_K = 14

_BLK = "__blk"


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_hits")


# --- totals --------------------------------------------------------------------

def click_totals(hits: DataFrame) -> DataFrame:
    """``(site, clicks)``: rows per site."""
    return count_by(hits, ["site"], "clicks")


def pair_click_totals(hits: DataFrame) -> DataFrame:
    """``(site, user_id, clicks)``: rows per (site, user) pair."""
    return count_by(hits, ["site", "user_id"], "clicks")


def user_totals(hits: DataFrame) -> DataFrame:
    """``(user_id, clicks, sites)``: rows and distinct sites per user.

    Distinct sites are counted from a (user, site) pre-aggregate, so a user
    seen on every site is combined map-side before any shuffle.
    """
    pairs = hits.groupBy("user_id", "site").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("user_id").agg(F.sum("n").alias("clicks"),
                                        F.count(F.lit(1)).alias("sites"))


def distinct_users(hits: DataFrame) -> DataFrame:
    """``(site, users)``: exact number of distinct users per site (pairs, then a count)."""
    pairs = hits.select("site", "user_id").distinct()
    return pairs.groupBy("site").agg(F.count(F.lit(1)).alias("users"))


def distinct_users_estimate(hits: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(site, users)``: estimated distinct users per site from a HyperLogLog sketch.

    One sketch per site is built in each task and merged after the shuffle,
    so only sketches move.  The sketch stays an exact list of values while a
    site has few users and grows to at most 2^lg_k small buckets, so small
    sites cost little memory and get exact answers.
    """
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return hits.groupBy("site").agg(F.hll_sketch_estimate(sketch).cast("double").alias("users"))


def most_clicked(hits: DataFrame) -> DataFrame:
    """``(site, clicks)``: the site with the most clicks.

    On equal totals the site that reached the total first wins.  A site
    reaches its total at its last click, so the tie rule orders by each
    site's last ``hit_id``.  Equals the last row of the running leader.
    """
    per_site = hits.groupBy("site").agg(F.count(F.lit(1)).alias("clicks"),
                                        F.max("hit_id").alias("reached_at"))
    return top_one(per_site, "clicks", ["reached_at"]).select("site", "clicks")


def least_clicked(hits: DataFrame) -> DataFrame:
    """``(site, clicks)``: the site with the fewest clicks; smallest site text on ties."""
    return top_one(click_totals(hits), "clicks", ["site"], descending=False)


def duplicate_deliveries(hits: DataFrame) -> DataFrame:
    """``(site, hits, deliveries, copies)``: distinct hits, rows delivered and extra copies.

    A hit delivered twice has the same ``hit_id`` (and every other column),
    so per site ``copies = deliveries - hits``.  Counted from a per-hit
    pre-aggregate, so a hot site is combined map-side.
    """
    per_hit = hits.groupBy("site", "hit_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_hit.groupBy("site")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("n").alias("deliveries"))
            .withColumn("copies", F.col("deliveries") - F.col("hits")))


# Window length for the click lateness audit.
LATE_HIT_WINDOW_MS = 300_000


def late_hit_rows(hits: DataFrame, size_ms: int = LATE_HIT_WINDOW_MS,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(hit_id, site, seen_at, window_start, seen_ms)`` for hits that arrive late.

    The same rule as for timed values: with event time ``seen_at`` in
    tumbling windows of ``size_ms``, a hit is late when a hit delivered
    before it (smaller ``hit_id``) was already seen at or beyond the end of
    its window.  Hits without ``seen_at`` are left out; both copies of a
    twice-delivered hit are kept, and one copy never makes the other late.
    """
    from rivulet.operators.windows import mark_late

    timed = (hits.filter(F.col("seen_at").isNotNull())
             .select("hit_id", "site", "seen_at",
                     F.unix_millis("seen_at").alias("ms")))
    marked = mark_late(timed, "hit_id", "ms", size_ms, rows_per_block=rows_per_block)
    return marked.filter("late").select(
        "hit_id", "site", "seen_at",
        F.timestamp_millis("window_start_ms").alias("window_start"), "seen_ms")


def typed_clicks(lines: DataFrame) -> DataFrame:
    """``(line_no, user_id, site)`` from lines ``user,ip,time,agent,site,...``; a short line fails."""
    return parse_fields(lines, [("user_id", 0, "string"), ("site", 4, "string")], keep=["line_no"])


def sessions(hits: DataFrame, gap_minutes: int = 30, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
             ) -> DataFrame:
    """One row per visit: a user's clicks with no pause longer than ``gap_minutes``.

    Clicks are ordered by ``seen_at``, then ``hit_id``; those without ``seen_at``
    are left out.  A click opens a session when the latest earlier time of its
    user is too long ago; the latest opening so far names a click's session.
    Both are running maxima, so a crawler with very many clicks is spread over
    tasks.  Clicks are first summed up per session and site.
    """
    timed = (hits.where("seen_at IS NOT NULL")
             .select("user_id", "site", "hit_id", F.unix_micros("seen_at").alias("at")))
    cut = spare_small_keys(block_cut("at", timed, rows_per_block), timed, ["user_id"])
    spaced = running(timed, ["user_id"], "at", [running_max("previous", "at")], frame="before", cut=cut)
    opens = F.col("previous").isNull() | (F.col("at") - F.col("previous") > gap_minutes * 60_000_000)
    visits = running(spaced, ["user_id"], "at", [running_max("began", F.when(opens, F.col("at")))],
                     frame="range", cut=cut)
    click = F.struct("at", "hit_id", "site")
    per_site = visits.groupBy("user_id", "began", "site").agg(
        F.count(F.lit(1)).alias("clicks"), F.min(click).alias("first"), F.max(click).alias("last"))
    return (per_site.groupBy("user_id", "began")
            .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("sites"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            .select("user_id", F.timestamp_micros("began").alias("session_start"),
                    F.timestamp_micros("last.at").alias("session_end"), "clicks", "sites",
                    F.col("first.site").alias("entry_site"), F.col("last.site").alias("exit_site")))


def retention(hits: DataFrame) -> DataFrame:
    """``(cohort, days_after, users, active, share)``: who comes back after the day they were first seen.

    ``users`` were first seen on the day ``cohort``; ``active`` of them clicked
    ``days_after`` days later.  Days without any of them have no row, and hits
    without ``seen_at`` are left out.  Hits shrink to one row per user and day
    before a window sees them, so a crawler has as many rows as there are days.
    """
    days = hits.where("seen_at IS NOT NULL").select("user_id", F.to_date("seen_at").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    active = (days.withColumn("cohort", cohort).groupBy("cohort", F.date_diff("day", "cohort").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    # All users of a cohort are active on its first day.
    users = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("users", users)
            .select("cohort", "days_after", "users", "active", (F.col("active") / F.col("users")).alias("share")))


def linked_users(hits: DataFrame) -> DataFrame:
    """``(user_id, group_id, users)``: users linked by shared addresses, through any chain of links.

    ``group_id`` is the group's smallest user.  Every address links its users to
    the smallest one among them, so an address with very many users gives one
    link per user, not one per pair; its users are spread over tasks.
    """
    pairs = hits.select("user_id", "ip").distinct()
    smallest = pairs.where("ip IS NOT NULL").groupBy("ip").agg(F.min("user_id").alias("b"), F.count("*").alias("n"))
    links = join_spread(pairs, smallest, "ip", "n", hits.count()).select(F.col("user_id").alias("a"), "b")
    alone = pairs.select(F.col("user_id").alias("a"), F.col("user_id").alias("b"))
    groups = components(links.union(alone).distinct())
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"),
                                                  F.col("component").alias("group_id"), "users")


# --- running logs --------------------------------------------------------------

def site_running_counts(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        name: str = "clicks", run: Callable[..., DataFrame] = running) -> DataFrame:
    """``(hit_id, site, <name>)``: clicks of the hit's site so far, one row per hit.

    Two copies of one hit get successive counts n and n+1.
    """
    return run(hits.select("hit_id", "site"), ["site"], "hit_id",
               [running_count(name)], rows_per_block=rows_per_block)


def pair_running_counts(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        cut: BlockCut | None = None,
                        run: Callable[..., DataFrame] = running) -> DataFrame:
    """``(hit_id, site, user_id, clicks)``: clicks of the hit's (site, user) pair so far."""
    return run(hits.select("hit_id", "site", "user_id"), ["site", "user_id"], "hit_id",
               [running_count("clicks")], rows_per_block=rows_per_block, cut=cut)


def daily_running_counts(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(hit_id, site, day, clicks)``: clicks of the hit's site so far on the day it was seen.

    Hits without ``seen_at`` are left out.  A late hit counts for its own day.
    """
    seen = hits.where("seen_at IS NOT NULL").select("hit_id", "site", "seen_at")
    day = F.to_date("seen_at")
    r = running(seen, ["site", day], "hit_id", [running_count("clicks")], rows_per_block=rows_per_block)
    return r.select("hit_id", "site", day.alias("day"), "clicks")


def site_update_counts(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
                       ) -> DataFrame:
    """``(hit_id, site, updates)``: pair updates so far per site.

    Every hit emits exactly one pair update, and each update adds one to its
    site, so only the number of updates matters: this is a running count of
    the site's hits (the pair counts themselves are not needed).  It is the
    "distinct users" figure as a keyed re-count of pair updates computes it,
    which is not a distinct count; see :func:`distinct_users_running`.
    """
    return site_running_counts(hits, rows_per_block, name="updates")


def distinct_users_running(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
                           ) -> DataFrame:
    """``(hit_id, site, users)``: distinct users of the hit's site so far.

    Each (site, user) pair contributes one "new user" mark at its first hit
    (a grouped minimum, combined map-side).  The marks are unioned with the
    hits and summed per site over ``hit_id`` with peers included, so both
    copies of a hit get the same value and a repeat visit adds nothing.
    """
    firsts = (hits.groupBy("site", "user_id").agg(F.min("hit_id").alias("hit_id"))
              .select("hit_id", "site", F.lit(1).alias("mark"), F.lit(False).alias("is_hit")))
    events = hits.select("hit_id", "site", F.lit(0).alias("mark"),
                         F.lit(True).alias("is_hit")).unionByName(firsts)
    r = running(events, ["site"], "hit_id", [running_sum("users", "mark")], frame="range",
                rows_per_block=rows_per_block, bounds=hits.select("hit_id"))
    return r.filter("is_hit").select("hit_id", "site", F.col("users").cast("long").alias("users"))


def _leader_aggs():
    # Leader: most clicks, then the earliest log entry (bit-inverted hit_id).
    leader = running_max("leader", F.struct(F.col("clicks").alias("clicks"),
                                            F.bitwise_not(F.col("hit_id")).alias("at"),
                                            F.col("site").alias("site")))
    # Trailer as a minimum over the log of growing counts: fewest clicks, then
    # the earliest entry.  The first entry has count 1 and is never beaten.
    trailer = running_min("trailer", F.struct(F.col("clicks").alias("clicks"),
                                              F.col("hit_id").alias("at"),
                                              F.col("site").alias("site")))
    return leader, trailer


def leader_log(site_log: DataFrame, bounds: DataFrame, which: str,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Running leader or trailer over a per-site running count log.

    ``site_log`` is ``(hit_id, site, clicks)``; entries are in ``hit_id``
    order, and the two entries of a twice-delivered hit in count order.
    """
    if which not in ("leader", "trailer"):
        raise ValueError("which must be 'leader' or 'trailer'")
    leader, trailer = _leader_aggs()
    agg = leader if which == "leader" else trailer
    return running(site_log, [], "hit_id", [agg], tiebreak=["clicks"],
                   rows_per_block=rows_per_block, bounds=bounds)


def site_log_with_leader(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                         cut: BlockCut | None = None) -> DataFrame:
    """``(hit_id, site, clicks, leader)``: the per-site count log and the running leader.

    ``leader`` is a struct ``(clicks, at, site)`` of the best log entry so far:
    most clicks, then the earliest entry (``at`` is the bit-inverted hit_id).

    Both use the same hit_id blocks.  Per (site, block) a grouped aggregate
    gives the rows and last hit, and an exclusive running sum over the
    site's blocks the clicks before the block; the log value of a hit is that
    plus its count inside the block.  A site's best entry in a block is its
    last one there, so the best entry of every block, and the best of all
    earlier blocks, come from those small per-(site, block) rows without
    recomputing the log.  Only the leader inside a block needs a window over
    the block's hits.
    """
    def entry(clicks, hit_id, site):
        return F.struct(clicks.alias("clicks"), F.bitwise_not(hit_id).alias("at"),
                        site.alias("site"))

    if cut is None:
        cut = block_cut("hit_id", hits.select("hit_id"), rows_per_block)
    if cut is None or cut.blocks <= 1:
        # One block: plain windows, bounded by rows_per_block rows.
        log_w = Window.partitionBy("site").orderBy("hit_id") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        log = hits.select("hit_id", "site").withColumn("clicks",
                                                        F.count(F.lit(1)).over(log_w))
        lead_w = Window.orderBy("hit_id", "clicks") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return log.withColumn("leader", F.max(entry(F.col("clicks"), F.col("hit_id"),
                                                    F.col("site"))).over(lead_w))
    # The site as a filled copy plus a null flag: the log's window, the block
    # summary and the join back share these plain columns, so the hits are
    # shuffled once for the log.
    h = (with_block(hits.select("hit_id", "site"), "hit_id", cut, _BLK)
         .withColumn("__sf", F.coalesce(F.col("site"), F.lit("")))
         .withColumn("__sn", F.col("site").isNull()))
    site_key = ["__sf", "__sn"]
    per_block = h.groupBy(*site_key, _BLK).agg(F.count(F.lit(1)).alias("cnt"),
                                               F.max("hit_id").alias("last")) \
        .withColumn("site", F.when(~F.col("__sn"), F.col("__sf")))
    site_w = Window.partitionBy(*site_key).orderBy(_BLK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("before",
                                     F.coalesce(F.sum("cnt").over(site_w), F.lit(0).cast("long")))

    inside_w = Window.partitionBy(*site_key, _BLK).orderBy("hit_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = h.withColumn("c_in", F.count(F.lit(1)).over(inside_w))
    carried = per_block.filter(F.col("before") > 0).select(*site_key, _BLK, "before")
    log = (inside.join(carried, on=[*site_key, _BLK], how="left")
           .select("hit_id", "site", _BLK,
                   (F.coalesce(F.col("before"), F.lit(0).cast("long")) + F.col("c_in"))
                   .alias("clicks")))

    best = per_block.groupBy(_BLK).agg(
        F.max(entry(F.col("before") + F.col("cnt"), F.col("last"), F.col("site"))).alias("best"))
    prior_w = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    prior = (best.select(F.col(_BLK).alias("p_blk"), F.max("best").over(prior_w).alias("prior"))
             .filter(F.col("prior").isNotNull()))
    within_w = Window.partitionBy(_BLK).orderBy("hit_id", "clicks") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = log.withColumn("in_block",
                         F.max(entry(F.col("clicks"), F.col("hit_id"), F.col("site")))
                         .over(within_w))
    return (led.join(prior, led[_BLK] == prior["p_blk"], "left")
            .select("hit_id", "site", "clicks",
                    F.greatest(F.col("prior"), F.col("in_block")).alias("leader")))


def most_clicked_running(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
                         ) -> DataFrame:
    """``(hit_id, site, clicks)``: after every hit, the site with the most clicks so far.

    A site that only equals the leader's count does not replace it: on equal
    counts the site that reached the count first stays ahead.
    """
    r = site_log_with_leader(hits, rows_per_block)
    return r.select("hit_id", F.col("leader.site").alias("site"),
                    F.col("leader.clicks").alias("clicks"))


def least_clicked_running(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
                          ) -> DataFrame:
    """``(hit_id, site, clicks)``: the smallest entry of the running count log so far.

    This is a minimum over a log of growing counts, not the least-clicked
    site.  Every site's count starts at 1 and only grows, so the log's first
    entry (the first hit's site with count 1) is a minimum that no later entry
    beats, and ties go to the earliest entry: every row carries it.  The plan
    is therefore one projection with a scalar subquery for the first hit's
    site, instead of a running scan over the log (``leader_log(..., "trailer")``
    gives the same rows the long way).  The true least clicked site is
    :func:`least_clicked`.
    """
    first_site = hits.select(F.min_by("site", "hit_id")).scalar()
    return hits.select("hit_id", first_site.alias("site"), F.lit(1).cast("long").alias("clicks"))


def clickstream_logs(hits: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
                     ) -> DataFrame:
    """All five update logs of the clickstream job, tagged by ``output``.

    ``pair`` (clicks per site and user), ``site`` (clicks per site),
    ``site_updates`` (pair updates per site, equal to ``site``), ``leader``
    and ``trailer`` (see :func:`least_clicked_running`: always the first
    hit's site with count 1).  The site log and the leader come from one
    pass (:func:`site_log_with_leader`).
    """
    cut = block_cut("hit_id", hits.select("hit_id"), rows_per_block)
    pair_cut = spare_small_keys(cut, hits, ["site", "user_id"])
    pair = pair_running_counts(hits, rows_per_block, pair_cut).select(
        F.lit("pair").alias("output"), "hit_id", "site", "user_id", "clicks")
    led = site_log_with_leader(hits, rows_per_block, cut)
    first_site = hits.select(F.min_by("site", "hit_id")).scalar()
    entries = F.array(
        F.struct(F.lit("site").alias("output"), F.col("site").alias("site"),
                 F.col("clicks").alias("clicks")),
        F.struct(F.lit("site_updates").alias("output"), F.col("site").alias("site"),
                 F.col("clicks").alias("clicks")),
        F.struct(F.lit("leader").alias("output"), F.col("leader.site").alias("site"),
                 F.col("leader.clicks").alias("clicks")),
        F.struct(F.lit("trailer").alias("output"), first_site.alias("site"),
                 F.lit(1).cast("long").alias("clicks")))
    per_site = (led.select("hit_id", F.explode(entries).alias("e"))
                .select("e.output", "hit_id", "e.site",
                        F.lit(None).cast("string").alias("user_id"), "e.clicks"))
    return pair.unionByName(per_site)


# --- table-level queries -------------------------------------------------------

def site_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_totals(_hits(spark, base_dir))


def site_user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_click_totals(_hits(spark, base_dir))


def user_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_totals(_hits(spark, base_dir))


def site_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_users(_hits(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention(_hits(spark, base_dir))


def site_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_users_estimate(_hits(spark, base_dir))


def most_clicked_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_clicked(_hits(spark, base_dir))


def least_clicked_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_clicked(_hits(spark, base_dir))


def duplicate_hit_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_deliveries(_hits(spark, base_dir))


def late_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_hit_rows(_hits(spark, base_dir))


def site_click_totals_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_running_counts(_hits(spark, base_dir))


def site_user_click_counts_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_running_counts(_hits(spark, base_dir))


def site_update_counts_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_update_counts(_hits(spark, base_dir))


def site_distinct_users_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_users_running(_hits(spark, base_dir))


def most_clicked_site_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_clicked_running(_hits(spark, base_dir))


def least_clicked_site_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_clicked_running(_hits(spark, base_dir))


def site_clicks_today_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_running_counts(_hits(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions(_hits(spark, base_dir))


def visitor_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_users(_hits(spark, base_dir))


def clickstream_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return clickstream_logs(_hits(spark, base_dir))


# --- reference SQL (DuckDB, over a view named site_hits) -------------------------

SITE_CLICK_TOTALS_SQL = """
SELECT site, CAST(count(*) AS BIGINT) AS clicks FROM site_hits GROUP BY site
"""

SITE_USER_CLICK_COUNTS_SQL = """
SELECT site, user_id, CAST(count(*) AS BIGINT) AS clicks FROM site_hits GROUP BY site, user_id
"""

USER_CLICK_TOTALS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT site) AS BIGINT) AS sites
FROM site_hits GROUP BY user_id
"""

SITE_DISTINCT_USERS_SQL = """
SELECT site, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM site_hits GROUP BY site
"""

DUPLICATE_HIT_DELIVERIES_SQL = """
SELECT site, CAST(count(DISTINCT hit_id) AS BIGINT) AS hits,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) - count(DISTINCT hit_id) AS BIGINT) AS copies
FROM site_hits GROUP BY site
"""

LATE_HITS_SQL = """
WITH timed AS (
  SELECT hit_id, site, seen_at, epoch_ms(seen_at) AS ms FROM site_hits
  WHERE seen_at IS NOT NULL),
seen AS (
  SELECT hit_id, site, seen_at, ms, ms - (ms % 300000 + 300000) % 300000 AS ws,
         max(ms) OVER (ORDER BY hit_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seen_ms
  FROM timed)
SELECT hit_id, site, seen_at, make_timestamp(ws * 1000) AS window_start, seen_ms
FROM seen WHERE seen_ms >= ws + 300000
"""

MOST_CLICKED_SITE_SQL = """
WITH log AS (
  SELECT hit_id, site,
         count(*) OVER (PARTITION BY site ORDER BY hit_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM site_hits),
top AS (SELECT max(n) AS m FROM log)
SELECT site, CAST(n AS BIGINT) AS clicks
FROM log, top WHERE n = m
ORDER BY hit_id LIMIT 1
"""

LEAST_CLICKED_SITE_SQL = """
SELECT site, CAST(count(*) AS BIGINT) AS clicks
FROM site_hits GROUP BY site ORDER BY clicks, site LIMIT 1
"""

SITE_CLICK_TOTALS_RUNNING_SQL = """
SELECT hit_id, site,
       CAST(count(*) OVER (PARTITION BY site ORDER BY hit_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS clicks
FROM site_hits
"""

SITE_USER_CLICK_COUNTS_RUNNING_SQL = """
SELECT hit_id, site, user_id,
       CAST(count(*) OVER (PARTITION BY site, user_id ORDER BY hit_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS clicks
FROM site_hits
"""

SITE_UPDATE_COUNTS_RUNNING_SQL = """
WITH pair_updates AS (
  SELECT hit_id, site,
         count(*) OVER (PARTITION BY site, user_id ORDER BY hit_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pair_clicks
  FROM site_hits)
SELECT hit_id, site,
       CAST(count(pair_clicks) OVER (PARTITION BY site ORDER BY hit_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS updates
FROM pair_updates
"""

SITE_DISTINCT_USERS_RUNNING_SQL = """
WITH firsts AS (
  SELECT site, user_id, min(hit_id) AS first_hit FROM site_hits GROUP BY site, user_id)
SELECT h.hit_id, h.site,
       CAST((SELECT count(*) FROM firsts f
             WHERE f.site = h.site AND f.first_hit <= h.hit_id) AS BIGINT) AS users
FROM site_hits h
"""

_LOG = """
log AS (
  SELECT hit_id, site,
         count(*) OVER (PARTITION BY site ORDER BY hit_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM site_hits)"""

_LOG_ORDER = "ORDER BY hit_id, n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

MOST_CLICKED_SITE_RUNNING_SQL = f"""
WITH {_LOG},
lead AS (
  SELECT hit_id, max({{'n': n, 'h': -hit_id, 's': site}}) OVER ({_LOG_ORDER}) AS m FROM log)
SELECT hit_id, m.s AS site, CAST(m.n AS BIGINT) AS clicks FROM lead
"""

LEAST_CLICKED_SITE_RUNNING_SQL = f"""
WITH {_LOG},
trail AS (
  SELECT hit_id, min({{'n': n, 'h': hit_id, 's': site}}) OVER ({_LOG_ORDER}) AS m FROM log)
SELECT hit_id, m.s AS site, CAST(m.n AS BIGINT) AS clicks FROM trail
"""

CLICKSTREAM_REPORT_SQL = f"""
WITH {_LOG},
pair AS (
  SELECT hit_id, site, user_id,
         count(*) OVER (PARTITION BY site, user_id ORDER BY hit_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM site_hits),
lt AS (
  SELECT hit_id, site, n,
         max({{'n': n, 'h': -hit_id, 's': site}}) OVER ({_LOG_ORDER}) AS hi,
         min({{'n': n, 'h': hit_id, 's': site}}) OVER ({_LOG_ORDER}) AS lo
  FROM log)
SELECT 'pair' AS output, hit_id, site, user_id, CAST(n AS BIGINT) AS clicks FROM pair
UNION ALL SELECT 'site', hit_id, site, NULL, CAST(n AS BIGINT) FROM lt
UNION ALL SELECT 'site_updates', hit_id, site, NULL, CAST(n AS BIGINT) FROM lt
UNION ALL SELECT 'leader', hit_id, hi.s, NULL, CAST(hi.n AS BIGINT) FROM lt
UNION ALL SELECT 'trailer', hit_id, lo.s, NULL, CAST(lo.n AS BIGINT) FROM lt
"""

SITE_CLICKS_TODAY_RUNNING_SQL = """
SELECT hit_id, site, CAST(seen_at AS DATE) AS day,
       count(*) OVER (PARTITION BY site, CAST(seen_at AS DATE) ORDER BY hit_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM site_hits WHERE seen_at IS NOT NULL
"""

USER_SESSIONS_SQL = """
WITH spaced AS (
  SELECT *, lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at, hit_id) AS previous
  FROM site_hits WHERE seen_at IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR seen_at - previous > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY seen_at, hit_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM spaced)
SELECT user_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS clicks,
       count(DISTINCT site) AS sites, first(site ORDER BY seen_at, hit_id) AS entry_site,
       last(site ORDER BY seen_at, hit_id) AS exit_site
FROM numbered GROUP BY user_id, visit
"""

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(seen_at AS DATE) AS day FROM site_hits WHERE seen_at IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort FROM days GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS users FROM firsts GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_after, users, count(*) AS active, count(*) / users AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day, users
"""
