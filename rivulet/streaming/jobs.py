"""Streaming forms of the jobs: file-stream sources, stateful logs, windows, sinks.

Sources watch a folder: new Parquet (or text) files are picked up in the
order they arrive, ``max_files_per_trigger`` at a time, so a feed appended in
order is processed in order.  Sinks are file sinks (Parquet, text, or
partitioned text) or the console; every started query has a checkpoint
folder, so a stopped query resumes where it left off with exactly-once file
output.  ``trigger="available_now"`` processes what is there and stops.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.parse import parse_fields
from rivulet.functions.text import (is_strict_int32, strict_int32, strip_one_trailing_cr,
                                    tuple_text)
from rivulet.plans.numbers import parity
from rivulet.sinks.files import print_rows
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.running import Fold, running_stream

PAYLOAD = ("category", "product")


# --- sources -------------------------------------------------------------------

def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files of one table appearing in ``folder``, with the table's fixed schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def text_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Text files appearing in ``folder``, one ``value`` row per line."""
    r = spark.readStream.schema("value STRING")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.option("lineSep", "\n").text(folder)


def text_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Text files appearing in ``folder``, with what it takes to number their lines.

    Lines follow each other by the time their file was written, then by its path;
    :meth:`rivulet.streaming.LiveBatch.numbered` gives them their numbers.
    """
    return text_stream(spark, folder, max_files_per_trigger).select(
        "value", F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed.

    Spark's socket source runs on the driver and cannot replay after a
    failure, so it suits demonstrations; a watched folder is the scalable form.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).load())


# --- sinks ---------------------------------------------------------------------

def start(df: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
          trigger: str = "available_now", partition_by: Sequence[str] = (),
          output_mode: str = "append", query_name: str | None = None) -> StreamingQuery:
    """Start a streaming query writing ``df`` to ``path`` (or the console).

    ``trigger``: ``available_now`` (process what exists, then stop) or a
    processing-time interval such as ``"10 seconds"`` for a long-running query.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if fmt == "console":  # Spark's own console sink prints only the first rows of a micro-batch
        w = w.foreachBatch(lambda batch, _: print_rows(batch))
    else:
        w = w.format(fmt).option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w.start()


# --- stateful logs -----------------------------------------------------------------

def monthly_mean_stream(tx: DataFrame) -> DataFrame:
    """``(seq, month, avg_profit)``: one running mean update per sale line."""
    r = running_stream(tx, ["month"], "seq",
                       [Fold("psum", "sum", "profit"), Fold("lines", "count")],
                       ["seq", "month"], "seq long, month string, psum long, lines long")
    return r.select("seq", "month", (F.col("psum").cast("double") / F.col("lines"))
                    .alias("avg_profit"))


def monthly_totals_stream(tx: DataFrame) -> DataFrame:
    """``(seq, month, category, product, profit_sum, lines)`` per sale line."""
    r = running_stream(tx, ["month"], "seq",
                       [Fold("first", "first_row", payload=PAYLOAD),
                        Fold("profit_sum", "sum", "profit"), Fold("lines", "count")],
                       ["seq", "month"],
                       "seq long, month string, first_category string, first_product string, "
                       "profit_sum long, lines long")
    return r.select("seq", "month", F.col("first_category").alias("category"),
                    F.col("first_product").alias("product"), "profit_sum", "lines")


def monthly_extremes_stream(tx: DataFrame) -> DataFrame:
    """The four running extreme logs, tagged by ``output``, one row of each per sale line."""
    r = running_stream(
        tx, ["month"], "seq",
        [Fold("first", "first_row", payload=PAYLOAD), Fold("lo", "min", "profit"),
         Fold("hi", "max", "profit"), Fold("lo_row", "min_row", "profit", PAYLOAD),
         Fold("hi_row", "max_row", "profit", PAYLOAD)],
        ["seq", "month"],
        "seq long, month string, first_category string, first_product string, lo int, hi int, "
        "lo_row int, lo_row_category string, lo_row_product string, "
        "hi_row int, hi_row_category string, hi_row_product string")

    def entry(kind, cat, prod, profit):
        return F.struct(F.lit(kind).alias("output"), F.col(cat).alias("category"),
                        F.col(prod).alias("product"), F.col(profit).alias("profit"))

    logs = F.array(entry("min", "first_category", "first_product", "lo"),
                   entry("max", "first_category", "first_product", "hi"),
                   entry("min_by", "lo_row_category", "lo_row_product", "lo_row"),
                   entry("max_by", "hi_row_category", "hi_row_product", "hi_row"))
    return (r.select("seq", "month", F.explode(logs).alias("o"))
            .select("o.output", "seq", "month", "o.category", "o.product", "o.profit"))


def name_counts_stream(lines: DataFrame, prefix: str = "N") -> DataFrame:
    """``(line_id, name, count)``: one running count update per kept name line."""
    kept = (lines.select("line_id", strip_one_trailing_cr("value").alias("name"))
            .filter(F.col("name").startswith(prefix)))
    return running_stream(kept, ["name"], "line_id", [Fold("count", "count")],
                          ["line_id", "name"], "line_id long, name string, count long")


def text_name_counts_stream(lines: DataFrame, prefix: str = "N") -> DataFrame:
    """``(name, count)``: running name counts over raw text lines (``value``).

    Raw lines carry no line number, so among equal names within a micro-batch
    which line gets which count is arbitrary; the updates, as a multiset, are
    the same as with line order.
    """
    kept = (lines.select(strip_one_trailing_cr("value").alias("name"),
                         F.lit(0).cast("long").alias("arrival"))
            .filter(F.col("name").startswith(prefix)))
    return running_stream(kept, ["name"], "arrival", [Fold("count", "count")], ["name"],
                          "name string, count long")


def text_ticks(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``(seq, ms, value)`` from numbered ``ms,value`` lines; a malformed line fails the query."""
    ticks = parse_fields(lines, [("ms", 0, "bigint"), ("value", 1, "bigint")], keep=["line_no"], sep=sep)
    return ticks.withColumnRenamed("line_no", "seq")


def site_counts_stream(hits: DataFrame, name: str = "clicks") -> DataFrame:
    """``(hit_id, site, <name>)``: running clicks per site, one update per hit."""
    return running_stream(hits, ["site"], "hit_id", [Fold(name, "count")], ["hit_id", "site"],
                          f"hit_id long, site string, {name} long")


def pair_counts_stream(hits: DataFrame) -> DataFrame:
    """``(hit_id, site, user_id, clicks)``: running clicks per (site, user) pair."""
    return running_stream(hits, ["site", "user_id"], "hit_id", [Fold("clicks", "count")],
                          ["hit_id", "site", "user_id"],
                          "hit_id long, site string, user_id string, clicks long")


def first_visits_stream(hits: DataFrame) -> DataFrame:
    """``(hit_id, site, visit)``: 1 on the first hit of each (site, user) pair, else 0.

    State per pair is one flag, kept for the whole stream.  This is the first
    of two queries for running distinct users at scale.
    """
    r = running_stream(hits, ["site", "user_id"], "hit_id", [Fold("visit", "first_flag")],
                       ["hit_id", "site"], "hit_id long, site string, visit long")
    return r


def distinct_users_from_visits_stream(visits: DataFrame) -> DataFrame:
    """``(hit_id, site, users)``: running sum of first-visit marks per site.

    Reads the log written by :func:`first_visits_stream`; both copies of a
    twice-delivered hit get the same count.  State per site is one number.
    Read the log with whole micro-batches per trigger so entries stay in order.
    """
    return running_stream(visits, ["site"], "hit_id", [Fold("users", "sum", "visit", peers=True)],
                          ["hit_id", "site"], "hit_id long, site string, users long")


# --- stateless ------------------------------------------------------

def even_odd_stream(lines: DataFrame) -> DataFrame:
    """``(route, value)`` text rows: ``even``/``odd`` numbers, ``rejected`` lines with their id.

    Written with ``partition_by=["route"]`` this is one exactly-once file sink
    with a folder per route.
    """
    clean = strip_one_trailing_cr("value")
    valid = is_strict_int32(clean)
    n = strict_int32(clean)
    route = F.when(valid, parity(n)).otherwise(F.lit("rejected"))
    text = F.when(valid, n.cast("string")).otherwise(
        F.concat_ws(",", F.col("line_id").cast("string"), F.col("value")))
    return lines.select(route.alias("route"), text.alias("value"))


def as_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(a,b,c)`` text column, for a text sink."""
    return df.select(tuple_text(*columns).alias("value"))
