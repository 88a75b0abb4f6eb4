"""File-to-file jobs: read inputs, run one analytics plan, write its outputs.

Each ``run_*`` function reads its inputs from paths, builds the plan from
:mod:`rivulet.plans`, and writes plain-text outputs that refuse to overwrite
an existing path (``mode="errorifexists"``).  Inputs are either the Parquet
tables the jobs are defined on (``fmt="parquet"``, the default) or raw text
files (``fmt="text"``: one line per row).  Jobs whose results depend on
arrival order take it from a column of the table, or from the line number of
raw sale and click lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans import clicks, names, numbers, people, profits, rides, seeds, ticks
from rivulet.functions.text import tuple_text
from rivulet.sinks.files import (DEFAULT_MODE, fan_out, write_delimited, write_lines,
                                 write_table, write_tuples)
from rivulet.sources.lines import read_numbered_lines
from rivulet.sources.tables import SCHEMAS, read_lines, read_typed_csv


def read_input(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one job input with its fixed schema.

    ``fmt="text"`` reads raw lines into ``value``; when the table has an id
    column, a unique (not consecutive) id is added with
    ``monotonically_increasing_id`` so quarantined lines can be traced.
    """
    schema = SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "text" and table == "transactions":
        return profits.typed_sales(read_numbered_lines(spark, path), strict=True) \
            .withColumnRenamed("line_no", "seq")
    if fmt == "text" and table == "site_hits":
        return clicks.typed_clicks(read_numbered_lines(spark, path)).withColumnRenamed("line_no", "hit_id")
    if fmt == "text":
        lines = read_lines(spark, path)
        id_col = schema.fieldNames()[0]
        if "value" in schema.fieldNames() and id_col != "value":
            lines = lines.select(F.monotonically_increasing_id().alias(id_col), "value")
            if "source" in schema.fieldNames():
                lines = lines.withColumn("source", F.input_file_name())
        return lines
    if fmt == "csv":
        return read_typed_csv(spark, path, schema)
    raise ValueError(f"unknown input format {fmt!r}")


def run_name_count(spark: SparkSession, input_path: str, output_path: str,
                   fmt: str = "text", prefix: str = names.DEFAULT_PREFIX,
                   mode: str = DEFAULT_MODE) -> None:
    """Write one ``name count`` line per name, space-separated, no header."""
    lines = read_input(spark, input_path, "name_lines", fmt)
    write_delimited(names.count_names(lines, prefix), output_path, ["name", "count"], sep=" ",
                    mode=mode)


def run_people_with_location(spark: SparkSession, people_path: str, locations_path: str,
                             output_path: str, fmt: str = "csv",
                             mode: str = DEFAULT_MODE) -> None:
    """Write ``id,name,state`` lines; typed CSV inputs fail on rows that do not fit."""
    ppl = read_input(spark, people_path, "people", fmt)
    loc = read_input(spark, locations_path, "locations", fmt)
    write_delimited(people.with_location(ppl, loc), output_path, ["id", "name", "state"],
                    mode=mode)


def run_cab_ride_report(spark: SparkSession, input_path: str, top_path: str, pickup_path: str,
                        driver_path: str, rejected_path: str | None = None,
                        fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write the top destination, mean per pickup and mean per driver as comma-separated lines.

    Lines left out are written with their ``line_id`` and reason when
    ``rejected_path`` is given.  All three outputs come from one scan.
    """
    lines = read_input(spark, input_path, "ride_lines", fmt)
    report = rides.ride_report(rides.typed_rides(lines))

    def part(name):
        return lambda r: r.filter(F.col("report") == name)

    outputs = {
        "top": lambda r: write_delimited(part("top_destination")(r), top_path,
                                         ["name", "total"], mode=mode),
        "pickup": lambda r: write_delimited(part("pickup_mean")(r), pickup_path,
                                            ["name", "mean"], mode=mode),
        "driver": lambda r: write_delimited(part("driver_mean")(r), driver_path,
                                            ["name", "mean"], mode=mode),
    }
    # The report is one scan of the input and has a row per zone or driver:
    # it is computed once and kept while the three outputs are written.
    fan_out(report, outputs)
    if rejected_path:
        write_delimited(rides.rejected(lines), rejected_path, ["line_id", "reason", "value"],
                        mode=mode)


def run_rides_typed(spark: SparkSession, input_path: str, output_path: str,
                    fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write the typed rides of the good lines as a Parquet table."""
    write_table(rides.typed_rides(read_input(spark, input_path, "ride_lines", fmt)),
                output_path, mode=mode)


def run_profit_extremes(spark: SparkSession, input_path: str, output_path: str,
                        fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write the four running extreme logs as ``(month,category,product,profit,1)`` tuples.

    One pass writes ``output_path/output=min``, ``output=min_by``,
    ``output=max`` and ``output=max_by``: the logs are computed once, with
    nothing cached.
    """
    tx = read_input(spark, input_path, "transactions", fmt)
    logs = profits.running_extremes(tx)
    lines = logs.select("output", tuple_text("month", "category", "product", "profit",
                                             F.lit(1)).alias("value"))
    lines.write.mode(mode).partitionBy("output").option("lineSep", "\n").text(output_path)


def run_monthly_mean(spark: SparkSession, input_path: str, output_path: str,
                     fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write one ``(month,avg)`` tuple per sale line."""
    tx = read_input(spark, input_path, "transactions", fmt)
    write_tuples(profits.running_mean_profit(tx), output_path, ["month", "avg_profit"], mode=mode)


def run_clickstream(spark: SparkSession, input_path: str, pairs_path: str,
                    site_updates_path: str, fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write the pair log ``(site,user,clicks)`` and the site update log ``(site,updates)``."""
    hits = read_input(spark, input_path, "site_hits", fmt)
    write_tuples(clicks.pair_running_counts(hits), pairs_path, ["site", "user_id", "clicks"],
                 mode=mode)
    write_tuples(clicks.site_update_counts(hits), site_updates_path, ["site", "updates"],
                 mode=mode)


def run_even_odd(spark: SparkSession, input_path: str, even_path: str, odd_path: str,
                 rejected_path: str | None = None, fmt: str = "parquet",
                 mode: str = DEFAULT_MODE) -> None:
    """Write even and odd numbers to two text outputs; invalid lines to a third."""
    lines = read_input(spark, input_path, "number_lines", fmt)
    parsed = numbers.parse_numbers(lines)
    # Reading the lines once per output is cheaper than keeping the whole input.
    for path, rest in ((even_path, F.col("n") % 2 == 0), (odd_path, F.col("n") % 2 != 0)):
        write_lines(parsed.filter(F.col("valid") & rest), F.col("n").cast("string"), path, mode)
    if rejected_path:
        write_delimited(parsed.filter(~F.col("valid")), rejected_path, ["line_id", "value"], mode=mode)


def run_steps_to_ten(spark: SparkSession, input_path: str, output_path: str,
                     max_steps: int | None = None, mode: str = DEFAULT_MODE) -> None:
    """Write ``(10,steps)`` per seed; fails when a seed cannot finish within ``max_steps``."""
    out = seeds.count_to_ten(read_input(spark, input_path, "seeds"), max_steps=max_steps)
    write_tuples(out, output_path, ["value", "steps"], mode=mode)


def run_tick_window_sums(spark: SparkSession, input_path: str, output_path: str,
                         late_path: str | None = None, size_ms: int = ticks.FIVE_SECONDS_MS,
                         mode: str = DEFAULT_MODE) -> None:
    """Write ``(first_ms,total)`` per window; late rows to a side output when asked."""
    t = read_input(spark, input_path, "ticks")
    write_tuples(ticks.on_time_window_sums(t, size_ms), output_path, ["first_ms", "total"],
                 mode=mode)
    if late_path:
        write_delimited(ticks.late_rows(t, size_ms), late_path,
                        ["seq", "ms", "value", "seen_ms"], mode=mode)



# --- streaming runners -------------------------------------------------------------

# Jobs that :mod:`rivulet.streaming.logs` alone has.
LOG_JOBS = ("category-drawdown", "sale-alerts", "clickstream")

STREAM_JOBS = LOG_JOBS + ("name-counts", "monthly-mean", "monthly-totals", "monthly-extremes",
               "site-counts", "pair-counts", "site-updates", "leader", "trailer",
               "first-visits", "distinct-users-from-visits", "even-odd",
               "tick-windows")

# Tuple text written for each streaming job (columns of its update rows).
_STREAM_TUPLES = {
    "name-counts": ["name", "count"],
    "monthly-mean": ["month", "avg_profit"],
    "monthly-totals": ["month", "category", "product", "profit_sum", "lines"],
    "site-counts": ["site", "clicks"],
    "site-updates": ["site", "updates"],
    "pair-counts": ["site", "user_id", "clicks"],
    "first-visits": ["hit_id", "site", "visit"],
    "distinct-users-from-visits": ["site", "users"],
}


def stream_updates(spark: SparkSession, job: str, feed: str, text: bool = False,
                   files_per_batch: int = 1) -> DataFrame:
    """The streaming DataFrame of one job's typed update rows, reading ``feed``.

    ``text=True`` reads raw text lines instead of Parquet tables (name-counts:
    one name per line).  ``distinct-users-from-visits`` reads the Parquet output
    of ``first-visits``: it is a second query over the first one's log.
    """
    from rivulet import streaming as st

    def feed_of(table):
        return st.table_stream(spark, feed, table, files_per_batch)

    def log_of(ddl):
        # Whole micro-batches of the first query per trigger keep its log in order.
        return spark.readStream.schema(ddl).parquet(feed)

    if text and job == "name-counts":
        return st.text_name_counts_stream(st.text_stream(spark, feed, files_per_batch))
    if job == "name-counts":
        return st.name_counts_stream(feed_of("name_lines"))
    if job == "monthly-mean":
        return st.monthly_mean_stream(feed_of("transactions"))
    if job == "monthly-totals":
        return st.monthly_totals_stream(feed_of("transactions"))
    if job == "monthly-extremes":
        return st.monthly_extremes_stream(feed_of("transactions"))
    if job == "site-counts":
        return st.site_counts_stream(feed_of("site_hits"))
    if job == "site-updates":
        return st.site_counts_stream(feed_of("site_hits"), name="updates")
    if job == "pair-counts":
        return st.pair_counts_stream(feed_of("site_hits"))
    if job == "first-visits":
        return st.first_visits_stream(feed_of("site_hits"))
    if job == "distinct-users-from-visits":
        return st.distinct_users_from_visits_stream(log_of("hit_id long, site string, visit long"))
    if job == "even-odd":
        return st.even_odd_stream(feed_of("number_lines"))
    raise ValueError(f"unknown streaming job {job!r}; one of {STREAM_JOBS}")


def start_stream(spark: SparkSession, job: str, feed: str, output: str | None, checkpoint: str,
                 trigger: str = "available_now", console: bool = False,
                 output_format: str = "text", size_ms: int = ticks.FIVE_SECONDS_MS,
                 text: bool = False, files_per_batch: int = 1, hot_keys: bool = False):
    """Start one streaming job over the Parquet files arriving in ``feed``.

    ``output_format="text"`` writes each update as tuple text (``(name,count)``,
    ``(month,avg)``, ...), ``"parquet"`` writes the typed update rows (the
    form a second query reads); either way exactly once per micro-batch, with
    the query's ``checkpoint``.  ``console=True`` prints the updates instead.
    monthly-extremes and even-odd write one folder per log or route; leader
    and trailer write Parquet rows per micro-batch (see
    :func:`rivulet.streaming.start_leader_batches`), reading the Parquet output
    of site-counts.  ``files_per_batch`` is how many new files a micro-batch
    takes: raise it for feeds of many small files.  Returns the running query.

    Text feeds of sales, clicks and numbers, and with ``hot_keys`` their tables too, go through
    :func:`rivulet.streaming.start_log`: it numbers lines across files and spreads the rows of one
    month or site over many tasks. It writes a folder per micro-batch.
    """
    from rivulet import streaming as st

    if console:
        output = None
    if job in LOG_JOBS or (job in st.LOGS and (text or hot_keys)):
        return st.start_log(spark, job, feed, output, checkpoint, text, files_per_batch, trigger,
                            as_text=output_format == "text")
    if text and job not in ("name-counts", "tick-windows"):
        raise ValueError(f"{job} reads no raw text")
    if job == "tick-windows":
        feed_rows = (st.text_feed(spark, feed, files_per_batch) if text
                     else st.table_stream(spark, feed, "ticks", files_per_batch))
        return st.start_window_batches(feed_rows, output, checkpoint, size_ms, trigger=trigger,
                                       as_text=output_format == "text")
    if job in ("leader", "trailer"):
        # Spread each micro-batch of the log over tasks; output is Parquet
        # rows (hit_id, site, clicks) per batch id.
        log = spark.readStream.schema("hit_id long, site string, clicks long").parquet(feed)
        return st.start_leader_batches(log, output, checkpoint, which=job, trigger=trigger)
    updates = stream_updates(spark, job, feed, text, files_per_batch)
    partition_by: tuple[str, ...] = ()
    if job == "monthly-extremes":
        partition_by = ("output",)
        if output_format == "text" or console:
            updates = updates.select("output", tuple_text(
                "month", "category", "product", "profit", F.lit(1)).alias("value"))
    elif job == "even-odd":
        partition_by = ("route",)
    elif output_format == "text" or console:
        updates = st.as_tuples(updates, _STREAM_TUPLES[job])
    fmt = "console" if console else output_format
    return st.start(updates, output, checkpoint, fmt=fmt, trigger=trigger,
                    partition_by=partition_by)
