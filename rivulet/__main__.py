"""Command line: ``python -m rivulet <job> [options]`` runs one file-to-file job.

Examples::

    python -m rivulet name-count --input names.txt --output counts
    python -m rivulet people-with-location --people person.csv \\
        --locations location.csv --output joined
    python -m rivulet cab-rides --input ride_lines.parquet --top top \\
        --pickup by_pickup --driver by_driver --rejected rejected
    python -m rivulet stream monthly-mean --feed /feeds/transactions \\
        --checkpoint /chk/mean --console --trigger "10 seconds"

On a cluster, submit this module with ``spark-submit``; the session's master
and settings come from the launcher.
"""

from __future__ import annotations

import argparse
import sys

from rivulet import jobs
from rivulet.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rivulet", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from the launcher)")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("name-count", help="count names starting with a prefix")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="text", choices=["text", "parquet"])
    s.add_argument("--prefix", default="N")

    s = sub.add_parser("people-with-location", help="join people with their locations")
    s.add_argument("--people", required=True)
    s.add_argument("--locations", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="csv", choices=["csv", "parquet"])

    s = sub.add_parser("cab-rides", help="top destination and mean passengers")
    s.add_argument("--input", required=True)
    s.add_argument("--top", required=True)
    s.add_argument("--pickup", required=True)
    s.add_argument("--driver", required=True)
    s.add_argument("--rejected", default=None)
    s.add_argument("--format", default="parquet", choices=["text", "parquet"])

    s = sub.add_parser("profit-extremes", help="running profit min/max logs per month")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True, help="folder for the four logs")
    s.add_argument("--format", default="parquet", choices=["text", "parquet"])

    s = sub.add_parser("monthly-mean", help="running mean profit per month")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["text", "parquet"])

    s = sub.add_parser("clickstream", help="running pair and site update logs")
    s.add_argument("--input", required=True)
    s.add_argument("--pairs", required=True)
    s.add_argument("--site-updates", required=True)
    s.add_argument("--format", default="parquet", choices=["text", "parquet"])

    s = sub.add_parser("even-odd", help="route numbers to even and odd outputs")
    s.add_argument("--input", required=True)
    s.add_argument("--even", required=True)
    s.add_argument("--odd", required=True)
    s.add_argument("--rejected", default=None)
    s.add_argument("--format", default="parquet", choices=["text", "parquet"])

    s = sub.add_parser("steps-to-ten", help="iterate seeds up to ten")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--max-steps", type=int)

    s = sub.add_parser("tick-windows", help="five-second event-time window sums")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--late", default=None)
    s.add_argument("--size-ms", type=int, default=5_000)

    s = sub.add_parser("stream", help="run a streaming job over a watched folder")
    s.add_argument("name", choices=jobs.STREAM_JOBS)
    s.add_argument("--feed", required=True, help="folder where Parquet files arrive")
    s.add_argument("--output", default=None, help="output folder (omit with --console)")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="available_now",
                   help="available_now, or an interval such as '10 seconds'")
    s.add_argument("--console", action="store_true", help="print updates instead")
    s.add_argument("--output-format", default="text", choices=["text", "parquet"],
                   help="tuple text, or typed Parquet rows for a second query to read")
    s.add_argument("--size-ms", type=int, default=5_000, help="window size for tick-windows")
    s.add_argument("--files-per-batch", type=int, default=1,
                   help="new files taken by each micro-batch, in order of arrival")
    s.add_argument("--text", action="store_true",
                   help="the feed holds raw text lines of names, sales, clicks, numbers or ticks")
    s.add_argument("--hot-keys", action="store_true",
                   help="spread the rows of one month or site over many tasks")
    return p


def main(argv: list[str] | None = None) -> int:
    a = _parser().parse_args(argv)
    spark = build_session(a.master)
    if a.job == "name-count":
        jobs.run_name_count(spark, a.input, a.output, fmt=a.format, prefix=a.prefix)
    elif a.job == "people-with-location":
        jobs.run_people_with_location(spark, a.people, a.locations, a.output, fmt=a.format)
    elif a.job == "cab-rides":
        jobs.run_cab_ride_report(spark, a.input, a.top, a.pickup, a.driver, a.rejected,
                                 fmt=a.format)
    elif a.job == "profit-extremes":
        jobs.run_profit_extremes(spark, a.input, a.output, fmt=a.format)
    elif a.job == "monthly-mean":
        jobs.run_monthly_mean(spark, a.input, a.output, fmt=a.format)
    elif a.job == "clickstream":
        jobs.run_clickstream(spark, a.input, a.pairs, a.site_updates, fmt=a.format)
    elif a.job == "even-odd":
        jobs.run_even_odd(spark, a.input, a.even, a.odd, a.rejected, fmt=a.format)
    elif a.job == "steps-to-ten":
        jobs.run_steps_to_ten(spark, a.input, a.output, max_steps=a.max_steps)
    elif a.job == "tick-windows":
        jobs.run_tick_window_sums(spark, a.input, a.output, a.late, size_ms=a.size_ms)
    elif a.job == "stream":
        query = jobs.start_stream(spark, a.name, a.feed, a.output, a.checkpoint,
                                  trigger=a.trigger, console=a.console,
                                  output_format=a.output_format, size_ms=a.size_ms,
                                  text=a.text, files_per_batch=a.files_per_batch, hot_keys=a.hot_keys)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
