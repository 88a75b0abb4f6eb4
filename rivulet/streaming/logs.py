"""The running logs of sales, clicks and numbers on streams, from tables or raw text lines.

Each job is the batch job's plan applied to every micro-batch, see :mod:`rivulet.streaming.live`.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import tuple_text
from rivulet.plans import clicks, numbers, profits
from rivulet.streaming.jobs import table_stream, text_feed
from rivulet.streaming.live import LiveBatch, start_live

Outputs = dict[str, DataFrame]


def _sales(batch: LiveBatch, text: bool) -> DataFrame:
    if not text:
        return batch.rows
    return profits.typed_sales(batch.numbered().rows, strict=True).withColumnRenamed("line_no", "seq")


def _clicks(batch: LiveBatch, text: bool) -> DataFrame:
    return clicks.typed_clicks(batch.numbered().rows).withColumnRenamed("line_no", "hit_id") if text else batch.rows


def _numbers(batch: LiveBatch, text: bool) -> DataFrame:
    return batch.numbered().rows.withColumnRenamed("line_no", "line_id") if text else batch.rows


def monthly_mean(batch: LiveBatch, text: bool = False) -> Outputs:
    """The month's mean profit after every sale."""
    return {"": profits.running_mean_profit(_sales(batch, text), run=batch.running("months"))}


def monthly_totals(batch: LiveBatch, text: bool = False) -> Outputs:
    """The month's profit and number of lines after every sale."""
    return {"": profits.running_totals(_sales(batch, text), run=batch.running("months"))}


def monthly_extremes(batch: LiveBatch, text: bool = False) -> Outputs:
    """The four logs of the month's lowest and highest profits, an output each."""
    logs = profits.running_extremes(_sales(batch, text), run=batch.running("months"))
    return {kind: logs.where(F.col("output") == kind).drop("output") for kind in profits.EXTREME_KINDS}


def category_drawdown(batch: LiveBatch, text: bool = False) -> Outputs:
    """How far the category's profits have ever fallen from a high, after every sale."""
    return {"": profits.category_drawdown(_sales(batch, text), run=batch.merging("categories"))}


def sale_alerts(batch: LiveBatch, text: bool = True) -> Outputs:
    """``alerts`` for profits far from the category's past, and the ``rejected`` lines."""
    if not text:
        sales = batch.rows.withColumnRenamed("seq", "line_no")
        return {"alerts": profits.unusual_profits(sales, run=batch.running("categories"))}
    lines = batch.numbered().rows
    return {"alerts": profits.unusual_profits(profits.typed_sales(lines), run=batch.running("categories")),
            "rejected": profits.rejected_sales(lines)}


def clickstream(batch: LiveBatch, text: bool = False) -> Outputs:
    """Both click logs: clicks so far per site and user, and updates so far per site."""
    hits = _clicks(batch, text)
    return {"pairs": clicks.pair_running_counts(hits, run=batch.running("pairs")),
            "sites": clicks.site_running_counts(hits, name="updates", run=batch.running("sites"))}


def site_counts(batch: LiveBatch, text: bool = False) -> Outputs:
    """The site's clicks after every click."""
    return {"": clicks.site_running_counts(_clicks(batch, text), run=batch.running("sites"))}


def even_odd(batch: LiveBatch, text: bool = False) -> Outputs:
    """Even and odd numbers, and the lines that are no numbers."""
    lines = _numbers(batch, text)
    routed = numbers.split_even_odd(lines)
    return {"even": routed.where("parity = 'even'").drop("parity"), "odd": routed.where("parity = 'odd'").drop("parity"),
            "rejected": numbers.invalid_lines(lines)}


# Each job with the table it reads, and the columns its tuple text leaves out.
LOGS: dict[str, tuple[Callable[..., Outputs], str, tuple[str, ...]]] = {
    "monthly-mean": (monthly_mean, "transactions", ("seq",)),
    "monthly-totals": (monthly_totals, "transactions", ("seq",)),
    "monthly-extremes": (monthly_extremes, "transactions", ("seq",)),
    "category-drawdown": (category_drawdown, "transactions", ("seq",)),
    "sale-alerts": (sale_alerts, "transactions", ()),
    "clickstream": (clickstream, "site_hits", ("hit_id",)),
    "site-counts": (site_counts, "site_hits", ("hit_id",)),
    "even-odd": (even_odd, "number_lines", ()),
}


def start_log(spark: SparkSession, job: str, feed: str, output: str | None, checkpoint: str, text: bool = False,
              files_per_batch: int | None = 1, trigger: str = "available_now", as_text: bool = False) -> StreamingQuery:
    """Start one of :data:`LOGS` over the Parquet files, or with ``text`` the raw lines, arriving in ``feed``.

    With ``as_text``, and when printed, rows are tuple text such as ``(June,11.0)``.
    """
    make, table, hidden = LOGS[job]
    stream = text_feed(spark, feed, files_per_batch) if text else table_stream(spark, feed, table, files_per_batch)

    def outputs(batch: LiveBatch) -> Outputs:
        made = make(batch, text)
        if not as_text and output is not None:
            return made
        return {name: df.select(tuple_text(*(c for c in df.columns if c not in hidden)).alias("value"))
                for name, df in made.items()}

    return start_live(stream, outputs, output, checkpoint, trigger, "text" if as_text else "parquet")
