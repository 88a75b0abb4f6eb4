"""Monthly profit jobs over sale lines: running totals, means, extremes, summaries.

Input: ``transactions(seq, day, month, category, product, profit)`` where
``seq`` is arrival order.  The key is the month name exactly as written
("June", "june" and "June " are three keys); ``day`` is never used to derive
it.  Sums are exact 64-bit.

Running jobs emit one row per input row and use the blocked running scan
(:mod:`rivulet.operators.running`), so a month holding a large share of the
lines is still spread over many tasks.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_fields
from rivulet.operators.aggregates import totals_by
from rivulet.operators.running import (DEFAULT_ROWS_PER_BLOCK, MERGE_ROWS_PER_BLOCK, running,
                                       running_count, running_first_row, running_max,
                                       running_max_row, running_merge, running_min, running_min_row, running_sum)
from rivulet.sources.tables import read_table

PAYLOAD = ("category", "product")
# Where the fields stand in a raw sale line.
SALE_FIELDS = [("month", 1, "string"), ("category", 2, "string"), ("product", 3, "string"),
               ("profit", 4, "int")]
# The four running extreme logs: min and max keep the month's first line's
# fields, min_by and max_by emit the whole lowest or highest line.
EXTREME_KINDS = ("min", "max", "min_by", "max_by")


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transactions")


# --- running forms -------------------------------------------------------------

def running_mean_profit(tx: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        run: Callable[..., DataFrame] = running) -> DataFrame:
    """``(seq, month, avg_profit)``: the month's mean profit after every line."""
    r = run(tx.select("seq", "month", "profit"), ["month"], "seq",
                [running_sum("psum", F.col("profit").cast("long")), running_count("lines")],
                rows_per_block=rows_per_block)
    return r.select("seq", "month",
                    (F.col("psum").cast("double") / F.col("lines")).alias("avg_profit"))


def running_totals(tx: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   run: Callable[..., DataFrame] = running) -> DataFrame:
    """Running profit sum and line count per month, with the month's first line's fields.

    The fields other than profit and count stay those of the month's first
    line, which is how a keyed reduce that folds new lines into its
    accumulator behaves (profits 12 then 10 give (12, 1) then (22, 2)).
    """
    r = run(tx.select("seq", "month", *PAYLOAD, "profit"), ["month"], "seq",
            [running_first_row("first", "seq", PAYLOAD),
             running_sum("profit_sum", F.col("profit").cast("long")),
             running_count("lines")],
            rows_per_block=rows_per_block)
    return r.select("seq", "month", F.col("first.category").alias("category"),
                    F.col("first.product").alias("product"), "profit_sum", "lines")


def _extremes(tx: DataFrame, which: set[str], rows_per_block: int,
              run: Callable[..., DataFrame] = running) -> DataFrame:
    aggs = []
    if which & {"min", "max"}:
        aggs.append(running_first_row("first", "seq", PAYLOAD))
    if "min" in which:
        aggs.append(running_min("lo", "profit"))
    if "max" in which:
        aggs.append(running_max("hi", "profit"))
    if "min_by" in which:
        aggs.append(running_min_row("lo_row", "profit", "seq", PAYLOAD))
    if "max_by" in which:
        aggs.append(running_max_row("hi_row", "profit", "seq", PAYLOAD))
    return run(tx.select("seq", "month", *PAYLOAD, "profit"), ["month"], "seq", aggs,
               rows_per_block=rows_per_block)


def _shape(r: DataFrame, kind: str) -> list:
    """Category, product and profit columns of one extreme log."""
    if kind == "min":
        return [F.col("first.category"), F.col("first.product"), F.col("lo")]
    if kind == "max":
        return [F.col("first.category"), F.col("first.product"), F.col("hi")]
    if kind == "min_by":
        return [F.col("lo_row.category"), F.col("lo_row.product"), F.col("lo_row.value")]
    return [F.col("hi_row.category"), F.col("hi_row.product"), F.col("hi_row.value")]


def running_extreme(tx: DataFrame, kind: str,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One running extreme log, ``kind`` in ``min``, ``max``, ``min_by``, ``max_by``.

    ``min``/``max`` change only the profit and keep the month's first line's
    category and product, so they can pair fields never seen together;
    ``min_by``/``max_by`` emit the whole lowest/highest line so far, the
    earliest one on equal profit.
    """
    if kind not in EXTREME_KINDS:
        raise ValueError(f"kind must be one of {EXTREME_KINDS}")
    r = _extremes(tx, {kind}, rows_per_block)
    cat, prod, profit = _shape(r, kind)
    return r.select("seq", "month", cat.alias("category"), prod.alias("product"),
                    profit.alias("profit"))


def running_extremes(tx: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     run: Callable[..., DataFrame] = running) -> DataFrame:
    """All four extreme logs from one running pass, tagged by ``output``."""
    kinds = list(EXTREME_KINDS)
    r = _extremes(tx, set(kinds), rows_per_block, run)
    logs = []
    for kind in kinds:
        cat, prod, profit = _shape(r, kind)
        logs.append(F.struct(F.lit(kind).alias("output"), cat.alias("category"),
                             prod.alias("product"), profit.alias("profit")))
    return (r.select("seq", "month", F.explode(F.array(*logs)).alias("o"))
            .select("o.output", "seq", "month", "o.category", "o.product", "o.profit"))


# --- final forms ---------------------------------------------------------------

def profit_summary(tx: DataFrame) -> DataFrame:
    """Per month: lines, total, mean, low and high profit, and the earliest lines holding them.

    Equals the last running update of each month.  The earliest line with the
    extreme profit comes from a struct minimum/maximum over ``(profit, seq)``
    (with the order bit-inverted for the maximum).  Struct extremes need sorted
    input, so lines are first counted per month and profit by hashing.
    """
    per_profit = tx.groupBy("month", "profit").agg(F.count(F.lit(1)).alias("n"),
                                                   F.min("seq").alias("seq"))
    g = per_profit.groupBy("month").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("profit").cast("long") * F.col("n")).alias("total"),
        F.min(F.struct(F.col("profit").alias("p"), F.col("seq").alias("s"))).alias("lo"),
        F.max(F.struct(F.col("profit").alias("p"),
                       F.bitwise_not(F.col("seq")).alias("s"))).alias("hi"))
    return g.select("month", "lines", "total",
                    (F.col("total").cast("double") / F.col("lines")).alias("mean"),
                    F.col("lo.p").alias("low"), F.col("hi.p").alias("high"),
                    F.col("lo.s").alias("low_seq"),
                    F.bitwise_not(F.col("hi.s")).alias("high_seq"))


def profit_by_category(tx: DataFrame) -> DataFrame:
    """Lines, exact total and mean profit per (month, category); null category is a group."""
    return totals_by(tx, ["month", "category"], "profit", rows_name="lines",
                     total_name="total", mean_name="mean")


def typed_sales(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(line_no, month, category, product, profit)`` from lines ``day,month,category,product,profit``.

    A line is bad when it has fewer than 5 fields or its profit is not a 32-bit
    integer.  Bad lines are left out (see :func:`rejected_sales`), or fail the
    query with ``strict``.
    """
    typed = parse_fields(lines, SALE_FIELDS, keep=["line_no"], strict=strict)
    return typed if strict else typed.where("valid").drop("valid")


def rejected_sales(lines: DataFrame) -> DataFrame:
    """``(line_no, value)`` for every line that :func:`typed_sales` leaves out."""
    return (parse_fields(lines, SALE_FIELDS, keep=["line_no", "value"], strict=False)
            .where("NOT valid").select("line_no", "value"))


def category_drawdown(tx: DataFrame, rows_per_block: int = MERGE_ROWS_PER_BLOCK,
                      run: Callable[..., DataFrame] = running_merge) -> DataFrame:
    """``(seq, category, balance, peak, drawdown)``: how far a category ever fell from a high.

    A category's balance starts at 0 and adds up its profits.  A stretch of
    sales is summed up by its total, the highest and lowest balance in it and
    its deepest fall, all counted from a balance of 0 at its start.  Two
    stretches in a row make one: the later balances are lifted by the earlier
    total, and the deepest fall may also lead from one into the other.
    """
    profit, zero = F.col("profit").cast("long"), F.lit(0).cast("long")

    def stretch(total, peak, low, fall):
        return F.struct(total.alias("total"), peak.alias("peak"), low.alias("low"), fall.alias("fall"))

    def merge(a, b):
        low = a["total"] + b["low"]
        return stretch(a["total"] + b["total"], F.greatest(a["peak"], a["total"] + b["peak"]),
                       F.least(a["low"], low), F.greatest(a["fall"], b["fall"], a["peak"] - low))

    sale = stretch(profit, F.greatest(profit, zero), F.least(profit, zero), F.greatest(-profit, zero))
    r = run(tx.select("seq", "category", "profit"), ["category"], "seq", "so_far", sale, merge,
            rows_per_block)
    return r.select("seq", "category", F.col("so_far.total").alias("balance"),
                    F.col("so_far.peak").alias("peak"), F.col("so_far.fall").alias("drawdown"))


# A category's profits are judged once it has this many earlier lines.
LEAST_HISTORY = 30
UNUSUAL_DEVIATIONS = 3


def unusual_profits(sales: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                    run: Callable[..., DataFrame] = running) -> DataFrame:
    """``(line_no, category, profit, earlier, mean, deviation)`` of sales far from the category's past.

    A profit is unusual when it lies more than three standard deviations from the mean of the
    category's earlier lines. Sums and squares are exact; beyond about 10^9 lines of a category their
    products no longer fit, and the deviation comes from rounded ones.
    """
    profit = F.col("profit").cast("decimal(38,0)")
    r = run(sales.select("line_no", "category", "profit"), ["category"], "line_no",
            [running_count("earlier"), running_sum("total", profit),
             running_sum("squares", (F.col("profit").cast("decimal(10,0)") * F.col("profit")).cast("decimal(38,0)"))],
            frame="before", rows_per_block=rows_per_block)
    n, total, squares = F.col("earlier").cast("decimal(20,0)"), F.col("total"), F.col("squares")
    exact = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total)).cast("double")
    rounded = n.cast("double") * squares.cast("double") - F.pow(total.cast("double"), F.lit(2))
    mean = total.cast("double") / F.col("earlier")
    deviation = F.sqrt(F.greatest(F.coalesce(exact, rounded), F.lit(0.0))) / F.col("earlier")
    return (r.where(F.col("earlier") >= LEAST_HISTORY)
            .select("line_no", "category", "profit", "earlier", mean.alias("mean"), deviation.alias("deviation"))
            .where(F.abs(F.col("profit") - F.col("mean")) > UNUSUAL_DEVIATIONS * F.col("deviation")))


def daily_trend(tx: DataFrame) -> DataFrame:
    """``(date, lines, total, week_total)``: profit per day and over the seven days up to it.

    Lines whose ``day`` is not a real dd-MM-yyyy date are left out.  Each day's
    total is added to the seven dates it counts for, so no window has to pass
    over all days in one task.
    """
    written = F.when(F.col("day").rlike("^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\\z"), F.col("day"))
    daily = (tx.select(F.try_to_date(written, "dd-MM-yyyy").alias("date"), "profit")
             .where("date IS NOT NULL").groupBy("date")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.col("profit").cast("long")).alias("total")))
    weekly = (daily.select(F.explode(F.sequence("date", F.date_add("date", 6))).alias("date"), "total")
              .groupBy("date").agg(F.sum("total").alias("week_total")))
    return daily.join(weekly, "date").select("date", "lines", "total", "week_total")


# --- table-level queries -------------------------------------------------------

def category_drawdown_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_drawdown(_sales(spark, base_dir))


def daily_profit_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_trend(_sales(spark, base_dir))


def monthly_running_mean_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_mean_profit(_sales(spark, base_dir))


def monthly_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_totals(_sales(spark, base_dir))


def monthly_running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_extreme(_sales(spark, base_dir), "min")


def monthly_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_extreme(_sales(spark, base_dir), "max")


def monthly_running_min_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_extreme(_sales(spark, base_dir), "min_by")


def monthly_running_max_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_extreme(_sales(spark, base_dir), "max_by")


def monthly_profit_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_extremes(_sales(spark, base_dir))


def monthly_profit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_summary(_sales(spark, base_dir))


def profit_by_month_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_by_category(_sales(spark, base_dir))


# --- reference SQL (DuckDB, over a view named transactions) ---------------------

_RUN = "PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_WHOLE = "PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

MONTHLY_RUNNING_MEAN_PROFIT_SQL = f"""
SELECT seq, month,
       CAST(sum(profit) OVER ({_RUN}) AS DOUBLE) / count(*) OVER ({_RUN}) AS avg_profit
FROM transactions
"""

MONTHLY_RUNNING_TOTALS_SQL = f"""
SELECT seq, month,
       first_value(category) OVER ({_WHOLE}) AS category,
       first_value(product) OVER ({_WHOLE}) AS product,
       CAST(sum(profit) OVER ({_RUN}) AS BIGINT) AS profit_sum,
       CAST(count(*) OVER ({_RUN}) AS BIGINT) AS lines
FROM transactions
"""

MONTHLY_RUNNING_MIN_SQL = f"""
SELECT seq, month,
       first_value(category) OVER ({_WHOLE}) AS category,
       first_value(product) OVER ({_WHOLE}) AS product,
       min(profit) OVER ({_RUN}) AS profit
FROM transactions
"""

MONTHLY_RUNNING_MAX_SQL = f"""
SELECT seq, month,
       first_value(category) OVER ({_WHOLE}) AS category,
       first_value(product) OVER ({_WHOLE}) AS product,
       max(profit) OVER ({_RUN}) AS profit
FROM transactions
"""

MONTHLY_RUNNING_MIN_ROW_SQL = f"""
WITH r AS (
  SELECT seq, month,
         min({{'p': profit, 's': seq, 'c': category, 'd': product}}) OVER ({_RUN}) AS m
  FROM transactions)
SELECT seq, month, m.c AS category, m.d AS product, m.p AS profit FROM r
"""

MONTHLY_RUNNING_MAX_ROW_SQL = f"""
WITH r AS (
  SELECT seq, month,
         max({{'p': profit, 's': -seq, 'c': category, 'd': product}}) OVER ({_RUN}) AS m
  FROM transactions)
SELECT seq, month, m.c AS category, m.d AS product, m.p AS profit FROM r
"""

MONTHLY_PROFIT_EXTREMES_SQL = f"""
WITH r AS (
  SELECT seq, month,
         first_value(category) OVER ({_WHOLE}) AS fc,
         first_value(product) OVER ({_WHOLE}) AS fp,
         min(profit) OVER ({_RUN}) AS lo,
         max(profit) OVER ({_RUN}) AS hi,
         min({{'p': profit, 's': seq, 'c': category, 'd': product}}) OVER ({_RUN}) AS lr,
         max({{'p': profit, 's': -seq, 'c': category, 'd': product}}) OVER ({_RUN}) AS hr
  FROM transactions)
SELECT 'min' AS output, seq, month, fc AS category, fp AS product, lo AS profit FROM r
UNION ALL SELECT 'max', seq, month, fc, fp, hi FROM r
UNION ALL SELECT 'min_by', seq, month, lr.c, lr.d, lr.p FROM r
UNION ALL SELECT 'max_by', seq, month, hr.c, hr.d, hr.p FROM r
"""

MONTHLY_PROFIT_SUMMARY_SQL = """
SELECT month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(profit) AS BIGINT) AS total,
       CAST(sum(profit) AS DOUBLE) / count(*) AS mean,
       min(profit) AS low,
       max(profit) AS high,
       min({'p': profit, 's': seq}).s AS low_seq,
       -(max({'p': profit, 's': -seq}).s) AS high_seq
FROM transactions
GROUP BY month
"""

PROFIT_BY_MONTH_CATEGORY_SQL = """
SELECT month, category,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(profit) AS BIGINT) AS total,
       CAST(sum(profit) AS DOUBLE) / count(*) AS mean
FROM transactions
GROUP BY month, category
"""

DAILY_PROFIT_TREND_SQL = """
WITH dated AS (
  SELECT CAST(try_strptime(day, '%d-%m-%Y') AS DATE) AS date, profit
  FROM transactions
  WHERE regexp_full_match(day, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND day NOT LIKE '%-0000'),
daily AS (
  SELECT date, count(*) AS lines, CAST(sum(profit) AS BIGINT) AS total
  FROM dated WHERE date IS NOT NULL GROUP BY date)
SELECT date, lines, total,
       CAST(sum(total) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS BIGINT) AS week_total
FROM daily
"""

CATEGORY_DRAWDOWN_RUNNING_SQL = """
WITH balances AS (
  SELECT seq, category, sum(profit) OVER (PARTITION BY category ORDER BY seq) AS balance FROM transactions),
peaks AS (
  SELECT *, greatest(0, max(balance) OVER (PARTITION BY category ORDER BY seq)) AS peak FROM balances)
SELECT seq, category, CAST(balance AS BIGINT) AS balance, CAST(peak AS BIGINT) AS peak,
       CAST(max(peak - balance) OVER (PARTITION BY category ORDER BY seq) AS BIGINT) AS drawdown
FROM peaks
"""
