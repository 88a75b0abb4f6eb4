"""Even/odd routing of number-file lines.

One trailing carriage return is removed; the rest must be an optional sign
and ASCII digits within the 32-bit range.  Anything else (spaces, decimals,
empty text, other minus signs, out-of-range values) is invalid and routed to
a quarantine output instead of failing the job.  Parity uses the remainder,
so -7 is odd and 0 is even.  Valid, even and odd outputs partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import is_strict_int32, strict_int32, strip_one_trailing_cr
from rivulet.sources.tables import read_table


def parse_numbers(lines: DataFrame) -> DataFrame:
    """``(line_id, value, n, valid)`` with ``n`` null for invalid lines."""
    clean = strip_one_trailing_cr("value")
    return lines.select("line_id", "value",
                        strict_int32(clean).alias("n"),
                        is_strict_int32(clean).alias("valid"))


def parity(n) -> F.Column:
    return F.when(n % F.lit(2) == 0, F.lit("even")).otherwise(F.lit("odd"))


def split_even_odd(lines: DataFrame) -> DataFrame:
    """``(line_id, n, parity)`` for every valid line; repeated values all stay."""
    p = parse_numbers(lines).filter("valid")
    return p.select("line_id", "n", parity(F.col("n")).alias("parity"))


def parity_totals(lines: DataFrame) -> DataFrame:
    """``(parity, lines, total)``: count and exact 64-bit sum per parity present."""
    return (split_even_odd(lines).groupBy("parity")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("n").cast("long")).alias("total")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, value)`` as stored (carriage return included) for every invalid line."""
    return parse_numbers(lines).filter(~F.col("valid")).select("line_id", "value")


def even_odd_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_even_odd(read_table(spark, base_dir, "number_lines"))


def even_odd_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return parity_totals(read_table(spark, base_dir, "number_lines"))


def number_lines_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_lines(read_table(spark, base_dir, "number_lines"))


# --- reference SQL (DuckDB, over a view named number_lines) ----------------------

_CHECKED = """
clean AS (
  SELECT line_id, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
              ELSE value END AS t
  FROM number_lines),
checked AS (
  SELECT line_id, value, t,
         regexp_full_match(t, '[+-]?[0-9]+')
           AND TRY_CAST(t AS HUGEINT) BETWEEN -2147483648 AND 2147483647 AS valid
  FROM clean)"""

EVEN_ODD_SPLIT_SQL = f"""
WITH {_CHECKED}
SELECT line_id, CAST(t AS INTEGER) AS n,
       CASE WHEN CAST(t AS INTEGER) % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM checked WHERE valid
"""

EVEN_ODD_TOTALS_SQL = f"""
WITH {_CHECKED}
SELECT CASE WHEN CAST(t AS INTEGER) % 2 = 0 THEN 'even' ELSE 'odd' END AS parity,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(CAST(t AS BIGINT)) AS BIGINT) AS total
FROM checked WHERE valid GROUP BY 1
"""

NUMBER_LINES_REJECTED_SQL = f"""
WITH {_CHECKED}
SELECT line_id, value FROM checked WHERE NOT coalesce(valid, false)
"""
