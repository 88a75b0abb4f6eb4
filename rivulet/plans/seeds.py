"""Count-to-ten iteration over seed values.

Every seed starts with ``steps = 0``.  One step: a row whose value is 10 is
finished unchanged; any other row gets ``value + 1`` and ``steps + 1`` and is
finished when its value is now 10.  Unfinished rows go round again.  A value
above 10 never reaches 10, so the job fails once the smallest seed would have
finished, instead of looping forever or dropping the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.iterate import iterate_until
from rivulet.sources.tables import read_table

TARGET = 10
DEFAULT_STEPS_PER_ROUND = 16


def step(c):
    at_target = c["value"] == F.lit(TARGET)
    return {
        "value": F.when(at_target, c["value"]).otherwise(c["value"] + F.lit(1)),
        "steps": F.when(at_target, c["steps"]).otherwise(c["steps"] + F.lit(1)),
    }


def done(c):
    return c["value"] == F.lit(TARGET)


def start_values(seeds: DataFrame) -> DataFrame:
    """``(seed_id, value, steps)`` before the first step."""
    return seeds.select("seed_id", F.col("value").cast("long").alias("value"), F.lit(0).cast("int").alias("steps"))


def count_to_ten(seeds: DataFrame, max_steps: int | None = None,
                 steps_per_round: int = DEFAULT_STEPS_PER_ROUND, growth: int = 4) -> DataFrame:
    """``(seed_id, value, steps)``: every seed stepped until its value is 10.

    Raises :class:`rivulet.operators.IterationLimitExceeded` when a seed is
    still unfinished after ``max_steps`` steps, by default as many as the
    smallest seed needs.
    """
    if max_steps is None:
        least = seeds.agg(F.min("value")).first()[0]
        max_steps = max(1, TARGET - least) if least is not None else 1
    return iterate_until(start_values(seeds), step, done, max_steps=max_steps,
                         steps_per_round=steps_per_round, growth=growth)


def steps_to_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_to_ten(read_table(spark, base_dir, "seeds"))


# --- reference SQL (DuckDB, over a view named seeds): the closed form ------------

STEPS_TO_TEN_SQL = """
SELECT seed_id, CAST(10 AS BIGINT) AS value, CAST(10 - value AS INTEGER) AS steps
FROM seeds
"""
