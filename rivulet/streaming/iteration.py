"""Iteration on a stream: unfinished rows go round again with the rows that arrive next."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.iterate import Columns, IterationLimitExceeded, iterate_until, stepped
from rivulet.streaming.live import LiveBatch, start_live
from rivulet.streaming.versions import current

_FINISHED, _TAKEN = "finished", "_steps_taken"


def start_iteration(rows: DataFrame, step: Callable[[Columns], Columns], done: Callable[[Columns], Column],
                    output: str, checkpoint: str, steps_per_batch: int = 64, max_steps: int = 10_000,
                    trigger: str = "available_now") -> StreamingQuery:
    """Apply ``step`` to every row of a stream until ``done`` holds, and write the finished rows.

    The rules are those of :func:`rivulet.operators.iterate_until`. A micro-batch takes its new rows and
    those that earlier ones left unfinished up to ``steps_per_batch`` steps further. A row that is not
    finished after ``max_steps`` steps stops the stream with an error. Rows still under way when
    a feed ends are finished by :func:`finish_rows`.
    """

    def go_on(batch: LiveBatch) -> dict[str, DataFrame]:
        waiting = batch.rows.withColumn(_TAKEN, F.lit(0))
        names = waiting.columns
        like = waiting.withColumn(_FINISHED, F.lit(False))
        if (before := batch.left_before("rows", like)) is not None:
            waiting = waiting.unionByName(before.where(~F.col(_FINISHED)).select(*names))

        def counted(c: Columns) -> Columns:
            return {**step(c), _TAKEN: c[_TAKEN] + 1}

        moved = batch.keep("rows", stepped(waiting, counted, done, steps_per_batch, _FINISHED))
        if not moved.where(~F.col(_FINISHED) & (F.col(_TAKEN) >= max_steps)).isEmpty():
            raise IterationLimitExceeded(f"rows are still unfinished after {max_steps} steps")
        return {"": moved.where(_FINISHED).select(*batch.rows.columns)}

    return start_live(rows, go_on, output, checkpoint, trigger)


def finish_rows(spark: SparkSession, checkpoint: str, step: Callable[[Columns], Columns],
                done: Callable[[Columns], Column], max_steps: int = 10_000) -> DataFrame:
    """Finish the rows that a stopped stream left under way. Its state stays, so the feed may go on."""
    rows = current(spark, f"{checkpoint.rstrip('/')}/kept/rows").where(~F.col(_FINISHED)).drop(_FINISHED, _TAKEN)
    return iterate_until(rows, step, done, max_steps=max_steps)
