"""Iterate until done: step every row, emit finished rows, feed the rest back.

Spark plans are acyclic, so the feedback loop becomes rounds.  Each round
applies up to ``steps_per_round`` guarded steps to every row as one fold
expression (``aggregate`` over ``sequence(1, k)`` with the row as a struct),
so the plan stays one projection however many steps a round takes.  It then
writes the round's rows to the session's reliable checkpoint folder.  That
cuts the lineage, so a lost executor recomputes one round from the
checkpoint, not the whole history.  Finished rows leave; the rest form the
next round.  Only the loop over rounds runs on the driver; no row does.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir

Columns = Mapping[str, Column]

_DONE = "__done"


class IterationLimitExceeded(RuntimeError):
    """Raised when rows are still unfinished after the step limit."""


def _guarded_step(acc: Column, names: list[str], step: Callable[[Columns], Columns],
                  done: Callable[[Columns], Column]) -> Column:
    """One step of a row held as a struct; a finished row passes through unchanged."""
    cols = {n: acc[n] for n in names}
    nxt = dict(cols)
    nxt.update(step(cols))
    is_done = acc[_DONE]
    return F.struct(*[F.when(is_done, cols[n]).otherwise(nxt[n]).alias(n) for n in names],
                    (is_done | F.coalesce(done(nxt), F.lit(False))).alias(_DONE))


def stepped(df: DataFrame, step: Callable[[Columns], Columns], done: Callable[[Columns], Column],
            steps: int, mark: str = _DONE) -> DataFrame:
    """Every row after up to ``steps`` steps, folded into one expression; ``mark`` tells whether it is finished."""
    names = list(df.columns)
    start = F.struct(*[F.col(n).alias(n) for n in names], F.lit(False).alias(_DONE))
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                         lambda acc, _i: _guarded_step(acc, names, step, done))
    return df.select(folded.alias("__s")).select(*(F.col("__s")[n].alias(n) for n in names), F.col("__s")[_DONE].alias(mark))


def iterate_until(df: DataFrame, step: Callable[[Columns], Columns],
                  done: Callable[[Columns], Column], max_steps: int = 10_000,
                  steps_per_round: int = 16, growth: int = 4,
                  max_steps_per_round: int = 4096) -> DataFrame:
    """Apply ``step`` to every unfinished row until ``done`` holds after a step.

    ``step`` maps the row's columns to their next values (columns it leaves
    out keep their value); ``done`` is tested on the stepped row.  A row is
    finished the first time ``done`` holds and is never stepped again.  Rows
    still unfinished after ``max_steps`` steps raise
    :class:`IterationLimitExceeded`, rather than looping forever or being dropped.

    The first round folds ``steps_per_round`` steps and each later round
    ``growth`` times more (up to ``max_steps_per_round``): rows that finish
    early leave after a short round, and rows that need many steps take few
    rounds, so the work per row stays close to the steps it needs.
    """
    if steps_per_round < 1 or max_steps < 1 or growth < 1:
        raise ValueError("max_steps, steps_per_round and growth must be positive")
    ensure_checkpoint_dir(df.sparkSession)
    finished: list[DataFrame] = []
    current = df
    taken = 0
    round_steps = steps_per_round
    while True:
        k = min(round_steps, max_steps - taken)
        round_steps = min(round_steps * growth, max(max_steps_per_round, steps_per_round))
        x = stepped(current, step, done, k).checkpoint(eager=True)
        taken += k
        finished.append(x.filter(F.col(_DONE)).drop(_DONE))
        current = x.filter(~F.col(_DONE)).drop(_DONE)
        if current.isEmpty():
            break
        if taken >= max_steps:
            left = current.count()
            raise IterationLimitExceeded(
                f"{left} row(s) still unfinished after {taken} steps")
    return reduce(lambda a, b: a.unionByName(b), finished)
