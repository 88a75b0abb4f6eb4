"""Running logs of a stream, computed with the batch jobs' own plans, one micro-batch at a time.

Inside a micro-batch a running aggregate is the blocked scan of the batch jobs, so the rows of a hot
key spread over many tasks. What each key has reached is kept for the next micro-batch and
merged into its rows. The logs are those of the batch job, however the stream is cut.

The kept table holds one row per key and is written anew by every micro-batch. That suits keys that
are few beside the rows of a micro-batch, such as months, sites or categories; for very many keys
take :func:`rivulet.streaming.running_stream`, which changes only the keys it meets.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.running import RunningAgg, running, running_merge, with_keys
from rivulet.sinks.files import print_rows
from rivulet.sources.lines import count_splits, number_lines, placed_lines
from rivulet.streaming.batches import start_batches
from rivulet.streaming.versions import Versions

# Versions of a table that readers may still be reading while newer ones are written.
READABLE = 10


def _same_keys(left: Sequence[str], right: Sequence[str]) -> Column:
    same = F.lit(True)
    for a, b in zip(left, right):
        same = same & F.col(a).eqNullSafe(F.col(b))
    return same


class LiveBatch:
    """One micro-batch: its ``rows``, and what earlier ones have left under a name."""

    def __init__(self, rows: DataFrame, batch_id: int, tables: Callable[[str], Versions],
                 outputs: Callable[[str], Versions] | None = None) -> None:
        self.rows, self.batch_id, self._tables, self._outputs = rows, batch_id, tables, outputs

    def left_before(self, name: str, like: DataFrame) -> DataFrame | None:
        """The table that the micro-batch before this one kept, or ``None`` in the first one."""
        return self._tables(name).read(self.batch_id - 1, like.schema) if self.batch_id else None

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Leave a table to the next micro-batch, in place of the one before; returns it as written."""
        return self._tables(name).save(table, self.batch_id)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write an output table at once and return it as written, so that later tables needn't compute it again."""
        output = self._outputs(name)
        if output.complete(self.batch_id):
            # It was written before a stop. Spark still has to read all rows, or it doesn't save its own state.
            self.rows.write.format("noop").mode("overwrite").save()
        return output.save(table, self.batch_id)

    def add_up(self, name: str, keys: Sequence[str], totals: DataFrame,
               kinds: Mapping[str, Callable[[str], Column]]) -> DataFrame:
        """Merge this micro-batch's ``totals`` per key into the kept ones, each column by its aggregate."""
        before = self.left_before(name, totals)
        if before is not None:
            totals = before.unionByName(totals).groupBy(*keys).agg(*(f(c).alias(c) for c, f in kinds.items()))
        return self.keep(name, totals)

    def running(self, name: str) -> Callable[..., DataFrame]:
        """:func:`rivulet.operators.running` that goes on from earlier micro-batches, for a batch plan."""

        def run(df: DataFrame, keys: Sequence[str | Column], order: str, aggs: Sequence[RunningAgg],
                **options) -> DataFrame:
            columns, names = df.columns, [a.name for a in aggs]
            df, keys = with_keys(df, keys or [F.lit(0)])
            inside = running(df, keys, order, aggs, **options)
            totals = df.groupBy(*keys).agg(*(a.block_value().alias(a.name) for a in aggs))
            before = self.left_before(name, totals)
            self.add_up(name, keys, totals, {a.name: {"min": F.min, "max": F.max}.get(a.kind, F.sum) for a in aggs})
            if before is None:
                return inside.select(*columns, *names)
            earlier = before.toDF(*(f"_earlier_{c}" for c in before.columns))
            joined = inside.join(earlier, _same_keys(keys, [f"_earlier_{k}" for k in keys]), "left")
            return joined.select(*columns, *(a.merge(F.col(f"_earlier_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs))

        return run

    def merging(self, name: str) -> Callable[..., DataFrame]:
        """:func:`rivulet.operators.running_merge` that goes on from earlier micro-batches."""

        def run(df: DataFrame, keys: Sequence[str | Column], order: str, out: str, state: Column,
                merge: Callable[[Column, Column], Column], *options) -> DataFrame:
            columns = df.columns
            df, keys = with_keys(df, keys or [F.lit(0)])
            inside = running_merge(df, keys, order, out, state, merge, *options).checkpoint()
            ends = inside.groupBy(*keys).agg(F.max_by(out, order).alias(out))
            before = self.left_before(name, ends)
            if before is None:
                self.keep(name, ends)
                return inside.select(*columns, out)
            earlier = before.toDF(*(f"_earlier_{c}" for c in before.columns))
            same = _same_keys(keys, [f"_earlier_{k}" for k in keys])
            old, new = F.col(f"_earlier_{out}"), F.col(out)
            merged = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(merge(old, new)).alias(out)
            self.keep(name, ends.join(earlier, same, "full").select(
                *(F.coalesce(k, f"_earlier_{k}").alias(k) for k in keys), merged))
            return inside.join(earlier, same, "left").select(*columns, merged)

        return run

    def numbered(self) -> "LiveBatch":
        """The lines of a :func:`text_feed` as ``(line_no, value)``, numbered on from earlier ones."""
        lines = placed_lines(self.rows)
        order = ["written", "file", "start"]
        splits = count_splits(lines, order)
        before = self.left_before("lines", splits)
        numbered = 0 if before is None else before.agg(F.max("last_no")).first()[0]
        # A micro-batch without lines keeps the last number.
        splits = count_splits(lines, order, numbered)
        if before is not None:
            splits = splits.unionByName(before.orderBy(F.desc("last_no")).limit(1).withColumn("task", F.lit(-1)))
        return LiveBatch(number_lines(lines, self.keep("lines", splits)), self.batch_id, self._tables, self._outputs)


def start_live(stream: DataFrame, job: Callable[[LiveBatch], Mapping[str, DataFrame]], output: str | None,
               checkpoint: str, trigger: str = "available_now", fmt: str = "parquet",
               replaced: Sequence[str] = ()) -> StreamingQuery:
    """Run ``job`` on every micro-batch and write each table it returns to ``output/<its name>``.

    Tables are logs, in one folder ``batch_id=<n>`` per micro-batch, or printed without ``output``.
    A single table may be named ``""`` to lie in ``output`` itself.
    After a stop between two of the writes, the micro-batch runs again and writes only what is not
    complete, so no output loses or repeats rows. Tables named in ``replaced`` are answers that take
    the place of the one before: read them with :func:`rivulet.streaming.current`. Micro-batches must
    arrive in the order that the job's running logs follow.
    """
    spark = stream.sparkSession
    made: dict[str, Versions] = {}

    def table(path: str, **options) -> Versions:
        return made.setdefault(path, Versions(spark, path, **options))

    def output_table(name: str) -> Versions:
        return table(f"{output}/{name}", **({"keep": READABLE} if name in replaced else {"fmt": fmt}))

    def process(rows: DataFrame, batch_id: int) -> None:
        batch = LiveBatch(rows, batch_id, lambda name: table(f"{checkpoint.rstrip('/')}/kept/{name}", keep=2), output_table)
        for name, df in job(batch).items():
            if output is None:
                print_rows(df)
            else:
                output_table(name).save(df, batch_id)

    return start_batches(stream, process, checkpoint, trigger)
