"""Running aggregates: one output row per input row, in arrival order, per key.

A running aggregate (running sum, count, min, max, lowest or highest row so
far) depends on the order in which a key's rows arrive, so the order is a
column (``order``) of the input.

The plain plan, ``agg.over(Window.partitionBy(key).orderBy(order))``, moves
every row of a key into one task.  With a handful of keys (months, or no key
at all) or one hot key holding a third of the rows, that task holds a third of
the table.  :func:`running` therefore runs a *blocked scan* instead:

1. ``order`` is cut into contiguous ranges (blocks) of about
   ``rows_per_block`` rows, uniformly between two extreme quantiles of the
   column, with the few rows outside them in the end blocks.  Count and
   quantiles come from one small aggregate job; an input that fits in one
   block simply gets one window per key.
   Keys that surely fit in one block are not cut and skip steps 3 and 4.
2. Inside each ``(key, block)`` a window computes the running value.  A task
   holds at most one block of one key.
3. A grouped aggregate summarises each ``(key, block)`` (partial aggregation
   before the shuffle) and a window over that small table gives, per block,
   the aggregate of all earlier blocks of the key (an exclusive prefix).
4. The prefix is joined back on ``(key, block)`` and merged with the value
   inside the block.  Only blocks that follow another block of the same key
   carry a prefix, so the joined table has at most ``keys x blocks`` rows and
   usually far fewer (keys that fit in one block drop out); adaptive
   execution turns the join into a broadcast when its measured size allows.

This works for every aggregate that can be merged: sums, counts, minima,
maxima, and minima or maxima of structs (lowest row so far, first row).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target rows per (key, block) window partition.  About a million rows keeps a
# block well inside one task's memory while keeping the summary table small
# (the summary has one row per key and block).
DEFAULT_ROWS_PER_BLOCK = 1 << 20

_BLOCK = "__blk"

FRAMES = ("rows", "range", "before")


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate.

    ``kind`` is how values merge: ``sum``, ``count``, ``min`` or ``max``
    (``min`` and ``max`` also order structs field by field).  ``value`` is
    the expression aggregated; ``name`` the output column.
    """

    name: str
    kind: str
    value: Column

    def window_value(self, w) -> Column:
        if self.kind == "sum":
            return F.sum(self.value).over(w)
        if self.kind == "count":
            return F.count(self.value).over(w)
        if self.kind == "min":
            return F.min(self.value).over(w)
        if self.kind == "max":
            return F.max(self.value).over(w)
        raise ValueError(f"unknown running aggregate kind {self.kind!r}")

    def block_value(self) -> Column:
        if self.kind == "sum":
            return F.sum(self.value)
        if self.kind == "count":
            return F.count(self.value)
        if self.kind == "min":
            return F.min(self.value)
        return F.max(self.value)

    def prefix_value(self, col: Column, w) -> Column:
        if self.kind in ("sum", "count"):
            return F.sum(col).over(w)
        if self.kind == "min":
            return F.min(col).over(w)
        return F.max(col).over(w)

    def merge(self, before: Column, inside: Column) -> Column:
        if self.kind == "count":
            return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
        if self.kind == "sum":
            return (F.when(before.isNull(), inside)
                    .when(inside.isNull(), before)
                    .otherwise(before + inside))
        if self.kind == "min":
            return F.least(before, inside)
        return F.greatest(before, inside)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_sum(name: str, value: Column | str) -> RunningAgg:
    """Running sum; integer inputs are summed as 64-bit (no 32-bit wrap)."""
    v = _c(value)
    return RunningAgg(name, "sum", v)


def running_count(name: str, value: Column | str | None = None) -> RunningAgg:
    """Running number of rows (or of non-null ``value``)."""
    return RunningAgg(name, "count", F.lit(1) if value is None else _c(value))


def running_min(name: str, value: Column | str) -> RunningAgg:
    return RunningAgg(name, "min", _c(value))


def running_max(name: str, value: Column | str) -> RunningAgg:
    return RunningAgg(name, "max", _c(value))


def running_min_row(name: str, value: Column | str, order: Column | str,
                    payload: Sequence[str]) -> RunningAgg:
    """The row with the lowest ``value`` so far; the earliest wins ties.

    Output is a struct ``(value, order, *payload)``.
    """
    fields = [_c(value).alias("value"), _c(order).alias("order")]
    fields += [F.col(p).alias(p) for p in payload]
    return RunningAgg(name, "min", F.struct(*fields))


def running_max_row(name: str, value: Column | str, order: Column | str,
                    payload: Sequence[str]) -> RunningAgg:
    """The row with the highest ``value`` so far; the earliest wins ties.

    The order is stored bit-inverted (``~order`` reverses integer order without
    overflow), so the struct maximum prefers the smallest order among equal
    values.  Output is a struct ``(value, neg_order, *payload)``.
    """
    fields = [_c(value).alias("value"), F.bitwise_not(_c(order)).alias("neg_order")]
    fields += [F.col(p).alias(p) for p in payload]
    return RunningAgg(name, "max", F.struct(*fields))


def running_first_row(name: str, order: Column | str, payload: Sequence[str]) -> RunningAgg:
    """The key's first row so far (smallest order); output struct ``(order, *payload)``."""
    fields = [_c(order).alias("order")] + [F.col(p).alias(p) for p in payload]
    return RunningAgg(name, "min", F.struct(*fields))


# Blocks hold about equally many rows, because they are cut at quantiles of the
# order column.  Beyond this many blocks, blocks grow instead; a window spills.
MAX_BLOCKS = 10_000
CUT_ACCURACY = 10_000
# Up to this many cuts are compared one by one, which is faster than a search.
FEW_CUTS = 64


@dataclass(frozen=True)
class BlockCut:
    """How an order column is cut into blocks: the first value of every block but the first.

    Keys fall into ``buckets`` by their hash; only those of ``large`` buckets
    need cutting, as no other key fills a block.  Without buckets all keys are cut.
    """

    starts: tuple[int, ...]
    buckets: int = 0
    large: tuple[int, ...] = ()

    @property
    def blocks(self) -> int:
        return len(self.starts) + 1

    def is_large(self, keys: Sequence[str]) -> Column:
        """Whether a row's key may fill more than a block."""
        return _bucket(keys, self.buckets).isin(*self.large) if self.buckets else F.lit(True)

    def block(self, order: str) -> Column:
        """Block number of ``order``: contiguous, ordered ranges; only comparisons, no overflow."""
        o = F.col(order).cast("long")
        if len(self.starts) <= FEW_CUTS:
            return sum(((o >= F.lit(s)).cast("long") for s in self.starts), F.lit(0).cast("long"))
        # Binary search: try each power of two as a further step to the right.
        steps = [1 << b for b in reversed(range(len(self.starts).bit_length()))]
        starts = F.array(*[F.lit(s).cast("long") for s in self.starts])
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
            F.get(starts, at + step - 1) <= o, at + step).otherwise(at)).cast("long")


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def spare_small_keys(cut: BlockCut | None, df: DataFrame, keys: Sequence[str]) -> BlockCut | None:
    """The same cut, applied only to keys of ``df`` that may fill more than a block.

    Rows are counted per bucket of keys, four buckets a block, so a bucket
    above a block's size nearly always holds a large key.  At most as many
    buckets as there are blocks can be that large.
    """
    if cut is None or cut.blocks == 1 or not keys:
        return cut
    buckets = 4 * cut.blocks
    counts = dict(df.groupBy(_bucket(keys, buckets)).count().collect())
    size = sum(counts.values()) / cut.blocks
    return replace(cut, buckets=buckets, large=tuple(sorted(b for b, n in counts.items() if n > size)))


def block_cut(order: str, bounds: DataFrame, rows_per_block: int) -> BlockCut | None:
    """Cut ``order`` into ranges of about ``rows_per_block`` rows; ``None`` for no rows.

    ``bounds`` is the DataFrame whose ``order`` column fixes the ranges (the
    input itself, or a cheaper source with the same order values).  A count and,
    if one block is not enough, approximate quantiles reach the driver, so gaps
    and clusters in the order values do not make blocks uneven.  Equal order
    values always share a block and blocks follow the order, which is all the
    running scan needs for exact results.
    """
    o = F.col(order)
    rows = bounds.agg(F.count(o)).first()[0]
    if not rows:
        return None
    blocks = min(MAX_BLOCKS, -(-rows // rows_per_block))
    if blocks == 1:
        return BlockCut(())
    shares = [k / blocks for k in range(1, blocks)]
    cuts = bounds.agg(F.percentile_approx(o, shares, max(CUT_ACCURACY, 10 * blocks))).first()[0]
    return BlockCut(tuple(sorted({int(c) for c in cuts})))


def with_block(df: DataFrame, order: str, cut: BlockCut, name: str = "__blk") -> DataFrame:
    """``df`` plus the block number of ``order`` under ``cut``."""
    return df.withColumn(name, cut.block(order))


def _frame(order: str, tiebreak: Sequence[str], frame: str):
    if frame not in FRAMES:
        raise ValueError(f"frame must be one of {FRAMES}")
    if frame == "rows":
        return lambda w: w.orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    if frame == "range":
        return lambda w: w.orderBy(order, *tiebreak).rangeBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    if tiebreak:
        raise ValueError("the 'before' frame orders by one integral column only")
    return lambda w: w.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def running(df: DataFrame, keys: Sequence[str | Column], order: str, aggs: Sequence[RunningAgg],
            frame: str = "rows", tiebreak: Sequence[str] = (),
            rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
            bounds: DataFrame | None = None, cut: BlockCut | None = None) -> DataFrame:
    """Add running aggregates to every row of ``df``, per ``keys``, in ``order``.

    ``frame`` decides which rows count as "so far":

    * ``rows``: rows up to this one in ``(order, *tiebreak)``; rows with equal
      order get successive values (one update per row).
    * ``range``: rows whose ``(order, *tiebreak)`` is at most this row's, so
      equal rows get equal values.
    * ``before``: rows with a strictly smaller ``order`` (an exclusive value).

    ``keys`` are column names or expressions, and may be empty for one running
    value over the whole input.  Keys may be null; a null key is a group of its own.  ``order`` must be an
    integral column; ``bounds`` optionally supplies the order values that fix
    the block ranges (defaults to ``df``), or ``cut`` gives ranges already
    computed by :func:`block_cut` (to share them between scans of one input).
    """
    names = [a.name for a in aggs]
    clash = set(names) & set(df.columns)
    if clash:
        raise ValueError(f"output columns already exist: {sorted(clash)}")
    columns = df.columns
    df, keys = with_keys(df, keys)

    if cut is None:
        cut = block_cut(order, bounds if bounds is not None else df, rows_per_block)
        if bounds is None:
            cut = spare_small_keys(cut, df, keys)
    if cut is None or cut.blocks <= 1 or (cut.buckets and not cut.large):
        # Every key fits in one block: one window per key is bounded by about
        # rows_per_block rows, and needs no summary or join.
        return running_plain(df, keys, order, aggs, frame, tiebreak).select(*columns, *names)
    large = cut.is_large(keys)
    blocked = df.withColumn(_BLOCK, F.when(large, cut.block(order)).otherwise(F.lit(0).cast("long")))
    blocked, group_cols = _with_filled_keys(blocked, keys)
    part = group_cols + [_BLOCK]
    w_inside = _frame(order, tiebreak, frame)(Window.partitionBy(*part))
    inside = blocked.select("*", *[a.window_value(w_inside).alias(f"__in_{a.name}")
                                   for a in aggs])

    summary = blocked.where(large).groupBy(*part).agg(*[a.block_value().alias(f"__blk_{a.name}")
                                           for a in aggs])
    w_before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()) \
        .orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *part,
        *[a.prefix_value(F.col(f"__blk_{a.name}"), w_before).alias(f"__pre_{a.name}")
          for a in aggs])

    # A key's first block has nothing before it; an all-null prefix merges like
    # a missing one, so only blocks with earlier blocks of the same key stay.
    # For many small keys (one block each) the prefix shrinks to the hot keys.
    has_prefix = F.lit(False)
    for a in aggs:
        has_prefix = has_prefix | F.col(f"__pre_{a.name}").isNotNull()
    prefix = prefix.filter(has_prefix)

    joined = inside.join(prefix, on=part, how="left")
    merged = [a.merge(F.col(f"__pre_{a.name}"), F.col(f"__in_{a.name}")).alias(a.name)
              for a in aggs]
    return joined.select(*columns, *merged)


def with_keys(df: DataFrame, keys: Sequence[str | Column]) -> tuple[DataFrame, list[str]]:
    """``df`` with every computed key as a column, and the names of all keys."""
    names = [k if isinstance(k, str) else f"__key{i}" for i, k in enumerate(keys)]
    computed = {n: k for n, k in zip(names, keys) if not isinstance(k, str)}
    return (df.withColumns(computed) if computed else df), names


def _with_filled_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with a filled copy and a null flag of every key, and the names of these columns.

    Null keys still form a group of their own, while the window, the summary
    and the join back all use the same plain, non-null columns: the detail rows
    are shuffled once and the join reuses that partitioning.
    """
    group_cols: list[str] = []
    for i, k in enumerate(keys):
        fill = _fill_value(df.schema[k].dataType)
        df = df.withColumn(f"__kf{i}", F.coalesce(F.col(k), fill)).withColumn(f"__kn{i}", F.col(k).isNull())
        group_cols += [f"__kf{i}", f"__kn{i}"]
    return df, group_cols


def _fill_value(dt: T.DataType) -> Column:
    """A constant of type ``dt`` standing in for null keys (paired with a null flag)."""
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                       T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    if isinstance(dt, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dt)
    if isinstance(dt, T.BinaryType):
        return F.lit(b"")
    raise TypeError(f"running keys of type {dt.simpleString()} are not supported")


def running_plain(df: DataFrame, keys: Sequence[str], order: str, aggs: Sequence[RunningAgg],
                  frame: str = "rows", tiebreak: Sequence[str] = ()) -> DataFrame:
    """The same result as :func:`running` with one window per key.

    Suitable only when no key is large: :func:`running` uses it when the whole
    input fits in one block, and tests check the blocked scan against it.
    """
    w = _frame(order, tiebreak, frame)(Window.partitionBy(*keys) if keys
                                       else Window.partitionBy())
    return df.select("*", *[a.window_value(w).alias(a.name) for a in aggs])


# Rows per block of a running merge: each doubling of it costs one more pass over the rows.
MERGE_ROWS_PER_BLOCK = 1 << 16


def _merged_so_far(df: DataFrame, part: Sequence[str], order: Sequence[str], state: str,
                   merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace ``state`` by the merge of all states up to the row, within ``part``.

    Every pass merges in the result of the row 1, 2, 4, ... places before, so a
    partition of n rows takes log2(n) passes, all over the same sorted rows.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    longest = df.groupBy(*part).count().agg(F.max("count")).first()[0] or 0
    back = 1
    while back < longest:
        before = F.lag(state, back).over(w)
        df = df.withColumn("__before", before).withColumn(state, F.when(
            F.col("__before").isNull(), F.col(state)).otherwise(merge(F.col("__before"), F.col(state))))
        back *= 2
    return df.drop("__before")


def running_merge(df: DataFrame, keys: Sequence[str | Column], order: str, name: str, state: Column,
                  merge: Callable[[Column, Column], Column],
                  rows_per_block: int = MERGE_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: the states of all rows up to this one, per ``keys``, merged by the caller's rule.

    ``state`` is one row's own result, never null, and ``merge(earlier, later)``
    joins the results of two neighbouring stretches of rows into one of the same
    type.  It must be associative and built from column expressions, so it runs
    like any other expression; it need not be commutative.  ``order`` must be an
    integral column without repeats inside a key.

    Blocks work as in :func:`running`: rows merge inside their block, then the
    last result of each block is merged along the key's blocks and joined back.
    """
    columns = df.columns
    df, keys = with_keys(df, keys)
    df = df.withColumn(name, state)
    cut = block_cut(order, df, rows_per_block)
    if cut is None or cut.blocks == 1:
        return _merged_so_far(df, keys, [order], name, merge).select(*columns, name)
    df, group_cols = _with_filled_keys(with_block(df, order, cut, _BLOCK), keys)
    part = [*group_cols, _BLOCK]
    inside = _merged_so_far(df, part, [order], name, merge)
    ends = inside.groupBy(*part).agg(F.max_by(name, order).alias("__end"))
    ends = _merged_so_far(ends, group_cols, [_BLOCK], "__end", merge)
    before = F.lag("__end").over(Window.partitionBy(*group_cols).orderBy(_BLOCK))
    prefix = ends.select(*part, before.alias("__pre")).where("__pre IS NOT NULL")
    return inside.join(prefix, on=part, how="left").select(*columns, F.when(
        F.col("__pre").isNull(), F.col(name)).otherwise(merge(F.col("__pre"), F.col(name))).alias(name))
