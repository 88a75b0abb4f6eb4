"""Running aggregates on streams: one update per input row, state kept per key.

Spark's streaming ``groupBy().agg()`` emits at most one row per key per
micro-batch, and window functions are not allowed on streams, so a running
aggregate that answers every row is a stateful operator:
``groupBy(keys).applyInPandasWithState`` in ``append`` mode with no timeout.
Per micro-batch, each key's rows arrive as Arrow batches; they are sorted by
the order column and folded with vectorised numpy cumulative functions,
starting from the key's state.  The state (a small JSON document per key:
sums, counts, extremes, a first row or a set of seen values) lives in the
state store and is saved with the query's checkpoint, so a restarted query
resumes without lost or repeated updates.

Results equal the batch running aggregates when micro-batches arrive in
order (each batch's rows come after the previous batch's), which holds when
files are appended in order and read with ``maxFilesPerTrigger``.  Memory per
task is bounded by the micro-batch size, not by the stream.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KINDS = ("sum", "count", "min", "max", "min_row", "max_row", "first_row", "first_flag")


@dataclass(frozen=True)
class Fold:
    """One running aggregate on a stream.

    ``kind``: ``sum``, ``count``, ``min``, ``max`` (of ``value``);
    ``min_row``/``max_row`` (the row with the lowest/highest ``value`` so
    far, earliest on ties, carrying ``payload``); ``first_row`` (the key's
    first row's ``payload``); ``first_flag`` (1 on the key's very first row,
    0 after; the state is one flag).

    ``peers=True`` gives rows with equal order the value after the last of
    them (a range frame) instead of successive values.

    Output columns: ``name`` for scalar kinds; ``name`` (the value) plus
    ``{name}_{p}`` for each payload column of the row kinds.
    """

    name: str
    kind: str
    value: str | None = None
    payload: tuple[str, ...] = field(default_factory=tuple)
    peers: bool = False

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown fold kind {self.kind!r}")


def _py(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def _fold_batch(pdf: pd.DataFrame, folds: Sequence[Fold], st: dict,
                order: Sequence[str] = ()) -> dict:
    """Running values for rows already sorted in order; updates ``st`` in place."""
    n = len(pdf)
    idx = np.arange(n)
    out: dict = {}
    for f in folds:
        prev = st.get(f.name)
        if f.kind == "sum":
            vals = pdf[f.value].fillna(0).to_numpy(dtype="int64")
            run = np.cumsum(vals) + (prev or 0)
            out[f.name] = run
            st[f.name] = int(run[-1])
        elif f.kind == "count":
            run = idx + 1 + (prev or 0)
            out[f.name] = run
            st[f.name] = int(run[-1])
        elif f.kind in ("min", "max"):
            op = np.minimum if f.kind == "min" else np.maximum
            vals = pdf[f.value].to_numpy()
            run = op.accumulate(np.concatenate([[prev], vals]) if prev is not None else vals)
            run = run[1:] if prev is not None else run
            out[f.name] = run
            st[f.name] = _py(run[-1])
        elif f.kind in ("min_row", "max_row"):
            vals = pdf[f.value].to_numpy()
            op = np.minimum if f.kind == "min_row" else np.maximum
            best_before = (op.accumulate(np.concatenate([[prev[0]], vals]))[:-1]
                           if prev is not None else
                           np.concatenate([[vals[0]], op.accumulate(vals)[:-1]]))
            better = vals < best_before if f.kind == "min_row" else vals > best_before
            if prev is None:
                better[0] = True
            pick = np.maximum.accumulate(np.where(better, idx, -1))
            rows = [prev] * n if prev is not None else [None] * n
            cols = [f.value, *f.payload]
            batch_rows = pdf[cols].to_numpy(dtype=object)
            chosen = [list(batch_rows[p]) if p >= 0 else rows[i] for i, p in enumerate(pick)]
            out[f.name] = [r[0] for r in chosen]
            for j, p in enumerate(f.payload, start=1):
                out[f"{f.name}_{p}"] = [r[j] for r in chosen]
            st[f.name] = [_py(v) for v in chosen[-1]]
        elif f.kind == "first_row":
            first = prev if prev is not None else [_py(v) for v in pdf[list(f.payload)].iloc[0]]
            for j, p in enumerate(f.payload):
                out[f"{f.name}_{p}"] = [first[j]] * n
            st[f.name] = first
        elif f.kind == "first_flag":
            flag = np.zeros(n, dtype="int64")
            if not prev:
                flag[0] = 1
            out[f.name] = flag
            st[f.name] = True
        if f.peers and order:
            # Equal order values share the value after the last of them.
            last = pd.Series(np.asarray(out[f.name])).groupby(
                [pdf[c] for c in order], sort=False).transform("last")
            out[f.name] = last.to_numpy()
    return out


def _ascending(pdf: pd.DataFrame, order: Sequence[str]) -> bool:
    """True when rows already follow ``order`` (a cheap check before sorting)."""
    if len(order) == 1:
        return bool(pdf[order[0]].is_monotonic_increasing)
    return False


def running_stream(stream: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                   folds: Sequence[Fold], carry: Sequence[str],
                   output_schema: T.StructType | str) -> DataFrame:
    """Per-key running aggregates over a streaming (or batch) DataFrame.

    ``carry`` lists input columns copied to every output row (keys, order and
    others); the output has ``carry`` then the fold columns, as described by
    ``output_schema``.  Rows of a key are ordered by ``order`` (one column or
    several) inside each micro-batch; full ties keep no particular order.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    carry = list(carry)
    folds = list(folds)
    needed = list(dict.fromkeys(keys + carry + order + [f.value for f in folds if f.value]
                                + [p for f in folds for p in f.payload]))
    schema = output_schema if isinstance(output_schema, T.StructType) \
        else T.StructType.fromDDL(output_schema)
    out_names = schema.fieldNames()

    def fold(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        chunks = list(pdfs)
        pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        if len(pdf) > 1 and not _ascending(pdf, order):
            pdf = pdf.sort_values(order, kind="mergesort", ignore_index=True)
        st = json.loads(state.get[0]) if state.exists else {}
        values = _fold_batch(pdf, folds, st, order)
        state.update((json.dumps(st),))
        columns = {c: pdf[c].to_numpy() for c in carry}
        columns.update(values)
        yield pd.DataFrame({name: columns[name] for name in out_names})

    return (stream.select(*needed).groupBy(*keys)
            .applyInPandasWithState(fold, schema, "state STRING", "append",
                                    GroupStateTimeout.NoTimeout))
