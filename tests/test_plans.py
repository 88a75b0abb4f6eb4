"""Plan shape of the batch jobs: JVM-only operators, partitioned windows, pushed filters."""

from __future__ import annotations

import os
import re

import pytest

from rivulet.plans import clicks, names, numbers, people, profits, rides, seeds, ticks

MODULES = [clicks, names, numbers, people, profits, rides, seeds, ticks]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "FlatMapGroupsInPandasWithState")


def _jobs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if isinstance(getattr(mod, attr.upper() + "_SQL", None), str) and not attr.isupper():
                out.append(pytest.param(mod, attr, id=f"{mod.__name__.rsplit('.', 1)[1]}.{attr}"))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", _jobs())
def test_batch_plans_stay_in_the_jvm(spark, data_root, mod, name):
    plan = _plan(getattr(mod, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]


RUNNING = [("transactions", profits.running_mean_profit),
           ("transactions", profits.running_extremes),
           ("site_hits", clicks.most_clicked_running),
           ("site_hits", clicks.distinct_users_running),
           ("site_hits", clicks.clickstream_logs),
           ("name_lines", names.running_name_counts),
           ("ticks", ticks.running_total),
           ("ticks", ticks.late_rows)]


@pytest.mark.parametrize("table,job", RUNNING, ids=[j.__name__ for _, j in RUNNING])
def test_large_inputs_get_partitioned_windows(spark, data_root, table, job):
    from rivulet.sources import read_table

    # A block size far below the input size gives the plan used for large inputs.
    df = read_table(spark, os.path.join(data_root, "sf0.01"), table)
    plan = _plan(job(df, rows_per_block=500))
    assert not [n for n in PYTHON_NODES if n in plan]
    # Every window is partitioned, except the prefix over the small block
    # summary of an unkeyed running scan, which orders by the block alone.
    windows = [line.strip() for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        keyed = re.search(r"\], \[([^\[\]]+)\], \[([^\[\]]*)\]$", line)
        if keyed:
            continue
        ordering = re.search(r"\], \[([^\[\]]*)\]$", line).group(1)
        assert re.fullmatch(r"__blk#\d+L? ASC NULLS FIRST", ordering.strip()), line


def test_text_filters_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plan = _plan(names.name_count(spark, base))
    assert "PushedFilters: [IsNotNull(value), StringStartsWith(value,N)]" in plan
    plan = _plan(rides.rides_typed(spark, base))
    assert "Not(StringContains(value,,'null'))" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plan = _plan(clicks.site_click_totals(spark, base))
    assert "ReadSchema: struct<site:string>" in plan
    plan = _plan(profits.monthly_running_mean_profit(spark, base))
    assert "agent" not in plan and "ReadSchema: struct<seq:bigint,month:string,profit:int>" in plan


def test_cab_report_scans_once(spark, data_root):
    plan = _plan(rides.cab_ride_report(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Expand") == 1


def test_join_back_reuses_the_window_partitioning(spark, data_root):
    from rivulet.sources import read_table

    # With the prefix too big to broadcast, the join back must not shuffle the
    # detail rows again: one exchange on the block columns feeds both.
    keys = ("spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        tx = read_table(spark, os.path.join(data_root, "sf0.01"), "transactions")
        q = profits.running_mean_profit(tx, rows_per_block=500)
        q.write.format("noop").mode("overwrite").save()
        plan = _plan(q)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin [__kf0" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # Detail rows, block summary and prefix are all keyed by the same plain
    # columns; nothing is re-keyed for the join.
    assert not [line for line in exchanges if "coalesce(" in line]
    assert len([line for line in exchanges if "(__kf0" in line and "__blk" in line]) == 3


def test_small_keys_need_no_blocks(spark, data_root):
    from rivulet.sources import read_table

    # No pair of site and user fills a block, so its log is one shuffle and one window.
    hits = read_table(spark, os.path.join(data_root, "sf0.01"), "site_hits")
    plan = _plan(clicks.pair_running_counts(hits, rows_per_block=1000))
    assert plan.count("Exchange hashpartitioning(") == 1
    assert "Join" not in plan and "HashAggregate" not in plan
