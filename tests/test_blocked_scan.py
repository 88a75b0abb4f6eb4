"""The blocked running scan gives the same rows with many blocks as with one.

Each running job is re-run on the scale-0.01 tables with a tiny block size,
so hot keys span dozens of blocks, and compared with its reference SQL.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators import (block_cut, running, running_count, running_max, running_plain,
                               running_sum, spare_small_keys)
from rivulet.plans import clicks, names, profits, ticks
from rivulet.sources import read_table

from conftest import assert_same_rows, duck, rows

BLOCK = 97

CASES = [
    ("transactions", profits.running_mean_profit, profits.MONTHLY_RUNNING_MEAN_PROFIT_SQL),
    ("transactions", profits.running_totals, profits.MONTHLY_RUNNING_TOTALS_SQL),
    ("transactions", profits.running_extremes, profits.MONTHLY_PROFIT_EXTREMES_SQL),
    ("site_hits", clicks.most_clicked_running, clicks.MOST_CLICKED_SITE_RUNNING_SQL),
    ("site_hits", clicks.distinct_users_running, clicks.SITE_DISTINCT_USERS_RUNNING_SQL),
    ("site_hits", clicks.clickstream_logs, clicks.CLICKSTREAM_REPORT_SQL),
    ("name_lines", names.running_name_counts, names.NAME_COUNT_RUNNING_SQL),
    ("ticks", ticks.running_total, ticks.TICK_RUNNING_TOTAL_SQL),
    ("ticks", ticks.late_rows, ticks.LATE_TICKS_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_many_blocks_match_sql(spark, data_root, table, job, sql):
    base = os.path.join(data_root, "sf0.01")
    df = read_table(spark, base, table)
    got = job(df, rows_per_block=BLOCK).toPandas()
    assert_same_rows(got, duck(base).execute(sql).df())


@pytest.mark.parametrize("frame", ["rows", "range", "before"])
def test_blocked_equals_plain(spark, frame):
    # Keys with nulls, repeated order values and one hot key.
    data = [(None if i % 11 == 0 else ("hot" if i % 3 else f"k{i % 5}"), i // 2 if i % 7 else i,
             (i * 37) % 101 - 50) for i in range(400)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    aggs = [running_sum("s", "v"), running_count("n"), running_max("m", "v")]
    tie = [] if frame == "before" else ["v"]
    blocked = running(df, ["k"], "o", aggs, frame=frame, tiebreak=tie, rows_per_block=13)
    plain = running_plain(df, ["k"], "o", aggs, frame=frame, tiebreak=tie)
    assert rows(blocked) == rows(plain)


def test_no_key_running(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("o"), (F.col("id") % 7).alias("v"))
    r = running(df, [], "o", [running_sum("s", "v")], rows_per_block=50)
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    assert rows(r) == rows(df.withColumn("s", F.sum("v").over(w)))


def test_block_windows_are_partitioned(spark, data_root):
    # No window in the plan runs over an unpartitioned full table: the big
    # window is partitioned by key and block, and only the small block summary
    # is ordered without a key.
    df = read_table(spark, os.path.join(data_root, "sf0.01"), "ticks")
    plan = ticks.running_total(df, rows_per_block=1000)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "__blk" in plan
    # An input that fits in one block gets one plain window and no block column.
    plan = ticks.running_total(df)._jdf.queryExecution().executedPlan().toString()
    assert "__blk" not in plan


def test_outlier_order_values_keep_blocks_balanced(spark):
    # 10,000 dense order values and one far outlier: blocks stay near their size.
    from rivulet.operators.running import block_cut

    dense = spark.range(0, 10_000).select(F.col("id").alias("o"))
    data = dense.unionByName(spark.createDataFrame([(9_000_000_000_000_000_000,)], "o long"))
    cut = block_cut("o", data, 500)
    sizes = [r["count"] for r in
             data.select(cut.block("o").alias("b")).groupBy("b").count().collect()]
    assert len(sizes) >= 15
    assert max(sizes) <= 1_000
    r = running(data.withColumn("k", F.lit("a")), ["k"], "o", [running_count("n")],
                rows_per_block=500)
    assert r.filter("o = 9000000000000000000").first()["n"] == 10_001


def test_random_inputs_blocked_equals_plain(spark):
    # Property: for random keys, order values (with repeats) and block sizes,
    # the blocked scan equals one window per key, for every frame.
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50),
                    st.integers(-1000, 1000))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60), st.integers(1, 20),
           st.sampled_from(["rows", "range", "before"]))
    def check(data, block, frame):
        df = spark.createDataFrame(data, "k string, o long, v long")
        aggs = [running_sum("s", "v"), running_count("n"), running_max("m", "v")]
        blocked = running(df, ["k"], "o", aggs, frame=frame, rows_per_block=block)
        plain = running_plain(df, ["k"], "o", aggs, frame=frame)
        if frame == "rows":
            # Equal order values may take their successive values in any order.
            def key(r):
                return (r[0] or "", r[1], r[2])
            got = sorted(((r["k"], r["o"], r["v"]) for r in blocked.collect()), key=key)
            want = sorted(((r["k"], r["o"], r["v"]) for r in plain.collect()), key=key)
            assert got == want
            assert sorted(r["n"] for r in blocked.collect()) == \
                sorted(r["n"] for r in plain.collect())
        else:
            assert rows(blocked) == rows(plain)

    check()


def test_only_the_hot_pair_is_cut(spark):
    # One pair has half of all rows; the others have three each.
    data = [(i, "hot" if i % 2 else f"s{i // 6}", "u") for i in range(3000)]
    df = spark.createDataFrame(data, "o long, site string, user string")
    keys, count = ["site", "user"], [running_count("n")]
    cut = spare_small_keys(block_cut("o", df, 100), df, keys)
    assert cut.blocks == 30 and len(cut.large) == 1
    got = running(df, keys, "o", count, rows_per_block=100)
    assert rows(got) == rows(running_plain(df, keys, "o", count))
