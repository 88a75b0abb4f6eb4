"""Running merges by a caller's rule, computed keys, sessions and linked users in many blocks."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators import components, join_spread, running, running_count, running_merge
from rivulet.plans.clicks import linked_users, sessions
from rivulet.plans.profits import category_drawdown

from conftest import rows


@pytest.mark.parametrize("block", [7, 100, 10_000])
def test_running_merge_keeps_the_order_of_rows(spark, block):
    # Joining texts is associative but not commutative, so any swap would show.
    data = [(i * 3, "hot" if i % 3 else None, chr(97 + i % 26)) for i in range(300)]
    df = spark.createDataFrame(data, "seq long, k string, c string").repartition(5)
    got = running_merge(df, ["k"], "seq", "text", F.col("c"), lambda a, b: F.concat(a, b), block)
    so_far, expected = {}, []
    for seq, k, c in data:
        so_far[k] = so_far.get(k, "") + c
        expected.append((seq, k, c, so_far[k]))
    assert rows(got) == expected


def test_drawdown_example_and_blocks(spark):
    df = spark.createDataFrame([(i, None, p) for i, p in enumerate([12, -5, 10, -8])],
                               "seq long, category string, profit int")
    for block in (1, 2, 100):
        assert [r[2:] for r in rows(category_drawdown(df, block))] == [(12, 12, 0), (7, 12, 5), (17, 17, 5), (9, 17, 8)]


@pytest.mark.parametrize("block", [10, 10_000])
def test_computed_keys(spark, block):
    df = spark.range(100).withColumnRenamed("id", "seq")
    got = running(df, [F.col("seq") % 3], "seq", [running_count("n")], rows_per_block=block)
    assert rows(got) == [(i, i // 3 + 1) for i in range(100)]


def test_sessions_in_blocks(spark):
    rng = random.Random(5)
    minute = 60
    data = [(i, rng.choice(["u", "v"]), rng.randint(0, 3000) * minute, rng.choice("abc")) for i in range(400)]
    data.append(data[0])  # delivered twice
    df = spark.createDataFrame(data, "hit_id long, user_id string, at long, site string") \
        .withColumn("seen_at", F.timestamp_seconds("at"))
    expected = []
    for user in "uv":
        visit = []
        for hit in sorted((at, hit, site) for hit, u, at, site in data if u == user):
            if visit and hit[0] - visit[-1][0] > 30 * minute:
                expected.append((user, visit))
                visit = []
            visit = visit + [hit]
        expected.append((user, visit))
    expected = sorted((u, v[0][0], v[-1][0], len(v), len({x[2] for x in v}), v[0][2], v[-1][2]) for u, v in expected)
    for block in (20, 10_000):
        got = sessions(df, rows_per_block=block).withColumns(
            {c: F.unix_seconds(c) for c in ("session_start", "session_end")})
        assert rows(got) == expected


def test_linked_users(spark):
    chain = [(f"u{i:03}", f"ip{j}") for i in range(60) for j in (i, i + 1)]
    apart = [("x", None), ("y", None), ("z", "only"), ("z", None), ("Zed", "other"), ("zoe", "other")]
    df = spark.createDataFrame(chain + apart + apart, "user_id string, ip string")
    assert rows(linked_users(df)) == sorted(
        [(f"u{i:03}", "u000", 60) for i in range(60)]
        + [("x", "x", 1), ("y", "y", 1), ("z", "z", 1), ("Zed", "Zed", 2), ("zoe", "Zed", 2)])


def test_spread_join_of_hot_keys(spark):
    # One key holds a third of the rows, others are rare, null or on one side only.
    data = [("hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i // 2}", i) for i in range(60_000)]
    df = spark.createDataFrame(data, "k string, i long")
    per_key = df.groupBy("k").agg(F.count("*").alias("n"), F.max("i").alias("most")).where("k IS NULL OR k <> 'k7'")
    got = join_spread(df, per_key, "k", "n", len(data))
    assert got.columns == ["k", "i", "n", "most"]
    plain = df.join(per_key, "k")
    assert got.exceptAll(plain).isEmpty() and got.count() == plain.count()
    # Without a broadcast of the rare keys, the part takes part in the shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = join_spread(df, per_key, "k", "n", len(data))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(k#\d+, __part#\d+", plan)


def test_components_of_a_large_star_and_a_chain(spark):
    star = [(10_000, i) for i in range(10_001, 40_000)]
    chain = [(i, i + 1) for i in range(200)]
    found = dict(rows(components(spark.createDataFrame(star + chain + [(7_000, 7_000)], "a long, b long"))))
    assert found == {**{i: 10_000 for i in range(10_000, 40_000)}, **{i: 0 for i in range(201)}, 7_000: 7_000}
