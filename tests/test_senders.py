"""Senders side by side, outages and empty runs, with hot keys cut into many blocks."""

from __future__ import annotations

import random
import re

import pytest

from rivulet.plans.rides import empty_runs
from rivulet.plans.senders import outages, side_by_side

from conftest import rows


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(4)
    data = [(i, rng.randrange(400) * 500, 1 if i % 3 else rng.choice([2, 3]), i) for i in range(300)]
    return data, spark.createDataFrame(data, "seq long, ms long, key long, value long")


@pytest.mark.parametrize("block", [20, 10_000])
def test_latest_value_of_the_other_sender(feed, block):
    data, df = feed
    expected = []
    for seq, ms, key, value in data:
        if key == 1:
            best = max(((m, s, v) for s, m, k, v in data if k == 2 and m <= ms), default=(None, None, None))
            expected.append((seq, ms, value, best[0], best[2]))
    assert rows(side_by_side(df, rows_per_block=block)) == expected


@pytest.mark.parametrize("block", [20, 10_000])
def test_outages(feed, block):
    data, df = feed
    expected = []
    for sender in (1, 2, 3):
        times = sorted({ms for _, ms, key, _ in data if key == sender})
        expected += [(sender, b - a, sum(k != sender and a < m < b for _, m, k, _ in data))
                     for a, b in zip(times, times[1:]) if b - a > 2000]
    got = rows(outages(df, 2000, block).select("key", "silent_ms", "other_rows"))
    assert expected and got == sorted(expected)


@pytest.mark.parametrize("block", [2, 10_000])
def test_empty_runs(spark, block):
    ride = "id,x,2024-01-0{},{},1.0,{},{},1".format
    lines = [ride("1T08:00:00", "ann", "A", "B"), ride("1T08:00:00", "ann", "A", "B"),  # one ride, delivered twice
             ride("1T09:00:00", "ann", "B", "C"), ride("1T10:00:00", "ann", "A", "D"),
             ride("1T10:00:00", "ann", "E", "A"),  # same second, later text
             ride("1T24:00:00", "ann", "Z", "Z"), ride("0T11:00:00", "ann", "Z", "Z"), "short", "a,'null',b",
             ride("2T08:00:00", "bob", "A", "C"), ride("2T09:00:00", "bob", "A", "C")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert rows(empty_runs(df, block)) == [("C", "A", 2, 2), ("D", "E", 1, 1)]


def test_empty_runs_among_repeated_and_malformed_lines(spark):
    # Made-up rides; many lines come again and again or have no real time, which must not disturb how blocks are cut.
    rng = random.Random(8)
    rides = [f"{i},x,2024-01-01T08:00:{rng.randrange(40):02},{rng.choice(['ann', 'ann', 'bob', ''])},1,{a},{b},1"
             for i, (a, b) in enumerate(rng.choices([("A", "B"), ("B", "A"), ("C", ""), ("", "C")], k=200))]
    odd = ["", None, "a,b,7,ann,1,A,B,1", "a,b,99999999999999999999,ann,1,A,B,1", "a,b,2024-02-30T08:00:00,ann,1,A,B,1"]
    lines = rides + 50 * rides[:3] + 40 * odd
    expected, last = {}, {}
    for time, line, driver, pickup, destination in sorted((r.split(",")[2], r, *(r.split(",")[i] for i in (3, 5, 6))) for r in rides):
        if last.get(driver, pickup) != pickup:
            expected.setdefault((last[driver], pickup), []).append(driver)
        last[driver] = destination
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    for block in (7, 60, 10_000):
        assert rows(empty_runs(df, block)) == sorted((*k, len(v), len(set(v))) for k, v in expected.items())
    assert rows(empty_runs(df.where("value = ''"))) == []


def test_zones_are_not_shuffled_beside_the_lines(spark):
    df = spark.createDataFrame([(1, "id,x,2024-01-01T08:00:00,ann,1,A,B,1")], "line_id long, value string")
    plan = empty_runs(df)._jdf.queryExecution().executedPlan().toString()
    sent = re.search(r"Exchange hashpartitioning\(driver#\d+, \d+\).*\n.*Project \[(.*)\]", plan)[1]
    assert "value#" in sent and "pickup#" not in sent and "destination#" not in sent
