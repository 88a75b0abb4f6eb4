"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators import IterationLimitExceeded
from rivulet.plans import clicks, names, numbers, people, profits, rides, seeds, ticks

from conftest import rows


def test_people_join_golden(spark):
    ppl = spark.createDataFrame([(1, "John"), (2, "Albert"), (3, "Lui"), (4, "Smith"),
                                 (5, "Robert")], "person_id long, name string")
    loc = spark.createDataFrame([(1, "DC"), (2, "NY"), (4, "LA"), (6, "LU"), (7, "DL"),
                                 (8, "NH")], "person_id long, state string")
    out = people.with_location(ppl, loc)
    assert out.columns == ["id", "name", "state"]
    assert rows(out) == [(1, "John", "DC"), (2, "Albert", "NY"), (4, "Smith", "LA")]


@pytest.mark.parametrize("strategy", ["auto", "broadcast_left", "shuffle_hash_left"])
def test_people_join_repeats_multiply(spark, strategy):
    ppl = spark.createDataFrame([(1, "A"), (1, "A"), (2, None), (3, "C")],
                                "person_id long, name string")
    loc = spark.createDataFrame([(1, "X"), (1, "Y"), (2, None), (9, "Z")],
                                "person_id long, state string")
    out = people.with_location(ppl, loc, strategy=strategy)
    assert out.count() == 5
    counts = rows(people.count_by_state(ppl, loc))
    assert counts == [(None, 1, 1), ("X", 2, 1), ("Y", 2, 1)]


def test_people_join_empty_side(spark):
    ppl = spark.createDataFrame([], "person_id long, name string")
    loc = spark.createDataFrame([(1, "X")], "person_id long, state string")
    assert people.with_location(ppl, loc).count() == 0


def test_broadcast_only_when_small(spark):
    from rivulet.operators.joins import fits_broadcast

    big = spark.range(100).select(F.col("id").alias("person_id"), F.lit("x").alias("name"))
    assert fits_broadcast(big, max_rows=1000)
    assert not fits_broadcast(big, max_rows=10)
    assert not fits_broadcast(big, max_rows=1000, max_bytes=100)


def test_broadcast_left_plan(spark):
    ppl = spark.createDataFrame([(1, "John")], "person_id long, name string")
    loc = spark.createDataFrame([(1, "DC")], "person_id long, state string")
    plan = people.with_location(ppl, loc)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan


# Names: made-up lines with CRLF ends, lower case, leading space, an empty line,
# a two-word name, composed and decomposed accents.
NAME_LINES = ["Noman\r", "Joyce\r", "Noman\r", "nora", " Nora", "", "Nora Lee", "Nora Lee",
              "Néa", "Néa", "Noman\r\r", "Noman ", "N"]


def _name_lines(spark):
    return spark.createDataFrame([(i, "f", v) for i, v in enumerate(NAME_LINES)],
                                 "line_id long, source string, value string")


def test_name_count_whole_lines(spark):
    out = dict(rows(names.count_names(_name_lines(spark))))
    assert out == {"Noman": 2, "Nora Lee": 2, "Néa": 1, "Néa": 1, "Noman\r": 1,
                   "Noman ": 1, "N": 1}


def test_name_count_running_and_top(spark):
    out = rows(names.running_name_counts(_name_lines(spark), rows_per_block=2))
    assert (0, "Noman", 1) in out and (2, "Noman", 2) in out
    assert (7, "Nora Lee", 2) in out
    assert len(out) == 9
    assert rows(names.top_name(_name_lines(spark))) == [("Noman", 2)]


# The June trace: (seq, day, month, category, product, profit).
SALES = [
    (1, "01-06-2018", "June", "Category5", "Bat", 12),
    (2, "01-06-2108", "June", "Category4", "Perfume", 10),
    (3, "02-07-2018", "July", "Category1", "Shirt", 50),
    (4, "03-06-2018", "June", "Category4", "Shirt", 38),
    (5, "04-06-2018", "June", "Category5", "Bat", 41),
    (7, "05-06-2018", "June", "Category2", "Laptop", 39),
    (8, "06-06-2018", "June", "Category1", "PC", 14),
    (10, "07-06-2018", "June", "Category2", "Tablet", 41),
    (15, "08-06-2018", "June", "Category2", "Shirt", 20),
    (17, "09-06-2018", "June", "Category2", "Watch", 17),
    (18, None, "june", None, None, 5),
]


def _sales(spark):
    return spark.createDataFrame(SALES, "seq long, day string, month string, category string, "
                                        "product string, profit int")


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_june_trace(spark, block):
    tx = _sales(spark)
    totals = {r[0]: r[4:] for r in rows(profits.running_totals(tx, rows_per_block=block))
              if r[1] == "June"}
    assert totals[1] == (12, 1) and totals[2] == (22, 2) and totals[17] == (232, 9)
    low = {r[0]: r[2:] for r in rows(profits.running_extreme(tx, "min", block))}
    assert low[2] == ("Category5", "Bat", 10)
    low_row = {r[0]: r[2:] for r in rows(profits.running_extreme(tx, "min_by", block))}
    assert low_row[2] == ("Category4", "Perfume", 10)
    high = {r[0]: r[2:] for r in rows(profits.running_extreme(tx, "max", block))}
    assert high[4] == ("Category5", "Bat", 38)
    high_row = {r[0]: r[2:] for r in rows(profits.running_extreme(tx, "max_by", block))}
    assert high_row[4] == ("Category4", "Shirt", 38)
    # Equal profit 41 at seq 10: the earlier row stays.
    assert high_row[10] == ("Category5", "Bat", 41)
    assert low_row[18] == (None, None, 5)
    mean = {r[0]: r[2] for r in rows(profits.running_mean_profit(tx, rows_per_block=block))}
    assert mean[17] == pytest.approx(232 / 9)


def test_profit_summary_matches_last_update(spark):
    tx = _sales(spark)
    s = {r[0]: r[1:] for r in rows(profits.profit_summary(tx))}
    assert s["June"] == (9, 232, pytest.approx(232 / 9), 10, 41, 2, 5)
    assert s["july" if "july" in s else "July"][0] == 1


def test_profit_sums_do_not_wrap(spark):
    tx = spark.createDataFrame([(1, None, "May", "c", "p", 2_000_000_000),
                                (2, None, "May", "c", "p", 2_000_000_000)],
                               "seq long, day string, month string, category string, "
                               "product string, profit int")
    assert rows(profits.running_totals(tx))[-1][4] == 4_000_000_000


# Clicks: (hit_id, user, site); 7 is a twice-delivered copy.
HITS = [(1, "u1", "a.com"), (2, "u2", "b.com"), (3, "u2", "b.com"), (4, "u1", "a.com"),
        (5, "u3", "a.com"), (6, "u1", "c.com"), (7, "u9", "cart_eu.test"),
        (7, "u9", "cart_eu.test"), (8, "eu.test_u9", "cart")]


def _hits(spark):
    return spark.createDataFrame(
        [(h, u, None, None, None, s, None) for h, u, s in HITS],
        "hit_id long, user_id string, ip string, seen_at timestamp, agent string, "
        "site string, path string")


@pytest.mark.parametrize("block", [1, 2, 1 << 20])
def test_click_trace(spark, block):
    hits = _hits(spark)
    site = rows(clicks.site_running_counts(hits, block))
    assert site[:6] == [(1, "a.com", 1), (2, "b.com", 1), (3, "b.com", 2), (4, "a.com", 2),
                        (5, "a.com", 3), (6, "c.com", 1)]
    assert (7, "cart_eu.test", 1) in site and (7, "cart_eu.test", 2) in site
    lead = rows(clicks.most_clicked_running(hits, block))
    assert lead[:6] == [(1, "a.com", 1), (2, "a.com", 1), (3, "b.com", 2), (4, "b.com", 2),
                        (5, "a.com", 3), (6, "a.com", 3)]
    trail = rows(clicks.least_clicked_running(hits, block))
    assert {r[1:] for r in trail} == {("a.com", 1)}
    long_way = clicks.leader_log(clicks.site_running_counts(hits, block), hits.select("hit_id"),
                                 "trailer", block)
    assert rows(long_way.select("hit_id", "trailer.site", "trailer.clicks")) == trail
    users = rows(clicks.distinct_users_running(hits, block))
    assert users[:6] == [(1, "a.com", 1), (2, "b.com", 1), (3, "b.com", 1), (4, "a.com", 1),
                         (5, "a.com", 2), (6, "c.com", 1)]
    assert users[6] == users[7] == (7, "cart_eu.test", 1)
    pairs = rows(clicks.pair_running_counts(hits, block))
    assert (8, "cart", "eu.test_u9", 1) in pairs


def test_click_final_forms(spark):
    hits = _hits(spark)
    assert rows(clicks.least_clicked(hits)) == [("c.com", 1)]
    assert rows(clicks.most_clicked(hits)) == [("a.com", 3)]
    assert dict(rows(clicks.distinct_users(hits)))["a.com"] == 2
    report = clicks.clickstream_logs(hits, 2)
    assert report.count() == 5 * len(HITS)


def test_ride_lines(spark):
    # Made-up ride lines: the null marker in an unused field, at the very start,
    # short lines and bad passenger counts.
    lines = ["r1,x,x,Ann,x,North,Airport,4", "r2,x,x,Bob,x,North,Mall,1",
             "r3,x,x,Ann,x,South,Mall,1", "r4,x,x,Bob,x,South,Mall,2",
             "r5,x,x,Cy,x,'null','null','null'", "r6,'null',x,Cy,x,North,Mall,9",
             "'null',x,x,Cy,x,South,Airport,3", "r8,x,x,Dee,x,South,Mall, 2",
             "r9,x,x,Dee,x,South,Mall,2147483648", "r10,x,x,Dee,x", "",
             "r11,x,x,Dee,x,South,Mall,'NULL'", "r12,x,x,Ann,x,North,Airport,+0,card"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    typed = rides.typed_rides(df)
    assert typed.count() == 6
    report = {(r[0], r[1]): r[2:] for r in rows(rides.ride_report(typed))}
    assert report[("top_destination", "Airport")] == (7, None)
    assert report[("pickup_mean", "North")] == (5, pytest.approx(5 / 3))
    assert report[("driver_mean", "Cy")] == (3, 3.0)
    reasons = {r[0]: r[2] for r in rows(rides.rejected(df))}
    assert reasons == {4: "null_marker", 5: "null_marker", 7: "malformed", 8: "malformed",
                       9: "malformed", 10: "malformed", 11: "malformed"}
    by_field = dict(rows(rides.mean_passengers_by_field(df, 3, "driver")))
    assert by_field["Ann"] == pytest.approx(5 / 3)


def test_numbers_partition_input(spark):
    # Made-up number lines, several of them deliberately invalid.
    vals = ["0", "-4", "-7", "6", "6", "x", "1.5", "2147483648", "-2147483648", "2147483647\r",
            " 12", "+3", "12a", "0x1F", "1,000", "−5", "", "'null'", "7\r\r"]
    df = spark.createDataFrame(list(enumerate(vals)), "line_id long, value string")
    split = rows(numbers.split_even_odd(df))
    assert [(r[1], r[2]) for r in split] == [
        (0, "even"), (-4, "even"), (-7, "odd"), (6, "even"), (6, "even"),
        (-2147483648, "even"), (2147483647, "odd"), (3, "odd")]
    bad = rows(numbers.invalid_lines(df))
    assert len(bad) + len(split) == len(vals)
    assert (18, "7\r\r") in bad
    totals = dict((r[0], r[1:]) for r in rows(numbers.parity_totals(df)))
    assert totals["odd"] == (3, 2147483647 - 7 + 3)


def test_steps_to_ten(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, 2, 3, 4, 5, 10, -300, 5])],
                               "seed_id long, value long")
    out = rows(seeds.count_to_ten(df, steps_per_round=7))
    assert [r[2] for r in out] == [10, 9, 8, 7, 6, 5, 0, 310, 5]
    assert {r[1] for r in out} == {10}


def test_seed_above_ten_fails(spark):
    df = spark.createDataFrame([(1, 3), (2, 11)], "seed_id long, value long")
    with pytest.raises(IterationLimitExceeded):
        seeds.count_to_ten(df, max_steps=100, steps_per_round=50)


BATCHES = [(1000, 1), (4999, 2), (5000, 4), (2000, 10), (3000, 100), (6000, 8), (4000, 1000),
           (10000, 16)]


def _ticks(spark, data):
    return spark.createDataFrame([(i, ms, v) for i, (ms, v) in enumerate(data)],
                                 "seq long, ms long, value long")


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_window_late_rows(spark, block):
    t = _ticks(spark, BATCHES)
    out = rows(ticks.on_time_window_sums(t, 5000, rows_per_block=block))
    assert [(r[2], r[3]) for r in out] == [(1000, 3), (5000, 12), (10000, 16)]
    late = rows(ticks.late_rows(t, 5000, rows_per_block=block))
    assert [(r[0], r[4]) for r in late] == [(3, 5000), (4, 5000), (6, 6000)]
    all_rows = rows(ticks.all_rows_window_sums(t, 5000))
    assert [r[3] for r in all_rows] == [1113, 12, 16]


def test_steady_feed(spark):
    t = _ticks(spark, [(50 * i, 1) for i in range(250)])
    out = rows(ticks.on_time_window_sums(t, 5000))
    assert [(r[2], r[3]) for r in out] == [(0, 100), (5000, 100), (10000, 50)]
    total = rows(ticks.running_total(t, rows_per_block=16))
    assert total[-1] == (249, 250)


def test_sequence_source(spark):
    from rivulet.sources import sequence

    seeds_df = sequence(spark, 0, 5).select(F.monotonically_increasing_id().alias("seed_id"),
                                            "value")
    out = sorted(r[2] for r in seeds.count_to_ten(seeds_df).collect())
    assert out == [5, 6, 7, 8, 9, 10]


def test_parse_fields_strict_and_lenient(spark):
    from rivulet.functions import parse_fields

    # Made-up two-key feed lines: "key,value" for i in 0..49, as in a socket feed.
    lines = spark.createDataFrame([(f"{i % 2 + 1},{i}",) for i in range(50)], "value string")
    typed = parse_fields(lines, [("key", 0, "int"), ("value", 1, "int")])
    sums = dict(rows(typed.groupBy("key").agg(F.sum("value"))))
    assert sums == {1: 600, 2: 625}
    # Read as (ms, value) ticks, every key is a time in the first window.
    ticks_df = parse_fields(lines, [("ms", 0, "bigint"), ("value", 1, "bigint")]) \
        .select(F.monotonically_increasing_id().alias("seq"), "ms", "value")
    out = rows(ticks.on_time_window_sums(ticks_df, 5000))
    assert [(r[2], r[3]) for r in out] == [(1, 1225)]
    bad = spark.createDataFrame([("1,x",), ("2",), ("3,4",)], "value string")
    lenient = rows(parse_fields(bad, [("a", 0, "int"), ("b", 1, "int")], strict=False))
    assert lenient == [(None, None, False), (None, None, False), (3, 4, True)]
    with pytest.raises(Exception):
        parse_fields(bad, [("a", 0, "int"), ("b", 1, "int")]).collect()


def test_empty_inputs(spark):
    tx = spark.createDataFrame([], "seq long, day string, month string, category string, "
                                   "product string, profit int")
    assert profits.running_mean_profit(tx).count() == 0
    assert profits.running_extremes(tx).count() == 0
    assert profits.profit_summary(tx).count() == 0
    t = spark.createDataFrame([], "seq long, ms long, value long")
    assert ticks.on_time_window_sums(t).count() == 0
    assert ticks.running_total(t).count() == 0
    lines = spark.createDataFrame([], "line_id long, value string")
    assert rides.top_by_passengers(rides.typed_rides(lines), "destination").count() == 0
    assert rides.ride_report(rides.typed_rides(lines)).count() == 0
    s = spark.createDataFrame([], "seed_id long, value long")
    assert seeds.count_to_ten(s).count() == 0
    h = _hits(spark).limit(0)
    assert clicks.most_clicked_running(h).count() == 0
    assert clicks.least_clicked_running(h).count() == 0
    assert clicks.most_clicked(h).count() == 0


def test_unknown_options_are_rejected(spark):
    with pytest.raises(ValueError):
        profits.running_extreme(_sales(spark), "median")
    with pytest.raises(ValueError):
        clicks.leader_log(_hits(spark), _hits(spark).select("hit_id"), "middle")
