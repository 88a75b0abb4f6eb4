"""Streams give the same logs as the batch jobs, also across a stop and restart."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet import streaming as st
from rivulet.plans import clicks, names, profits
from rivulet.sources import read_table

from conftest import assert_same_rows, rows


def _feed(spark, base: str, table: str, folder, parts: int, only=None) -> list[str]:
    """Write a table's rows, in arrival order, as ``parts`` files of a feed folder.

    ``only`` limits the files written to those part numbers.
    """
    order = {"transactions": "seq", "site_hits": "hit_id", "name_lines": "line_id"}[table]
    data = pq.read_table(os.path.join(base, f"{table}.parquet")).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    paths = []
    step = -(-data.num_rows // parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = data.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _run(df, out, ckpt, **kw):
    q = st.start(df, out, ckpt, **kw)
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_monthly_mean_stream_equals_batch_with_restart(spark, sf, tmp_path):
    feed = tmp_path / "feed"
    _feed(spark, sf, "transactions", feed, 3, only={0, 1})
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = st.monthly_mean_stream(st.table_stream(spark, str(feed), "transactions"))
    _run(stream, out, ckpt)
    first = spark.read.parquet(out).count()
    _feed(spark, sf, "transactions", feed, 3, only={2})
    stream = st.monthly_mean_stream(st.table_stream(spark, str(feed), "transactions"))
    _run(stream, out, ckpt)
    got = spark.read.parquet(out)
    expected = profits.running_mean_profit(read_table(spark, sf, "transactions"))
    assert 0 < first < got.count()
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_extremes_and_totals_stream_equal_batch(spark, sf, tmp_path):
    feed = tmp_path / "feed"
    _feed(spark, sf, "transactions", feed, 4)
    tx = read_table(spark, sf, "transactions")
    for name, stream_fn, batch_fn in [
            ("ext", st.monthly_extremes_stream, profits.running_extremes),
            ("tot", st.monthly_totals_stream, profits.running_totals)]:
        out, ckpt = str(tmp_path / name), str(tmp_path / f"{name}-ckpt")
        _run(stream_fn(st.table_stream(spark, str(feed), "transactions")), out, ckpt)
        assert_same_rows(spark.read.parquet(out).toPandas(), batch_fn(tx).toPandas())


def test_click_streams_equal_batch(spark, sf, tmp_path):
    feed = tmp_path / "feed"
    _feed(spark, sf, "site_hits", feed, 3)
    hits = read_table(spark, sf, "site_hits")
    cases = [("site", st.site_counts_stream, clicks.site_running_counts),
             ("pair", st.pair_counts_stream, clicks.pair_running_counts)]
    for name, stream_fn, batch_fn in cases:
        out, ckpt = str(tmp_path / name), str(tmp_path / f"{name}-ckpt")
        _run(stream_fn(st.table_stream(spark, str(feed), "site_hits")), out, ckpt)
        assert_same_rows(spark.read.parquet(out).toPandas(), batch_fn(hits).toPandas())
    # Distinct users: a flag per pair, then a count per site.
    out, ckpt = str(tmp_path / "visits"), str(tmp_path / "visits-ckpt")
    _run(st.first_visits_stream(st.table_stream(spark, str(feed), "site_hits")), out, ckpt)
    visits = spark.readStream.schema(spark.read.parquet(out).schema).parquet(out)
    out2, ckpt2 = str(tmp_path / "users2"), str(tmp_path / "users2-ckpt")
    _run(st.distinct_users_from_visits_stream(visits), out2, ckpt2)
    assert_same_rows(spark.read.parquet(out2).toPandas(),
                     clicks.distinct_users_running(hits).toPandas())


def test_name_count_stream_equals_batch(spark, sf, tmp_path):
    feed = tmp_path / "feed"
    _feed(spark, sf, "name_lines", feed, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run(st.name_counts_stream(st.table_stream(spark, str(feed), "name_lines")), out, ckpt)
    expected = names.running_name_counts(read_table(spark, sf, "name_lines"))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_even_odd_stream_routes(spark, tmp_path):
    feed = tmp_path / "feed"
    os.makedirs(feed)
    # Made-up number lines, some deliberately invalid.
    table = pa.table({"line_id": pa.array([1, 2, 3, 4, 5], pa.int64()),
                      "value": ["4", "-7\r", "x", "2147483648", "0"]})
    pq.write_table(table, str(feed / "a.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run(st.even_odd_stream(st.table_stream(spark, str(feed), "number_lines")), out, ckpt,
         fmt="text", partition_by=["route"])
    got = rows(spark.read.text(out))
    assert got == [("-7", "odd"), ("0", "even"), ("3,x", "rejected"),
                   ("4", "even"), ("4,2147483648", "rejected")]


def _tick_file(feed, number: int, ticks) -> None:
    """Add ticks (seq, ms, key, value) to a feed folder as its next file."""
    os.makedirs(feed, exist_ok=True)
    columns = zip(*ticks) if ticks else [[], [], [], []]
    table = pa.table({n: pa.array(list(c), pa.int64())
                      for n, c in zip(("seq", "ms", "key", "value"), columns)})
    path = os.path.join(feed, f"b{number}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def _windows(spark, feed, out, ckpt, keys=()):
    table = "keyed_ticks" if keys else "ticks"
    q = st.start_window_batches(st.table_stream(spark, str(feed), table), out, ckpt, keys=keys)
    q.awaitTermination()
    assert q.exception() is None


def test_window_stream_drops_late_rows_inside_a_micro_batch(spark, tmp_path):
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    _tick_file(feed, 0, [(0, 1000, 1, 1), (1, 4999, 1, 2), (2, 5000, 1, 4), (3, 2000, 1, 10)])
    _tick_file(feed, 1, [(4, 3000, 1, 100), (5, 6000, 1, 8)])
    _tick_file(feed, 2, [])
    _tick_file(feed, 3, [(6, 4000, 1, 1000), (7, 10000, 1, 16)])
    _windows(spark, feed, out, ckpt)

    def totals(df):
        return {r["first_ms"]: r["total"] for r in df.collect()}

    assert totals(spark.read.parquet(out)) == {1000: 3, 5000: 12}
    assert totals(st.open_windows(spark, ckpt)) == {10000: 16}
    # Looking at the open windows does not close them: the feed goes on.
    _tick_file(feed, 4, [(8, 11000, 1, 1), (9, 15000, 1, 5)])
    _windows(spark, feed, out, ckpt)
    assert totals(spark.read.parquet(out)) == {1000: 3, 5000: 12, 10000: 17}


@pytest.mark.parametrize("files", [1, 5])
def test_keyed_window_stream_equals_plain_python_however_it_is_cut(spark, tmp_path, files):
    rng = random.Random(files)
    ticks = [(i, 40 * i - rng.choice([0, 0, 0, 3000, 9000]), rng.randint(1, 2), rng.randint(0, 99))
             for i in range(1500)]
    expected, seen = {}, None
    for _, ms, key, value in ticks:
        start = ms // 5000 * 5000
        if seen is None or seen < start + 5000:
            first, total = expected.get((start, key), (ms, 0))
            expected[start, key] = first, total + value
        seen = ms if seen is None else max(seen, ms)
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    step = -(-len(ticks) // files)
    for i in range(files):
        _tick_file(feed, i, ticks[i * step:(i + 1) * step])
        if i % 2 == 0:  # stop and start again between some files
            _windows(spark, feed, out, ckpt, ["key"])
    _windows(spark, feed, out, ckpt, ["key"])
    got = spark.read.parquet(out).drop("batch_id").unionByName(st.open_windows(spark, ckpt, keys=["key"]))
    assert rows(got.selectExpr("unix_millis(window_start)", "key", "first_ms", "total")) == sorted(
        (*window, *sums) for window, sums in expected.items())


@pytest.mark.parametrize("which", ["leader", "trailer"])
def test_leader_batches_equal_batch_with_restart(spark, sf, tmp_path, which):
    feed = tmp_path / "feed"
    _feed(spark, sf, "site_hits", feed, 3, only={0, 1})
    log, lead = str(tmp_path / "log"), str(tmp_path / "lead")

    def run_both():
        _run(st.site_counts_stream(st.table_stream(spark, str(feed), "site_hits")), log,
             str(tmp_path / "log-ckpt"))
        log_stream = spark.readStream.schema("hit_id long, site string, clicks long").parquet(log)
        q = st.start_leader_batches(log_stream, lead, str(tmp_path / "lead-ckpt"), which,
                                    rows_per_block=700)
        q.awaitTermination()
        assert q.exception() is None

    run_both()
    empty = str(feed / "part-0001-empty.parquet")
    pq.write_table(pq.read_table(os.path.join(sf, "site_hits.parquet")).slice(0, 0), empty)
    os.utime(empty, (1_700_000_001, 1_700_000_001))
    run_both()  # nothing new arrives: the answer stays
    _feed(spark, sf, "site_hits", feed, 3, only={2})
    run_both()
    hits = read_table(spark, sf, "site_hits")
    expected = (clicks.most_clicked_running(hits) if which == "leader"
                else clicks.least_clicked_running(hits))
    got = spark.read.parquet(lead).select("hit_id", "site", "clicks")
    assert_same_rows(got.toPandas(), expected.toPandas())
