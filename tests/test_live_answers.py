"""Answers that a stream keeps current: equal to the batch jobs, whole at any time, and after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet import streaming as st
from rivulet.plans import clicks
from rivulet.sources import read_table
from rivulet.streaming import audience

from conftest import assert_same_rows, duck, rows


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def feed(spark, sf, tmp_path):
    """Adds a part of the clicks, in arrival order, to a folder that is read as a stream."""
    folder = str(tmp_path / "feed")
    hits = read_table(spark, sf, "site_hits").withColumn("part", F.ntile(4).over(Window.orderBy("hit_id")))

    def add(*parts: int):
        for part in parts:
            hits.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        return st.table_stream(spark, folder, "site_hits")

    return add


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_audience_is_put_right_by_later_clicks(spark, sf, tmp_path, feed):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    _finish(audience.start_site_audience(feed(3, 1), out, state))  # the first quarter comes late
    before = st.current(spark, f"{out}/audience").agg(F.sum("clicks")).first()[0]
    _finish(audience.start_site_audience(feed(2, 4, 4), out, state))  # and one arrives twice
    found = st.current(spark, f"{out}/audience")
    assert_same_rows(found.toPandas(), duck(sf).execute(audience.SITE_DAILY_AUDIENCE_SQL).df())
    written = spark.read.parquet(f"{out}/clicks")
    assert before < written.count() == written.select("hit_id").distinct().count()


def test_audience_goes_on_after_stops_between_its_writes(spark, sf, tmp_path, feed, monkeypatch):
    out, state, save = str(tmp_path / "out"), str(tmp_path / "state"), st.Versions.save
    for parts, unwritten in ([3, 1], "kept/visits"), ([2, 4, 4], "out/audience"):
        def stopping(self, df, batch_id):
            if self.root.endswith(unwritten):
                raise RuntimeError("stopped between two writes")
            return save(self, df, batch_id)

        stream = feed(*parts)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped between"):
            patch.setattr(st.Versions, "save", stopping)
            audience.start_site_audience(stream, out, state).awaitTermination()
        _finish(audience.start_site_audience(stream, out, state))
    found = st.current(spark, f"{out}/audience")
    assert_same_rows(found.toPandas(), duck(sf).execute(audience.SITE_DAILY_AUDIENCE_SQL).df())
    written = spark.read.parquet(f"{out}/clicks")
    assert written.count() == written.select("hit_id").distinct().count() == found.agg(F.sum("clicks")).first()[0]


def test_audience_deduplicates_each_click_once(spark, tmp_path):
    # Made-up clicks: a copy, missing and empty texts, a missing id and a missing time.
    hits = [(1, "u", "a", 1), (1, "u", "a", 1), (2, "u", "a", 2), (3, None, "a", 2), (4, None, None, 2), (5, "", "", 2),
            (None, "v", "a", 1), (None, "v", "a", 1), (6, "w", "a", None)]
    (spark.createDataFrame(hits, "hit_id long, user_id string, site string, day int")
     .selectExpr("hit_id", "user_id", "'ip' AS ip", "timestamp_seconds(day * 86400) AS seen_at", "'agent' AS agent", "site",
                 "'/' AS path")
     .coalesce(2).write.parquet(str(tmp_path / "feed")))
    query = audience.start_site_audience(st.table_stream(spark, str(tmp_path / "feed"), "site_hits"),
                                         str(tmp_path / "out"), str(tmp_path / "state"))
    _finish(query)
    found = st.current(spark, str(tmp_path / "out" / "audience")).withColumn("day", F.dayofmonth("day"))
    assert rows(found) == [(None, 3, 1, 1, 1), ("", 3, 1, 1, 1), ("a", 2, 2, 2, 2), ("a", 3, 2, 2, 1)]
    # Both tables come from one pass over the stream's rows.
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == 6


def test_users_and_leader_equal_the_batch_jobs(spark, sf, tmp_path, feed):
    hits = read_table(spark, sf, "site_hits")
    users, totals = str(tmp_path / "users"), str(tmp_path / "totals")
    for parts in ([1, 2], [3, 4]):
        stream = feed(*parts)
        _finish(audience.start_site_users(stream, users, str(tmp_path / "users-state")))
        _finish(audience.start_site_totals(stream, totals, str(tmp_path / "totals-state")))
    assert_same_rows(st.current(spark, users).toPandas(), clicks.distinct_users(hits).toPandas())
    assert audience.leading_site(spark, totals).collect() == clicks.most_clicked(hits).collect()


def test_readers_see_whole_versions_only(spark, tmp_path):
    table = st.Versions(spark, str(tmp_path / "table"), keep=2)
    with pytest.raises(FileNotFoundError):
        st.current(spark, table.root)
    for n in range(5):
        table.save(spark.range(n + 1), n)
    (tmp_path / "table" / "batch_id=5").mkdir()  # a version still being written
    assert st.current(spark, table.root).count() == 5
    assert sorted(os.listdir(table.root)) == ["batch_id=3", "batch_id=4", "batch_id=5"]
    assert table.save(spark.range(99), 4).count() == 5  # complete versions never change
