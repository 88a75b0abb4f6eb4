"""Seeds that arrive in several files all reach ten, with the steps of the batch job."""

from __future__ import annotations

import pytest

from rivulet import streaming as st
from rivulet.plans import seeds
from rivulet.streaming import iteration

from conftest import rows


def _add(spark, feed, values, first):
    spark.createDataFrame([(first + i, v) for i, v in enumerate(values)], "seed_id long, value long") \
        .coalesce(1).write.mode("append").parquet(feed)


def _start(spark, feed, tmp_path, **options):
    start = seeds.start_values(st.table_stream(spark, feed, "seeds"))
    query = iteration.start_iteration(start, seeds.step, seeds.done, str(tmp_path / "out"), str(tmp_path / "state"), **options)
    query.awaitTermination()


def test_unfinished_seeds_go_on_with_the_next_file(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _add(spark, feed, [10, 9, -5, -300], 0)
    _start(spark, feed, tmp_path, steps_per_batch=8)
    out = str(tmp_path / "out")
    assert rows(spark.read.parquet(out).drop("batch_id")) == [(0, 10, 0), (1, 10, 1)]
    _add(spark, feed, [3, 3], 4)
    _start(spark, feed, tmp_path, steps_per_batch=8)
    assert rows(spark.read.parquet(out).where("batch_id = 1").drop("batch_id")) == [(2, 10, 15), (4, 10, 7), (5, 10, 7)]
    rest = iteration.finish_rows(spark, str(tmp_path / "state"), seeds.step, seeds.done)
    assert rows(rest) == [(3, 10, 310)]
    every = spark.read.parquet(out).drop("batch_id").unionByName(rest)
    expected = seeds.count_to_ten(spark.read.parquet(feed))
    assert rows(every) == rows(expected)


def test_a_seed_above_ten_stops_the_stream(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _add(spark, feed, [11, 9], 0)
    with pytest.raises(Exception, match="still unfinished after 16 steps"):
        _start(spark, feed, tmp_path, steps_per_batch=16, max_steps=16)
