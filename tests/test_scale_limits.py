"""Inputs that once broke a fixed limit or an assumption about how values are spread."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import IterationLimitExceeded, block_cut, running, running_plain, running_sum
from rivulet.operators.running import with_block
from rivulet.plans import seeds
from rivulet.sources.tables import read_lines
from rivulet.streaming import start_leader_batches

from conftest import rows


def clustered(spark):
    return spark.range(0, 20_000).select(
        F.when(F.col("id") < 10_000, F.col("id")).otherwise(F.col("id") + 10 ** 15).alias("o"), (F.col("id") % 9).alias("v"))


def hashed(spark):
    draw = random.Random(1)
    return spark.createDataFrame([(draw.randrange(-2 ** 63, 2 ** 63), i % 9) for i in range(4000)], "o long, v long")


@pytest.mark.parametrize("make,block", [(clustered, 500), (hashed, 400), (hashed, 40)])
def test_blocks_are_even_however_the_order_is_spread(spark, make, block):
    df = make(spark).cache()
    cut = block_cut("o", df, block)
    sizes = [r["count"] for r in with_block(df, "o", cut).groupBy("__blk").count().collect()]
    assert max(sizes) <= 2 * block and len(sizes) == cut.blocks
    scan = [running_sum("s", "v")]
    assert rows(running(df, [], "o", scan, rows_per_block=block)) == rows(running_plain(df, [], "o", scan))


def test_steps_have_no_fixed_limit(spark):
    start = spark.createDataFrame([(1, -20_000), (2, 10)], "seed_id long, value long")
    assert rows(seeds.count_to_ten(start)) == [(1, 10, 20_010), (2, 10, 0)]
    with pytest.raises(IterationLimitExceeded):
        seeds.count_to_ten(spark.createDataFrame([(1, 11), (2, 3)], "seed_id long, value long"))


def test_a_lone_carriage_return_stays_in_its_line(spark, tmp_path):
    (tmp_path / "names.txt").write_bytes(b"Nora\rNina\r\nNed\n\nNils\r")
    assert [r[0] for r in read_lines(spark, str(tmp_path)).collect()] == ["Nora\rNina", "Ned", "", "Nils"]


@pytest.mark.parametrize("which,expected", [("leader", (3, "a", 3)), ("trailer", (3, "a", 1))])
def test_leader_outlives_an_empty_batch(spark, tmp_path, which, expected):
    schema = "hit_id long, site string, clicks long"
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    (tmp_path / "feed").mkdir()
    log = spark.readStream.schema(schema).parquet(feed)
    for batch in ([(0, "a", 1), (1, "a", 2), (2, "a", 3)], [], [(3, "b", 2)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(feed)
        start_leader_batches(log, out, str(tmp_path / "state"), which).awaitTermination()
    last = spark.read.parquet(out).where("hit_id = 3").select("hit_id", "site", "clicks").first()
    assert tuple(last) == expected
