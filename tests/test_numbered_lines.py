"""Raw sale and click lines: numbered across files and splits, then typed."""

from __future__ import annotations

import os

import pytest

from rivulet.__main__ import main as cli_main
from rivulet.plans.clicks import typed_clicks
from rivulet.plans.profits import rejected_sales, typed_sales
from rivulet.sources import read_numbered_lines

from conftest import rows


def _files(folder, *texts: str) -> str:
    os.makedirs(folder)
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return str(folder)


def test_numbers_follow_lines_over_files_and_splits(spark, tmp_path):
    lines = [f"{i}" + "x" * (i % 50) for i in range(4000)]
    # The later files are larger, so they are read first and in many splits.
    cuts = [0, 10, 10, 700, 4000]
    folder = _files(tmp_path / "in", *["".join(x + "\n" for x in lines[a:b]) for a, b in zip(cuts, cuts[1:])])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        df = read_numbered_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 1
        assert rows(df) == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    # Spark takes the few splits for a large table when the files are large.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_numbered_lines(spark, _files(tmp_path / "in", "a\n\nb\n", "", "c\n"))
        assert rows(df) == [(1, "a"), (2, ""), (3, "b"), (4, "c")]
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert rows(read_numbered_lines(spark, _files(tmp_path / "none", ""))) == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_line_feeds_end_a_line(spark, tmp_path):
    folder = _files(tmp_path / "in", "a\rb\r\n\nlast")
    assert rows(read_numbered_lines(spark, folder)) == [(1, "a\rb"), (2, ""), (3, "last")]


def test_bad_sale_lines_keep_their_number(spark, tmp_path):
    # Made-up sale lines, some deliberately malformed.
    folder = _files(tmp_path / "in", "01-06-2026,June,c1,Bat,12\n,June,,,x\n",
                    "short,June\n02-06-2026,June,,Pen,-10,more\n,July,c,p,2147483648\n")
    lines = read_numbered_lines(spark, folder)
    assert rows(typed_sales(lines)) == [(1, "June", "c1", "Bat", 12), (4, "June", "", "Pen", -10)]
    assert rows(rejected_sales(lines)) == [(2, ",June,,,x"), (3, "short,June"), (5, ",July,c,p,2147483648")]


def test_click_lines(spark, tmp_path):
    # Made-up clicks; the comma in the second agent shifts the fields after it.
    folder = _files(tmp_path / "in", "u1,ip,1,agent,a.example,/\n", "u2,,,one, two,b.example,/\n")
    assert rows(typed_clicks(read_numbered_lines(spark, folder))) == [(1, "u1", "a.example"), (2, "u2", " two")]


def test_jobs_read_raw_lines_in_order(spark, tmp_path):
    sales = _files(tmp_path / "sales", "01-06-2026,June,c1,Bat,12\n", "02-06-2026,June,c2,Pen,10\n")
    means = str(tmp_path / "means")
    assert cli_main(["monthly-mean", "--input", sales, "--output", means, "--format", "text"]) == 0
    assert rows(spark.read.text(means)) == [("(June,11.0)",), ("(June,12.0)",)]
    clicks = _files(tmp_path / "clicks", "u1,ip,1,agent,a.example\n", "u1,ip,2,agent,a.example\n")
    pairs, updates = str(tmp_path / "pairs"), str(tmp_path / "updates")
    assert cli_main(["clickstream", "--input", clicks, "--pairs", pairs, "--site-updates", updates,
                     "--format", "text"]) == 0
    assert rows(spark.read.text(pairs)) == [("(a.example,u1,1)",), ("(a.example,u1,2)",)]


def test_a_malformed_line_fails_the_job(spark, tmp_path):
    sales = _files(tmp_path / "sales", "01-06-2026,June,c1,Bat,twelve\n")
    with pytest.raises(Exception, match="malformed line"):
        cli_main(["monthly-mean", "--input", sales, "--output", str(tmp_path / "out"), "--format", "text"])
