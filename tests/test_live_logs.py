"""Logs of live feeds equal those of the batch jobs, however the feed is cut and after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rivulet import streaming as st
from rivulet.__main__ import main as cli_main
from rivulet.functions.text import delimited_text
from rivulet.plans import clicks, profits
from rivulet.sources import read_numbered_lines, read_table
from rivulet.streaming import live

from conftest import assert_same_rows


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _text_files(df, order: str, fields, folder, files: int, first: int = 0) -> None:
    """Write a table's rows as text lines, in order, to files ``first`` up to ``files`` of ``files``."""
    os.makedirs(folder, exist_ok=True)
    lines = [r[0] for r in df.orderBy(order).select(F.translate(delimited_text(*fields), "\n", " ")).collect()]
    step = -(-len(lines) // files)
    for i in range(first, files):
        path = os.path.join(folder, f"{i:03}.txt")
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.writelines(f"{line}\n" for line in lines[i * step:(i + 1) * step])
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _sale_lines(spark, sf, folder, files, first=0):
    _text_files(read_table(spark, sf, "transactions").where("category NOT LIKE '%,%' OR category IS NULL"), "seq",
                ["day", "month", "category", "product", "profit"], folder, files, first)


def _run(spark, job, feed, out, checkpoint, **options):
    query = st.start_log(spark, job, str(feed), str(out), str(checkpoint), **options)
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("per_batch", [1, 2])
def test_text_sales_equal_the_batch_job(spark, sf, tmp_path, per_batch):
    feed = tmp_path / "feed"
    _sale_lines(spark, sf, feed, 4)
    late = [feed / "002.txt", feed / "003.txt"]
    hidden = [p.rename(tmp_path / p.name) for p in late]  # these arrive after a stop
    jobs = {"monthly-mean": profits.running_mean_profit, "category-drawdown": profits.category_drawdown}
    for job in jobs:
        _run(spark, job, feed, tmp_path / job, tmp_path / f"{job}-state", text=True, files_per_batch=per_batch)
    for path, name in zip(hidden, late):
        path.rename(name)
    sales = profits.typed_sales(read_numbered_lines(spark, str(feed)), strict=True).withColumnRenamed("line_no", "seq")
    for job, batch_job in jobs.items():
        _run(spark, job, feed, tmp_path / job, tmp_path / f"{job}-state", text=True, files_per_batch=per_batch)
        found = spark.read.parquet(str(tmp_path / job))
        assert found.select("batch_id").distinct().count() == 4 // per_batch
        assert_same_rows(found.drop("batch_id").toPandas(), batch_job(sales).toPandas())


def test_a_hot_key_spreads_over_tasks(spark, sf, tmp_path, monkeypatch):
    # Blocks of 50 rows: every month fills several of them in each micro-batch.
    monkeypatch.setattr(live, "running", lambda *a, **k: profits.running(*a, **{**k, "rows_per_block": 50}))
    feed = tmp_path / "feed"
    _sale_lines(spark, sf, feed, 2)
    _run(spark, "monthly-extremes", feed, tmp_path / "out", tmp_path / "state", text=True)
    sales = profits.typed_sales(read_numbered_lines(spark, str(feed))).withColumnRenamed("line_no", "seq")
    for kind in profits.EXTREME_KINDS:
        assert_same_rows(spark.read.parquet(str(tmp_path / "out" / kind)).drop("batch_id").toPandas(),
                         profits.running_extreme(sales, kind).toPandas())


def test_a_stop_between_two_outputs_loses_and_repeats_nothing(spark, sf, tmp_path, monkeypatch):
    hits = read_table(spark, sf, "site_hits")
    feed = tmp_path / "feed"
    _text_files(hits, "hit_id", ["user_id", "ip", "seen_at", F.lit("agent"), "site", F.lit("/")], feed, 3)
    save, written = st.Versions.save, []

    def stopping(self, df, batch_id):
        if self.root.endswith("out/sites") and batch_id == 1 and not written:
            written.append(batch_id)
            raise RuntimeError("stopped between two outputs")
        return save(self, df, batch_id)

    monkeypatch.setattr(st.Versions, "save", stopping)
    with pytest.raises(Exception, match="stopped between"):
        _run(spark, "clickstream", feed, tmp_path / "out", tmp_path / "state", text=True)
    assert len(os.listdir(tmp_path / "out" / "pairs")) == 2 and len(os.listdir(tmp_path / "out" / "sites")) == 1
    _run(spark, "clickstream", feed, tmp_path / "out", tmp_path / "state", text=True)
    lines = clicks.typed_clicks(read_numbered_lines(spark, str(feed))).withColumnRenamed("line_no", "hit_id")
    for name, expected in {"pairs": clicks.pair_running_counts(lines), "sites": clicks.site_update_counts(lines)}.items():
        assert_same_rows(spark.read.parquet(str(tmp_path / "out" / name)).drop("batch_id").toPandas(), expected.toPandas())
    # What is kept between micro-batches stays small: two versions, and those of the run before.
    assert len(os.listdir(tmp_path / "state" / "kept" / "pairs")) <= 4


def test_number_lines_are_routed(spark, tmp_path):
    feed = tmp_path / "feed"
    os.makedirs(feed)
    (feed / "a.txt").write_text("4\r\n-7\nx\n", newline="")  # made up, one line invalid
    _run(spark, "even-odd", feed, tmp_path / "out", tmp_path / "state", text=True)
    (feed / "b.txt").write_text("", newline="")
    os.utime(feed / "b.txt", (1_900_000_000, 1_900_000_000))
    _run(spark, "even-odd", feed, tmp_path / "out", tmp_path / "state", text=True)
    (feed / "c.txt").write_text("0\n1.5\n", newline="")
    os.utime(feed / "c.txt", (1_900_000_001, 1_900_000_001))
    _run(spark, "even-odd", feed, tmp_path / "out", tmp_path / "state", text=True)
    found = {k: sorted(tuple(r)[:2] for r in spark.read.parquet(str(tmp_path / "out" / k)).collect())
             for k in ("even", "odd", "rejected")}
    assert found == {"even": [(1, 4), (4, 0)], "odd": [(2, -7)], "rejected": [(3, "x"), (5, "1.5")]}


def test_every_update_is_printed(spark, tmp_path, capfd):
    spark.range(60).selectExpr("id AS seq", "'' AS day", "'June' AS month", "'' AS category", "'' AS product",
                               "CAST(id AS INT) AS profit").coalesce(1).write.parquet(str(tmp_path / "feed"))
    st.start_log(spark, "monthly-mean", str(tmp_path / "feed"), None, str(tmp_path / "state")).awaitTermination()
    assert capfd.readouterr().out.count("June,") == 60


def test_stream_command_reads_sale_lines(tmp_path):
    feed = tmp_path / "feed"
    os.makedirs(feed)
    # Made-up sales; the second file's lines go on from the first one's.
    for i, text in enumerate(["1,June,c,p,12\n", "2,June,c,p,10\r\n3,July,c,p,7\n"]):
        (feed / f"{i}.txt").write_text(text, newline="")
        os.utime(feed / f"{i}.txt", (1_700_000_000 + i, 1_700_000_000 + i))
    assert cli_main(["stream", "monthly-mean", "--text", "--feed", str(feed), "--output", str(tmp_path / "out"),
                     "--checkpoint", str(tmp_path / "state")]) == 0
    found = [sorted(p.read_text() for p in (tmp_path / "out" / f"batch_id={i}").glob("part-*")) for i in range(2)]
    assert "".join(found[0]) == "(June,12.0)\n"
    assert sorted("".join(found[1]).split()) == ["(July,7.0)", "(June,11.0)"]
