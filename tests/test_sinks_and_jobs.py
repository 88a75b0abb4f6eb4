"""File-to-file jobs: exact round trips of the text they write, and refusal to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.__main__ import main as cli_main
from rivulet.sinks import write_delimited, write_tuples


def _lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return sorted(out)


def _write(path, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return str(path)


def test_name_count_from_crlf_text(spark, tmp_path):
    src = _write(tmp_path / "names.txt", "Noman\r\nJoyce\r\nNoman\r\nnora\r\n\r\nNora Lee\r\n")
    out = str(tmp_path / "out")
    jobs.run_name_count(spark, src, out)
    assert _lines(out) == ["Noman 2", "Nora Lee 1"]
    with pytest.raises(AnalysisException):
        jobs.run_name_count(spark, src, out)


def test_cli_name_count(spark, tmp_path):
    src = _write(tmp_path / "names.txt", "Nate\nNate\nNoel\n")
    out = str(tmp_path / "cli")
    assert cli_main(["name-count", "--input", src, "--output", out]) == 0
    assert _lines(out) == ["Nate 2", "Noel 1"]


def test_people_csv_join(spark, tmp_path):
    ppl = _write(tmp_path / "person.csv", "1,John\n2,Albert\n3,Lui\n4,Smith\n5,Robert\n")
    loc = _write(tmp_path / "location.csv", "1,DC\n2,NY\n4,LA\n6,LU\n7,DL\n8,NH\n")
    out = str(tmp_path / "joined")
    jobs.run_people_with_location(spark, ppl, loc, out)
    assert _lines(out) == ["1,John,DC", "2,Albert,NY", "4,Smith,LA"]


def test_people_csv_bad_row_fails(spark, tmp_path):
    ppl = _write(tmp_path / "person.csv", "1,John\nx,Albert\n")
    loc = _write(tmp_path / "location.csv", "1,DC\n")
    with pytest.raises(Exception):
        jobs.run_people_with_location(spark, ppl, loc, str(tmp_path / "joined"))


def test_even_odd_text_outputs(spark, tmp_path):
    # Made-up number lines, some deliberately invalid.
    src = _write(tmp_path / "numbers.txt", "0\n-4\n-7\n6\n6\nx\n1.5\n2147483648\n")
    even, odd, bad = (str(tmp_path / n) for n in ("even", "odd", "bad"))
    jobs.run_even_odd(spark, src, even, odd, bad, fmt="text")
    assert _lines(even) == sorted(["0", "-4", "6", "6"])
    assert _lines(odd) == ["-7"]
    assert sorted(line.split(",", 1)[1] for line in _lines(bad)) == ["1.5", "2147483648", "x"]


def test_tuples_print_null(spark, tmp_path):
    df = spark.createDataFrame([("June", None, "Bat", 12)],
                               "month string, category string, product string, profit int")
    out = str(tmp_path / "t")
    write_tuples(df, out, ["month", "category", "product", "profit", F.lit(1)])
    assert _lines(out) == ["(June,null,Bat,12,1)"]


def test_delimited_is_raw(spark, tmp_path):
    df = spark.createDataFrame([("a,b", " x ", "")], "p string, q string, r string")
    out = str(tmp_path / "d")
    write_delimited(df, out)
    assert _lines(out) == ["a,b, x ,"]


def test_cab_ride_outputs(spark, tmp_path):
    src = tmp_path / "rides"
    lines = ["r1,x,x,Ann,x,North,Airport,4", "r2,x,x,Bob,x,North,Mall,1",
             "r3,x,x,Ann,x,South,Mall,1", "r4,x,x,Bob,x,South,Mall,2",
             "r5,x,x,Cy,x,'null','null','null'", "'null',x,x,Cy,x,South,Airport,3"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, value string") \
        .write.parquet(str(src))
    top, pick, drv, rej = (str(tmp_path / n) for n in ("top", "pick", "drv", "rej"))
    jobs.run_cab_ride_report(spark, str(src), top, pick, drv, rej)
    assert _lines(top) == ["Airport,7"]
    assert _lines(pick) == ["North,2.5", "South,2.0"]
    assert _lines(drv) == ["Ann,2.5", "Bob,1.5", "Cy,3.0"]
    assert _lines(rej) == ["4,null_marker,r5,x,x,Cy,x,'null','null','null'"]


def test_steps_and_windows_outputs(spark, tmp_path):
    seeds_src = str(tmp_path / "seeds")
    spark.createDataFrame([(1, 0), (2, 5), (3, 10)], "seed_id long, value long") \
        .write.parquet(seeds_src)
    out = str(tmp_path / "steps")
    jobs.run_steps_to_ten(spark, seeds_src, out)
    assert _lines(out) == ["(10,0)", "(10,10)", "(10,5)"]
    ticks_src = str(tmp_path / "ticks")
    spark.createDataFrame([(i, 50 * i, 1) for i in range(250)], "seq long, ms long, value long") \
        .write.parquet(ticks_src)
    win = str(tmp_path / "win")
    jobs.run_tick_window_sums(spark, ticks_src, win, str(tmp_path / "late"))
    assert _lines(win) == ["(0,100)", "(10000,50)", "(5000,100)"]


def test_stream_command_writes_tuples(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([(1, None, "June", "c", "p", 12), (2, None, "June", "c", "q", 10),
                           (3, None, "July", None, "r", 7)],
                          "seq long, day string, month string, category string, "
                          "product string, profit int").coalesce(1).write.parquet(feed)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert cli_main(["stream", "monthly-mean", "--feed", feed, "--output", out,
                     "--checkpoint", ckpt]) == 0
    assert _lines(out) == ["(July,7.0)", "(June,11.0)", "(June,12.0)"]
    ext, ckpt2 = str(tmp_path / "ext"), str(tmp_path / "ckpt2")
    assert cli_main(["stream", "monthly-extremes", "--feed", feed, "--output", ext,
                     "--checkpoint", ckpt2]) == 0
    assert _lines(os.path.join(ext, "output=min_by")) == [
        "(July,null,r,7,1)", "(June,c,p,12,1)", "(June,c,q,10,1)"]


def test_stream_command_chains_two_queries(spark, tmp_path):
    feed = str(tmp_path / "feed")
    # Made-up clicks: (hit_id, user, site); hit 3 is delivered twice.
    hits = [(1, "u1", "a.com"), (2, "u2", "b.com"), (3, "u2", "b.com"), (3, "u2", "b.com"),
            (4, "u1", "a.com")]
    spark.createDataFrame([(h, u, None, None, None, s, None) for h, u, s in hits],
                          "hit_id long, user_id string, ip string, seen_at timestamp, "
                          "agent string, site string, path string").coalesce(1).write.parquet(feed)
    log, leader = str(tmp_path / "log"), str(tmp_path / "leader")
    assert cli_main(["stream", "site-counts", "--feed", feed, "--output", log,
                     "--checkpoint", str(tmp_path / "c1"), "--output-format", "parquet"]) == 0
    assert cli_main(["stream", "leader", "--feed", log, "--output", leader,
                     "--checkpoint", str(tmp_path / "c2")]) == 0
    got = sorted((r["hit_id"], r["site"], r["clicks"])
                 for r in spark.read.parquet(leader).collect())
    assert [(s, c) for _, s, c in got] == [("a.com", 1), ("a.com", 1), ("b.com", 2),
                                          ("b.com", 3), ("b.com", 3)]


def test_profit_extremes_logs(spark, tmp_path):
    src = str(tmp_path / "tx")
    spark.createDataFrame([(1, None, "June", "c5", "Bat", 12), (2, None, "June", "c4", "Pen", 10),
                           (3, None, "June", None, "Cup", 38)],
                          "seq long, day string, month string, category string, "
                          "product string, profit int").write.parquet(src)
    out = str(tmp_path / "logs")
    assert cli_main(["profit-extremes", "--input", src, "--output", out]) == 0
    assert _lines(os.path.join(out, "output=min")) == [
        "(June,c5,Bat,10,1)", "(June,c5,Bat,10,1)", "(June,c5,Bat,12,1)"]
    assert _lines(os.path.join(out, "output=max_by")) == [
        "(June,c5,Bat,12,1)", "(June,c5,Bat,12,1)", "(June,null,Cup,38,1)"]


def test_stream_command_reads_raw_text(spark, tmp_path):
    names_feed = tmp_path / "names"
    names_feed.mkdir()
    _write(names_feed / "a.txt", "Noman\r\nJoyce\r\nNoman\r\nnora\r\n")
    out = str(tmp_path / "counts")
    assert cli_main(["stream", "name-counts", "--text", "--feed", str(names_feed), "--output",
                     out, "--checkpoint", str(tmp_path / "c1")]) == 0
    assert _lines(out) == ["(Noman,1)", "(Noman,2)"]
    ticks_feed = tmp_path / "ticks"
    ticks_feed.mkdir()
    _write(ticks_feed / "a.txt", "".join(f"{50 * i},1\n" for i in range(150)))
    _write(ticks_feed / "b.txt", "".join(f"{50 * i},1\n" for i in range(150, 250)))
    os.utime(ticks_feed / "a.txt", (1_700_000_000, 1_700_000_000))
    win = str(tmp_path / "win")
    assert cli_main(["stream", "tick-windows", "--text", "--feed", str(ticks_feed), "--output",
                     win, "--checkpoint", str(tmp_path / "c2"), "--files-per-batch", "1"]) == 0
    assert _lines(os.path.join(win, "batch_id=0")) == ["(0,100)"]
    assert _lines(os.path.join(win, "batch_id=1")) == ["(5000,100)"]
    both = str(tmp_path / "both")
    assert cli_main(["stream", "tick-windows", "--text", "--feed", str(ticks_feed), "--output",
                     both, "--checkpoint", str(tmp_path / "c3"), "--files-per-batch", "2"]) == 0
    assert _lines(os.path.join(both, "batch_id=0")) == ["(0,100)", "(5000,100)"]
    # A larger file, which Spark reads first, may hold the later lines.
    _write(ticks_feed / "c.txt", "".join(f"{12_500 + 5 * i},1\n" for i in range(3000)))
    os.utime(ticks_feed / "c.txt", (1_900_000_000, 1_900_000_000))
    every = str(tmp_path / "every")
    assert cli_main(["stream", "tick-windows", "--text", "--feed", str(ticks_feed), "--output",
                     every, "--checkpoint", str(tmp_path / "c4"), "--files-per-batch", "3"]) == 0
    assert _lines(os.path.join(every, "batch_id=0")) == ["(0,100)", "(10000,550)", "(15000,1000)", "(20000,1000)", "(5000,100)"]


def test_stream_command_prints_closed_windows(spark, tmp_path, capfd):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([(i, 5000 * i + 100, i) for i in range(60)], "seq long, ms long, value long") \
        .coalesce(1).write.parquet(feed)
    assert cli_main(["stream", "tick-windows", "--feed", feed, "--console",
                     "--checkpoint", str(tmp_path / "c")]) == 0
    printed = capfd.readouterr().out.split("\n")[:-1]
    assert sorted(printed) == sorted(f"({5000 * i + 100},{i})" for i in range(59))  # the last is still open


def test_monthly_mean_and_clickstream_outputs(spark, tmp_path):
    tx = str(tmp_path / "tx")
    spark.createDataFrame([(1, None, "June", "c", "p", 12), (2, None, "June", "c", "q", 10)],
                          "seq long, day string, month string, category string, "
                          "product string, profit int").write.parquet(tx)
    out = str(tmp_path / "mean")
    assert cli_main(["monthly-mean", "--input", tx, "--output", out]) == 0
    assert _lines(out) == ["(June,11.0)", "(June,12.0)"]
    hits = str(tmp_path / "hits")
    # Made-up clicks; the two pairs would collide if joined as one text.
    spark.createDataFrame([(1, "x", None, None, None, "cart_eu.test", None),
                           (2, "eu.test_x", None, None, None, "cart", None),
                           (3, "x", None, None, None, "cart_eu.test", None)],
                          "hit_id long, user_id string, ip string, seen_at timestamp, "
                          "agent string, site string, path string").write.parquet(hits)
    pairs, updates = str(tmp_path / "pairs"), str(tmp_path / "updates")
    assert cli_main(["clickstream", "--input", hits, "--pairs", pairs,
                     "--site-updates", updates]) == 0
    assert _lines(pairs) == ["(cart,eu.test_x,1)", "(cart_eu.test,x,1)", "(cart_eu.test,x,2)"]
    assert _lines(updates) == ["(cart,1)", "(cart_eu.test,1)", "(cart_eu.test,2)"]


def test_rides_typed_table(spark, tmp_path):
    src = str(tmp_path / "rides")
    spark.createDataFrame([(1, "r1,x,x,Ann,x,North,Airport,4"), (2, "r2,x,x,Bob,x,North")],
                          "line_id long, value string").write.parquet(src)
    out = str(tmp_path / "typed")
    jobs.run_rides_typed(spark, src, out)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(1, "Ann", "North", "Airport", 4)]


def test_cli_window_size_and_step_limit(spark, tmp_path):
    from rivulet.operators import IterationLimitExceeded

    ticks_src = str(tmp_path / "ticks")
    spark.createDataFrame([(i, 600_000 * i, 1) for i in range(12)],
                          "seq long, ms long, value long").write.parquet(ticks_src)
    hourly = str(tmp_path / "hourly")
    assert cli_main(["tick-windows", "--input", ticks_src, "--output", hourly,
                     "--size-ms", "3600000"]) == 0
    assert _lines(hourly) == ["(0,6)", "(3600000,6)"]
    seeds_src = str(tmp_path / "seeds")
    spark.createDataFrame([(1, 3), (2, 12)], "seed_id long, value long").write.parquet(seeds_src)
    with pytest.raises(IterationLimitExceeded):
        cli_main(["steps-to-ten", "--input", seeds_src, "--output", str(tmp_path / "steps"),
                  "--max-steps", "100"])
