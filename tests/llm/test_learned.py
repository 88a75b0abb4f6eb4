"""Quality rules, toxicity and language: planted cases and held-out accuracy. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, quality, topk, toxicity
from rivulet.llm.common import drawn


def test_measures_of_a_text():
    text = "a b c d e\na b c d e\n\n # |x| a b c d e"
    #       windows that occur again cover every word but the two signs
    assert quality.measure(text)[:5] == (17, 19, 3, 1, 15)
    assert quality.measure("") == (0,) * 7


def test_cutoffs_hold_their_risk(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = [(i, " ".join(word() + ("#" if i % 4 == 0 else "") for _ in range(20)), int(i % 4 != 0)) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:5000]] + [(1, 1), (2, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.judge(docs, labels).collect()}
    assert all(found[i]["kept"] == bool(q) for i, _, q in rows)
    assert found[9000]["base_failed"] and not found[9001]["kept"] and len(found) == 6002
    # Few labels prove nothing, so nothing more is rejected.
    assert quality.judge(docs, labels.limit(50)).where("NOT kept AND NOT base_failed").count() == 0
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_binomial_tail():
    assert quality.at_most(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    assert quality.at_most(100, 100, 0.02) == pytest.approx(1)


def test_automaton_accepts_terms_with_one_error():
    lexicon = toxicity.Lexicon(["rotten", "bad", "grub*"])
    words = {"rotten": 0, "roten": 1, "rottten": 1, "rotton": 1, "otten": 1, "rten": -1, "bad": 0, "bed": -1, "ba": -1,
             "grub": 0, "grubigkeit": 0, "gru": -1, "": -1, "rottenest": -1}
    assert {w: lexicon.errors(w) for w in words} == words


def test_quotation_counts_less_than_abuse():
    lexicon = toxicity.Lexicon(["rotten"])
    abuse, quote = (toxicity.features(t, lexicon, {}) for t in ("you rotten rotten thing", 'she said "rotten" in the play'))
    assert abuse[2] > 0 and quote[2] == 0 and quote[3] == 1


def test_digits_and_signs_may_stand_for_letters():
    lexicon = toxicity.Lexicon(["moron", "rotten"])
    for text in ("m0ron", "you m*ron, you", "m0r0n!", "mo7on", "r0tt3n", "rott#n"):
        assert toxicity.features(text, lexicon, {})[1] > 0, text
    assert toxicity.features("**moron**", lexicon, {})[0] > 0
    for text in ("oron", "m0 ron", "moon", "moro!", "a*b*c", "m123n", "file_name mp3s 50km"):
        assert not any(toxicity.features(text, lexicon, {})), text


def test_toxicity_on_held_out_documents(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts[1, 0]) and counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "", 6.0), (2, "x", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))


def test_language_on_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out AND lang_pred <> 'und'")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 * total


def test_forward_sums_all_segmentations():
    model = language.Model(["x"], {p: np.array([n]) for p, n in {"▁": 1.0, "a": 2.0, "b": 3.0, "ab": 4.0, "▁a": 5.0}.items()})
    share = {p: (n + language.SMOOTHING) / 15.5 for p, n in {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5}.items()}
    whole = share["▁"] * share["a"] * share["b"] + share["▁"] * share["ab"] + share["▁a"] * share["b"]
    assert np.exp(model.forward(["ab"])[0, 0]) == pytest.approx(whole)
    assert model.predict(["", "123 !", "ab", "a" * 100_000])[0] == ["und", "und", "x", "x"]


def test_long_pieces_count():
    model = language.Model(["x", "y"], {"▁": np.array([9.0, 9.0]), "▁responsibility": np.array([0.0, 5.0])})
    assert model.predict(["responsibility"])[0] == ["y"]


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(int(i), [float(x) for x in draw.normal(size=6) * draw.choice([0.1, 1, 3])], None) for i in range(400)]
    vectors += [(400 + i, vectors[7][1], None) for i in range(60)]  # ties
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (920, [], 1)]
    whole = topk.whole_numbers(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, score int"))
    found = topk.top_k(whole, whole.where("vec_id % 20 = 0"), k=5, query_block=10).collect()
    ids = np.array([v[0] for v in vectors] + [920])
    grid = np.array([np.floor(np.array(v[1]) * 64) for v in vectors] + [np.zeros(6)]).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = grid @ grid[q]
        best = [c for c in np.lexsort([ids, -scores]) if c != q][:5]
        expected |= {(int(ids[q]), k, int(ids[c]), int(scores[c])) for k, c in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_top_k_with_repeated_ids(spark):
    draw = np.random.default_rng(2)
    grid = draw.integers(-3, 4, (120, 3))
    ids = draw.integers(0, 30, 120)
    ids[:6], grid[:6] = 20, grid[0]  # six equal rows, each a query and a candidate of the others
    rows = spark.createDataFrame([(int(i), v) for i, v in zip(ids, grid.tolist())], "vec_id long, vector array<long>")
    found = topk.top_k(rows, rows.where("vec_id % 20 = 0"), k=4).collect()
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = grid @ grid[q]
        best = [c for c in np.lexsort([ids, -scores]) if c != q][:4]
        expected += [(int(ids[q]), k, int(ids[c]), int(scores[c])) for k, c in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_samples_of_very_large_tables_are_not_empty(spark):
    share = 10_000 / 10 ** 11  # of a table with 10 ** 11 documents
    rows = spark.range(60_000_000)
    assert 0 < rows.where(drawn(F.col("id"), F.lit(share))).count() < 30
    assert rows.limit(1000).where(drawn(F.col("id"), F.lit(2.0))).count() == 1000


def test_a_single_quotation_mark_quotes_nothing():
    lexicon = toxicity.Lexicon(["rotten"])
    assert toxicity.features('a 5" pipe. you rotten rotten thing', lexicon, {})[2] > 0
    assert toxicity.features('a "pipe\nyou rotten rotten thing"', lexicon, {})[2] > 0
    assert toxicity.features("elle a lu « rotten », «rotten» et „rotten“", lexicon, {})[2:4] == [0, 1]


def test_number_signs_are_no_letters():
    model = language.Model(["x"], {"▁a": np.ones(1), "b": np.ones(1)})
    assert model.predict(["½ ² Ⅷ ①", "", "a½b"])[0] == ["und", "und", "x"]
    assert language.letter_runs("A½b ②c") == ["a", "b", "c"]
