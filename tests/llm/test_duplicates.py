"""The similarity join and the removal of repeated text, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import near_duplicates, repeated_text
from rivulet.operators.components import components


def variants(seed, words=60):
    """Texts of made-up words: copies, near copies and others."""
    draw = random.Random(seed)
    texts = [None, "", " \n", "one two", "one two", "x" * 3000]
    for _ in range(6):
        base = [f"w{draw.randrange(900)}" for _ in range(words)]
        for _ in range(draw.randrange(1, 12)):
            changed = list(base)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(words)] = f"z{draw.randrange(99)}"
            texts.append(" ".join(changed))
    return texts


def test_join_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "SKETCH_BLOCK", 4)
    texts = variants(1)
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [[a != b and bool(sets[a]) and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
               for b in range(len(texts))] for a in range(len(texts))]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[a], *(classes[b] for b, x in enumerate(row) if x)]) for a, row in enumerate(linked)]
    docs = spark.createDataFrame([(i, t, 0, b"x") for i, t in enumerate(texts)], "doc_id long, text string, band int, id binary")
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["class_id"], r["n_links"]) for r in found] == [(c, sum(row)) for c, row in zip(classes, linked)]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*classes})


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, first), (1, first), (None, first), (2, second), (3, second + " more"), (3, third),
            (None, third + " more"), (None, "alone"), (None, None), (None, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (1, first), (2, second), (3, third), (None, "alone"), (None, None), (None, None)]))


def test_long_sets_meet_in_bounded_blocks(spark, monkeypatch):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join([*base[:40 * i], f"z{i}", *base[40 * i:]]) for i in range(10)]
    most, link = [], near_duplicates.links

    def watched(members, similarity):
        most.append(members.groupBy("meeting").agg(F.sum(F.length("shingles")).alias("n")).agg(F.max("n")).first()[0] // 8)
        return link(members, similarity)

    monkeypatch.setattr(near_duplicates, "links", watched)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 9)}
    assert most[0] < sum(len(near_duplicates.shingles(t)) for t in texts)


def test_sets_are_compared_range_by_range():
    sets = [near_duplicates.shingles(t) for t in variants(2) if t and t.strip()]
    side = np.zeros(len(sets), int)
    whole = near_duplicates.compare_sets(sets, side, 0.8)
    assert whole.any() and (near_duplicates.compare_sets(sets, side, 0.8, 50) == whole).all()


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = near_duplicates.choose_bands(similarity, 0.999)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MOST_HASHES


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (200, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200}


def repeated_starts(texts, length):
    count = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            count[t[i:i + length]] = count.get(t[i:i + length], 0) + 1
    return [[i for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1] for t in texts]


@pytest.mark.parametrize("shard_bytes", [1 << 16, 700])
def test_transforms_find_all_repeats_merged_or_not(shard_bytes):
    draw = random.Random(shard_bytes)
    for alphabet in (b"ab", b"abcdefgh "):
        bases = [bytes(draw.choices(alphabet, k=300)) for _ in range(4)]
        texts = [draw.choice(bases)[draw.randrange(90):] + draw.choice(bases)[:draw.randrange(60, 300)] for _ in range(12)]
        found = repeated_text.repeats(texts, np.ones(len(texts), int), 60, shard_bytes)
        assert [f.tolist() for f in found] == repeated_starts(texts, 60)


def test_repeated_text_is_removed_to_the_byte(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé ", k=draw.randrange(1, 400)))
    passage, other = "".join(draw.choices("abcdeé ", k=260)), "".join(draw.choices("abcde ", k=199))
    texts = [None, "", word() + passage + word(), passage + word(), word() + other, other, "ab" * 400,
             "unique " + word(), word() + passage[20:250], "c" * 200, "c" * 199]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = repeated_text.without_repeats(docs).orderBy("doc_id").collect()
    data = [(t or "").encode() for t in texts]
    for row, text, starts in zip(found, data, repeated_starts(data, 200), strict=True):
        gone = {i for s in starts for i in range(s, s + 200)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s["end"] - s["start"] for s in row["removed"] or ()) == len(gone) and row["spans"] == "x"
    assert repeated_text.without_repeats(docs.limit(0)).count() == near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_passage_with_many_surroundings_is_compared_in_bounded_groups(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda size: "".join(draw.choices("abcdeé ", k=size))
    passage = word(300)
    texts = [word(150) + passage + word(150) for _ in range(60)] + ["é" * 300, word(500)]
    most, judge = [], repeated_text.judge_segments

    def watched(found, length):
        sizes = found.groupBy("key").agg(F.sum(F.length("data")).alias("size"), F.count("*").alias("n"))
        most.append(sizes.where("n > 1").agg(F.max("size")).first()[0] or 0)
        return judge(found, length)

    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "judge_segments", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_text.without_repeats(docs).orderBy("doc_id").collect()
    data = [t.encode() for t in texts]
    for row, text, starts in zip(found, data, repeated_starts(data, 200), strict=True):
        gone = {i for s in starts for i in range(s, s + 200)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert len(most) > 1 and max(most) <= 2000


def test_repeated_rows_are_fetched_and_compared_once(spark, monkeypatch):
    draw = random.Random(8)
    word = lambda size: "".join(draw.choices("abcde ", k=size))
    passage = word(300)
    texts = [(0, word(150) + passage + word(150))] * 100 + [(1, word(90) + passage + word(90)), (2, word(500))]
    judged, judge = [], repeated_text.judge_segments

    def watched(found, length):
        judged.append(judge(found, length).checkpoint())
        return judged[-1]

    monkeypatch.setattr(repeated_text, "judge_segments", watched)
    found = repeated_text.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = {r["doc_id"]: len(r["kept"]) for r in found}
    assert len(found) == len(texts) and left[0] == 0 and left[1] <= 180 and left[2] == 500
    assert all(j.count() == j.select("key", "digest").distinct().count() for j in judged)


def test_near_copies_without_ids_are_read_once_each(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    texts = [(None, " ".join([*base[:i], f"z{i}", *base[i:]])) for i in range(0, 200, 5)]
    read, mapped = [], near_duplicates.map_texts

    def watched(df, *rest):
        read.append(df.count())
        return mapped(df, *rest)

    monkeypatch.setattr(near_duplicates, "map_texts", watched)
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r["n_links"] for r in found] == [len(texts) - 1] * len(texts)
    assert read == [len(texts)] * 2
