"""Product codes, against k-means that compares every part with every entry."""

import numpy as np
import pytest

from rivulet.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by brute force."""
    x = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    nearest = lambda: ((x[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        codes = nearest().argmin(-1)
        books = np.array([[x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum() if (codes[:, p] == e).any() else books[p, e]
                           for e in range(books.shape[1])] for p in range(parts)])
    return nearest().argmin(-1), nearest().min(-1).sum(1), books


@pytest.mark.parametrize("count,spread", [(3, 5), (400, 3), (400, 2000)])
def test_codes_equal_brute_force(spark, count, spread):
    vectors = np.random.default_rng(count).integers(-spread, spread, (count, 8))
    df = spark.createDataFrame([(i, [x / 256 for x in v], None) for i, v in enumerate(vectors.tolist())],
                               "vec_id long, embedding array<double>, label int").repartition(4)
    coded, books = vector_codes.compress(df, parts=4, entries=20, rounds=2)
    found = {r["vec_id"]: r for r in coded.collect()}
    codes, errors, expected = plain(vectors, 4, 20, 2)
    assert books.tolist() == expected.tolist()
    assert [found[i]["codes"] for i in range(count)] == codes.tolist()
    assert [found[i]["error"] for i in range(count)] == errors.tolist()


def test_odd_vectors(spark):
    rows = [(1, [0.5, float("nan")], 1), (2, None, 1), (3, [1.0, None], 1), (4, [1.0, float("inf")], 1),
            (5, [1.0, 1.0], 1), (5, [1.0, 1.0], 2), (6, [1.0], None), (None, [], None)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), parts=2)
    found = [(r["vec_id"], r["label"], r["error"]) for r in coded.collect()]
    assert sorted(found, key=str) == [(5, 1, 0), (5, 2, 0), (6, None, 0), (None, None, 0)]
    assert books.shape == (2, 4, 1)


def test_no_vectors(spark):
    coded, _ = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0
