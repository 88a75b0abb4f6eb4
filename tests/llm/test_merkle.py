"""The Merkle manifest, against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rivulet.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of some leaves, and for each leaf the digests beside its way up."""
    proofs, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, place):
            proof.append(("".join(level[i - i % 8:i]), "".join(level[i + 1:i - i % 8 + 8])))
        place = [i // 8 for i in place]
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


@pytest.mark.parametrize("levels", [0, 1, 4])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 8, "a": 9, "b": 73, "hot": 700, **{f"g{i:02}": 2 for i in range(9)}}
    rows = [(i, g, digest(str(g), str(i)), "kept") for g, n in sizes.items() for i in range(n)]
    made = merkle.manifest(spark.createDataFrame(rows, "id long, group string, leaf string, root_ string").repartition(5),
                           "id", "group", block_levels=levels)
    found = {(r["group"], r["id"]): r for r in made.collect()}
    groups = {g: tree([r[2] for r in rows if r[1] == g]) for g in sorted(sizes, key=lambda g: (g is not None, g or ""))}
    root, upper = tree([subroot for subroot, _ in groups.values()])
    assert len(found) == len(rows)
    for (group, (subroot, proofs)), above in zip(groups.items(), upper):
        for i, proof in enumerate(proofs):
            row = found[group, i]
            assert (row["subroot"], row["root"], row["root_"]) == (subroot, root, "kept")
            assert [tuple(p) for p in row["proof"]] == proof + above


def test_a_proof_notices_a_changed_row(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "", "-"), (None, "y", "1:z")], "id long, a string, b string")
    leaf = merkle.leaf_digest([F.col(c) for c in ("id", "a", "b")])
    made = merkle.manifest(rows.withColumn("leaf", leaf), "id", "a").collect()
    assert {r["leaf"] for r in made} == {digest("1:1", "1:x", "-"), digest("1:2", "0:", "1:-"), digest("-", "1:y", "3:1:z")}
    again = spark.createDataFrame(made).select("root", merkle.folded(F.col("leaf"), F.col("proof")).alias("same"),
                                               merkle.folded(F.lit(digest("other")), F.col("proof")).alias("other"))
    assert all(r["same"] == r["root"] != r["other"] for r in again.collect())


def test_an_empty_table_has_no_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], "id long, group string, leaf string"), "id", "group").count() == 0
