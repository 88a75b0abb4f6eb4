"""A Merkle manifest of a dataset: every row's digest, its group's and the dataset's root, and its proof.

The rows of a group (say, a language) are leaves in ascending order of their id. Every ``FANOUT``
neighbouring nodes hash to one node of the next level, up to the group's root; the groups' roots, in
ascending order, hash to the root of the dataset in the same way. A row's proof lists the siblings
on its way up, so whoever knows the root can check the row without the other rows.

Leaves are cut into blocks of ``FANOUT ** BLOCK_LEVELS``, which tasks hash on their own. Above them,
blocks exchange roots like a butterfly: in every round each block gets the roots of its siblings
from blocks at the same place under them, and hashes their common ancestor itself. After the last
round each block has its whole proof, and nothing needs to be passed down.

Null columns hash like no text, not like empty text. Null groups and ids come first. Rows with equal
ids are ordered by their digest and stay separate leaves. An empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, table
from rivulet.session import ensure_checkpoint_dir

FANOUT = 8
BLOCK_LEVELS = 4

# The siblings on each level: the digests before the node and those after it, each joined.
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; a changed row leads to another one."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's number in its group from 0 in ``order``, and ``size``, the group's rows.

    Rows are sorted over all tasks, so a group may be of any size. The number of a row is that of its
    task's first row of the group, plus its place after it.
    """
    at = "_at"
    ordered = (rows.repartitionByRange(*(F.asc_nulls_first(c) for c in [*group, *order]))
               .sortWithinPartitions(*(F.asc_nulls_first(c) for c in [*group, *order]))
               .withColumn(at, F.monotonically_increasing_id()).withColumn("_task", F.shiftright(at, 33)).checkpoint())
    parts = ordered.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_rows"), F.min(at).alias("_first"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("_task").alias("_part"), *(F.col(g).alias(f"_of_{g}") for g in group),
                         (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(whole).alias("size"))
    same = F.col("_task") == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return ordered.join(parts, same).select(*rows.columns, (F.col(at) + F.col("_shift")).alias("place"), "size")


def parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: list[str], height: int | None) -> list[list[str]]:
    """The levels of a block's tree, ``height`` of them above the leaves, or up to a single node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([parent(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def block_tree(block: pa.Table, levels: int) -> tuple[pa.Table, int, list[list[str]]]:
    """A block's leaves in order, how many blocks its group has, and its tree."""
    block = block.sort_by("place")
    blocks = -(-block.column("size")[0].as_py() // FANOUT ** levels)
    return block, blocks, subtree(block.column("leaf").to_pylist(), levels if blocks > 1 else None)


def with_proofs(block: pa.Table, tree: list[list[str]]) -> pa.Table:
    """The leaves of a block, each with its siblings inside the block."""
    proofs = []
    for leaf in range(block.num_rows):
        proof = []
        for level in tree[:-1]:
            first = leaf - leaf % FANOUT
            proof.append({"before": "".join(level[first:leaf]), "after": "".join(level[leaf + 1:first + FANOUT])})
            leaf //= FANOUT
        proofs.append(proof)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return block.drop_columns(["place", "size"]).append_column("proof", pa.array(proofs, kind))


def trade(nodes: DataFrame, width: int) -> DataFrame:
    """One round: ``width`` neighbouring blocks know the same root, and get those of its siblings.

    A block sends the root to the blocks at its own place under each sibling, and to itself. A last
    subtree that is not full has fewer senders, which then serve several places each. Groups that
    have a single root already keep it.
    """
    block, blocks = F.col("block"), F.col("blocks")
    tree = F.floor(block / width)
    first = tree * width
    senders = F.least(first + width, blocks) - first
    eldest = tree - tree % FANOUT
    siblings = F.sequence(eldest, F.least(eldest + FANOUT - 1, F.floor((blocks - 1) / width)))

    def places(sibling: Column) -> Column:
        start = sibling * width + block - first
        stop = F.least(sibling * width + width, blocks) - 1
        return F.when(start <= stop, F.sequence(start, stop, senders)).otherwise(F.array().cast("array<long>"))

    higher = blocks > width
    targets = F.when(higher, F.flatten(F.transform(siblings, places))).otherwise(F.array(block))
    sent = nodes.select("*", tree.alias("tree"), F.explode(targets).alias("target"))
    own = F.when(F.col("target") == block, F.struct("tree", "proof"))
    got = sent.groupBy("group", "target", "blocks").agg(
        F.sort_array(F.collect_list(F.struct("tree", "root"))).alias("run"), F.first(own, ignorenulls=True).alias("own"))

    def digests(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda n: n["root"]), "")

    level = F.struct(digests(F.filter("run", lambda n: n["tree"] < F.col("own.tree"))).alias("before"),
                     digests(F.filter("run", lambda n: n["tree"] > F.col("own.tree"))).alias("after"))
    return got.select("group", F.col("target").alias("block"), "blocks",
                      F.when(higher, F.sha2(digests(F.col("run")), 256)).otherwise(F.col("run")[0]["root"]).alias("root"),
                      F.when(higher, F.concat("own.proof", F.array(level))).otherwise(F.col("own.proof")).alias("proof"))


def exchange(nodes: DataFrame) -> DataFrame:
    """From ``group, block, blocks, root``: the root of each block's group, and the block's ``proof``."""
    most = nodes.agg(F.max("blocks")).first()[0] or 1
    nodes = nodes.withColumn("proof", F.array().cast(PROOF))
    width = 1
    while width < most:
        nodes = trade(nodes, width)
        width *= FANOUT
    return nodes


def manifest(rows: DataFrame, id_column: str, group: str, leaf: str = "leaf",
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have an id, a group and a digest ``leaf``.

    Other columns pass through, so keep them small: rows are shuffled three times.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    others = [c for c in rows.columns if c not in (id_column, group, leaf)]
    slim = rows.select(column(id_column).alias("id"), column(group).alias("group"), column(leaf).alias("leaf"),
                       F.struct(*map(column, others)).alias("others") if others else F.lit(None).cast("int").alias("others"))
    placed = numbered(slim.checkpoint(), ["group"], ["id", "leaf"]).withColumn(
        "block", F.floor(F.col("place") / FANOUT ** block_levels))

    def root(block: pa.Table) -> pa.Table:
        block, blocks, tree = block_tree(block, block_levels)
        return block.slice(0, 1).select(["group", "block"]).append_column(
            "blocks", pa.array([blocks], pa.int64())).append_column("root", pa.array(tree[-1]))

    def proofs(block: pa.Table) -> pa.Table:
        block, _, tree = block_tree(block, block_levels)
        return with_proofs(block, tree)

    kind = placed.schema["group"].dataType.simpleString()
    tree = exchange(placed.drop("id", "others").groupBy("group", "block").applyInArrow(
        root, f"group {kind}, block long, blocks long, root string").checkpoint()).checkpoint()

    # The groups' roots are the leaves of the upper tree, one block each.
    tops = numbered(tree.where("block = 0").select(F.col("group").alias("name"), "root"), [], ["name"]).select(
        "name", F.lit(0).alias("group"), F.col("place").alias("block"), F.col("size").alias("blocks"), "root").checkpoint()
    upper = exchange(tops.drop("name")).select("block", F.col("root").alias("top"), F.col("proof").alias("last"))
    named = tops.select("name", "block", F.col("root").alias("subroot")).join(upper, "block").drop("block")
    paths = tree.join(named, F.col("group").eqNullSafe(F.col("name"))).select(
        F.col("group").alias("_group"), F.col("block").alias("_block"), "subroot", F.col("top").alias("root"),
        F.concat("proof", "last").alias("upper"))

    schema = placed.drop("place", "size").schema.add("proof", PROOF)
    proven = placed.groupBy("group", "block").applyInArrow(proofs, schema)
    found = proven.join(paths, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
    return found.select(F.col("id").alias(id_column), F.col("group").alias(group), F.col("leaf").alias(leaf),
                        *(F.col("others")[c].alias(c) for c in others), "subroot", "root",
                        F.concat("proof", "upper").alias("proof"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents table, and whether it notices lower-cased texts.

    In every third document, by checksum of its id, the capitals A-Z become small before the check.
    """
    docs = table(spark, folder, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest([*values, small]))
    rows = docs.select("doc_id", "lang", leaf_digest([*values, F.col("text")]).alias("leaf"), changed.alias("changed"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    checked = manifest(rows, "doc_id", "lang").withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
