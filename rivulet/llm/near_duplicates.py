"""Similarity join on word n-grams: MinHash banding finds candidates, full n-gram sets decide.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
0.8. Documents with equal sets form one class from the start, so copies cost nothing further. Band
and row counts follow from the recall asked for at the threshold. Classes that share a band are
compared by their sketches, only to find out which may belong together; the full sets of those are
then brought together once and compared exactly. Large groups are cut into blocks, and each pair
of blocks is a group of its own: no task gets an unbounded group, pairs never become rows, and
nothing is left out.

Words are split at white space and compared as written. A text of fewer than five words is one
shingle. Null texts and texts without words are linked to nothing and stand for themselves. Rows
with equal ids are documents of their own here. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, map_texts, table
from rivulet.operators.components import components
from rivulet.operators.joins import join_spread
from rivulet.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 128

# Members of a group that one task compares at once.
SKETCH_BLOCK, SET_BLOCK = 1000, 500
# Shingles in a block of sets, and how many are counted at a time.
BLOCK_SHINGLES, RANGE_SHINGLES = 4_000_000, 2_000_000
# Up to this many rows of ids are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

# Words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 250_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that reach the recall within ``most`` hashes."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("the recall can't be reached with so few hashes")


class WordHashes(dict):
    """64-bit hashes of words, remembered across texts."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = made = xxhash.xxh3_64_intdigest(word)
        return made


WORD_HASHES = WordHashes()


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams."""
    words = text.split()
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    made = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for k in range(size):
        made = (made ^ (made >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:len(hashes) - size + 1 + k]
    made = (made ^ (made >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(made ^ (made >> np.uint64(29)))


@lru_cache(maxsize=4)
def permutations(count: int) -> np.ndarray:
    """Odd multipliers, each of which orders hashes in its own way."""
    return np.random.default_rng(count).integers(0, 2 ** 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray, count: int) -> np.ndarray:
    """The smallest hash under each permutation."""
    parts = [(permutations(count)[:, None] * hashes[i:i + 2048]).min(1) for i in range(0, len(hashes), 2048)]
    return np.minimum.reduce(parts)


def with_signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Add ``set_key``, equal for equal sets, its ``size``, the ``bands`` and the ``sketch``, a byte per hash."""
    fields = [T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
              T.StructField("sketch", T.BinaryType()), T.StructField("size", T.LongType())]

    def run(texts: list[str]) -> list[pa.Array]:
        keys, found, sketches, sizes = [], [], [], []
        weights = permutations(rows + 1)
        for value in texts:
            hashes = shingles(value)
            sizes.append(len(hashes))
            if not len(hashes):
                keys.append(None), found.append(None), sketches.append(None)
                continue
            least = signature(hashes, bands * rows)
            mixed = least.reshape(bands, rows) * weights[:rows]
            mixed = (mixed ^ (mixed >> np.uint64(31))).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * weights[-1]
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            found.append(mixed.view(np.int64))
            sketches.append((least >> np.uint64(16)).astype(np.uint8).tobytes())
        return [pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                pa.array(sizes, pa.int64())]

    return map_texts(docs, "text", fields, run)


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Cut groups into as many ``blocks`` as they name and give each pair of blocks a ``meeting`` of its own.

    ``side`` tells the two blocks of a meeting apart; a block also meets itself.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
            .withColumn("meeting", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int") - (F.col("_own") < F.col("_other")).cast("int"))
            .drop("blocks", "_own", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which every run of equal keys is complete, from batches sorted by key."""
    held: list[pa.RecordBatch] = []  # what came so far of the last key
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def settle(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of each a[i] and b[i]; ``root`` names every item's set by its smallest item."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def may_belong_together(members: DataFrame, least_equal: float) -> DataFrame:
    """Edges (a, b) that connect the members of each meeting whose sketches agree enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meeting"):
            keys, ids = group.column("meeting").to_numpy(), group.column("id").to_numpy()
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            root = np.arange(len(ids))
            for apart in range(1, len(ids)):
                same = np.flatnonzero(keys[:-apart] == keys[apart:])
                if not len(same):
                    break
                same = same[root[same] != root[same + apart]]
                for part in np.array_split(same, 1 + len(same) // 20_000):
                    near = part[(sketches[part] == sketches[part + apart]).mean(1) >= least_equal]
                    root = settle(root, near, near + apart)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return (members.select("meeting", "id", "sketch").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, "a long, b long"))


def in_common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[shingle] > 1
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        part = slice(*np.searchsorted(shingle, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], shingle[part] - start] = 1
        common += present @ present.T
    return common


def compare_sets(sets: list[np.ndarray], side: np.ndarray, similarity: float,
                 range_shingles: int = RANGE_SHINGLES) -> np.ndarray:
    """Which of the sets are similar: all pairs of one block, or those across two.

    Common shingles are counted one range of hashes after the other, which bounds the memory.
    """
    sizes = np.array([len(s) for s in sets])
    ranges = 1 + int(sizes.sum()) // range_shingles
    bounds = np.array([i * 2 ** 64 // ranges for i in range(ranges)], np.uint64)
    cuts = [np.append(np.searchsorted(s, bounds), len(s)) for s in sets]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for k in range(ranges):
        common += in_common([s[c[k]:c[k + 1]] for s, c in zip(sets, cuts)])
    similar = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(similar, False)
    return similar & ((side[:, None] != side) | (side[:, None] == 0))


def links(members: DataFrame, similarity: float) -> DataFrame:
    """Per member and meeting: how many documents it is linked to, and a member it belongs with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meeting"):
            keys, ids = group.column("meeting").to_numpy(), group.column("id").to_numpy()
            copies, side = group.column("copies").to_numpy(), group.column("side").to_numpy()
            counts, parents = np.zeros(len(ids), np.int64), ids.copy()
            cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] - 1))
            for start, stop in zip(cuts[:-1], cuts[1:]):
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")[int(start):int(stop)]]
                similar = compare_sets(sets, side[start:stop], similarity)
                counts[start:stop] = similar @ copies[start:stop]
                root = settle(np.arange(stop - start), *np.nonzero(similar))
                parents[start:stop] = ids[start:stop][root]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(parents)], names=["a", "links", "b"])

    return (members.select("meeting", "id", "side", "copies", "shingles").repartition("meeting")
            .sortWithinPartitions("meeting").mapInArrow(run, "a long, links long, b long"))


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its class) and ``n_links``.

    A class is a connected component of linked documents; ``n_links`` counts the other documents
    that the document itself is similar to, copies included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(column(doc).alias("doc_id"), column(text).alias("text"), F.xxhash64(column(text)).alias("text_key"))
    signed = (with_signatures(docs, bands, rows).drop("text")
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    classes = (signed.where("set_key IS NOT NULL").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("doc_id").alias("least_doc")))
    distinct = classes.join(signed.select("id", "doc_id", "text_key", "bands", "sketch", "size"), "id").checkpoint()

    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", "n", F.ceil(F.col("n") / SKETCH_BLOCK).alias("blocks")).checkpoint())
    members = join_spread(banded, shared, "band", "n", shared.agg(F.sum("n")).first()[0] or 0).drop("n")
    meeting = in_blocks(members, "band").join(distinct.select("id", "sketch"), "id")
    # Sketches may err by four standard deviations; equal bytes by chance only make them agree more.
    slack = 4 * math.sqrt(similarity * (1 - similarity) / (bands * rows))
    groups = components(may_belong_together(meeting, similarity - slack)).checkpoint()

    members = groups.withColumnRenamed("node", "id").join(
        distinct.select("id", "doc_id", "text_key", "set_key", "copies", "size"), "id")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / SET_BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = members.drop("size").join(blocks, "component").checkpoint()
    few = wanted.count() <= BROADCAST_ROWS
    # Texts are read again for these documents only. Ids may be null or repeated, so the text itself
    # tells which row it is, and the set confirms it.
    chosen = docs.select(F.col("doc_id").alias("_doc"), "text", "text_key").join(
        F.broadcast(wanted) if few else wanted, "text_key").where(F.col("_doc").eqNullSafe(F.col("doc_id"))).drop("_doc")

    def run(texts: list[str]) -> list[pa.Array]:
        made = [shingles(t).tobytes() for t in texts]
        return [pa.array(made, pa.binary()), pa.array([xxhash.xxh3_128_digest(m) for m in made], pa.binary())]

    sets = (map_texts(chosen, "text", [T.StructField("shingles", T.BinaryType()), T.StructField("_key", T.BinaryType())], run)
            .where("_key = set_key").drop("text", "_key", "set_key").dropDuplicates(["id"]))
    found = links(in_blocks(sets, "component"), similarity).checkpoint()

    joined = components(found.select("a", "b")).withColumnRenamed("node", "id")
    counted = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = (distinct.select("id", "set_key", "copies", "least_doc").join(joined, "id", "left").join(counted, "id", "left")
             .withColumn("component", F.coalesce("component", "id"))
             .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    names = named.groupBy("component").agg(F.min("least_doc").alias("class_id"))
    by_set = named.join(names, "component").select("set_key", "class_id", "n_links")
    return (signed.select("doc_id", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each class, the one with the smallest id; null ids come last.

    Rows are told apart by a key of their own, since ids may be null, repeated or used for
    different texts. The keyed rows are checkpointed, so that a row keeps its key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = "_row_key"
    keyed = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    order = F.struct(column(doc).isNull().alias("unnamed"), column(doc).alias("doc"), F.col(row).alias("row"))
    found = near_duplicates(keyed.select(order.alias("doc_id"), column(text).alias("text")))
    surplus = found.where("doc_id.row <> class_id.row").select(F.col("doc_id.row").alias(row))
    return keyed.join(surplus, row, "left_anti").select(*map(column, docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document and its number of links."""
    return near_duplicates(table(spark, folder, "documents"))
