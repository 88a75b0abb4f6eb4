"""Exact top-k search by inner product, over norm-bucketed vectors.

Queries are sent to the tasks in blocks of a fixed size, and the candidates stay where they are.
A task cuts its candidates into buckets of similar length. The k-th best score that a query has
so far gives, for each bucket, the cosine that a candidate there needs. If it exceeds 1, the whole
bucket is skipped. If it is high, candidates are pruned by the query's largest coordinate, and
else by length; products are computed for what is left. First thresholds come from the longest
vectors. Pruning is safe, so the results are exact.

Vectors that are null or hold null, NaN or infinite components take no part. Shorter vectors count
as filled up with zeros. Ties in score go to the smaller id. A query matches every row but its own;
repeated rows match as often as they occur, those with the query's id too. Rows with a null id are left
out. Queries without candidates, as in an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import column, table
from rivulet.session import ensure_checkpoint_dir

# Queries sent to the tasks at once, and vectors that give the first thresholds.
QUERY_BLOCK = 8192
LONGEST_VECTORS = 4096
BUCKET = 2048
# From this cosine on, a bucket is pruned by coordinate.
COORDINATE_COSINE = 0.6


def whole_numbers(vectors: DataFrame, vec: str = "vec_id", embedding: str = "embedding",
                  scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component as floor(scale * x); unusable vectors are left out."""
    x = column(embedding)
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(column(vec).isNotNull() & usable)
            .select(column(vec).cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers, cut or filled up with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    made = np.zeros((len(vectors), width), np.int64)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    wide = np.zeros(inside.shape, np.int64)
    wide[inside] = values
    made[:, :wide.shape[1]] = wide[:, :width]
    return made


class Search:
    """The best matches so far of a block of queries, each query's own row among them."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.k = ids, k
        self.queries = queries
        self.lengths = np.linalg.norm(queries.astype(float), axis=1)
        self.units = queries / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.abs(self.units).argmax(1)
        self.least = np.full(len(ids), -np.inf)  # a score below this can't be among the best
        self.found = np.zeros((3, 0), np.int64)  # query, score, candidate

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search candidates, bucket by bucket from the longest on."""
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.lexsort([ids, -lengths])
        # Of equal vectors, a query can need those with the k smallest ids.
        _, same = np.unique(vectors[order], axis=0, return_inverse=True)
        grouped = np.argsort(same.ravel(), kind="stable")
        first = np.searchsorted(same.ravel()[grouped], same.ravel()[grouped])
        order = order[np.sort(grouped[np.arange(len(grouped)) - first < self.k])]
        for start in range(0, len(order), BUCKET):
            part = order[start:start + BUCKET]
            self.bucket(ids[part], vectors[part], lengths[part])

    def bucket(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.least > 0, self.least / (self.lengths * lengths[0]), -1.0) - 1e-9
        by_product = np.flatnonzero(cosine <= COORDINATE_COSINE)
        found = [self.products(by_product[i:i + 512], ids, vectors) for i in range(0, len(by_product), 512)]
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        for q in np.flatnonzero((cosine > COORDINATE_COSINE) & (cosine <= 1)):
            # The angle between candidate and axis differs from the query's by the allowed one at most.
            axis, angle = np.arccos(np.clip(self.units[q, self.focus[q]], -1, 1)), np.arccos(cosine[q])
            along = units[:, self.focus[q]]
            near = np.flatnonzero((along <= np.cos(max(0.0, axis - angle)) + 1e-9)
                                  & (along >= np.cos(min(np.pi, axis + angle)) - 1e-9)
                                  & (lengths * self.lengths[q] >= self.least[q] * (1 - 1e-9)))
            found.append(self.products(np.array([q]), ids[near], vectors[near]))
        self.keep(found)

    def products(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Scores that may still be among the best, exact in doubles or else in whole numbers."""
        left, right = self.queries[queries], vectors.T
        large = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
        scores = left.astype(float) @ right.astype(float) if large < 2 ** 53 else left @ right
        least = self.least[queries]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        q, c = np.nonzero(scores >= least[:, None])
        return np.array([queries[q], scores[q, c].astype(np.int64), ids[c]])

    def keep(self, found: list[np.ndarray]) -> None:
        """Keep each query's k best, and raise its threshold once it has as many."""
        if not any(f.shape[1] for f in found):
            return
        q, score, ids = every = np.concatenate([self.found, *found], axis=1)
        order = np.lexsort([ids, -score, q])
        q = q[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.found = every[:, order[rank < self.k]]
        last = order[rank == self.k - 1]
        self.least[every[0, last]] = np.maximum(self.least[every[0, last]], every[1, last])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k best candidates of every query; both sides have ``vec_id`` and a whole-number ``vector``.

    One pass over the candidates serves ``query_block`` queries, about; their vectors are what the
    driver holds and sends to the tasks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    blocks = 1 + queries.count() // query_block
    longest = (vectors.orderBy(F.desc(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v.cast("double"))), "vec_id")
               .limit(LONGEST_VECTORS).toArrow().combine_chunks())
    schema = "query_id long, number int, vec_id long, score long, own boolean"
    best = spark.createDataFrame([], schema)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        column_of = lambda t, name: t.column(name).combine_chunks()
        rows = column_of(asked, "vector")
        width = max(1, int(rows.value_lengths().to_numpy().max()))
        search = Search(column_of(asked, "vec_id").to_numpy(), matrix(rows, width), k + 1)
        search.add(column_of(longest, "vec_id").to_numpy(), matrix(column_of(longest, "vector"), width))
        search.found = search.found[:, :0]  # the tasks will meet these vectors again
        sent = spark.sparkContext.broadcast(search)

        def run(batches: Iterator[pa.RecordBatch], sent=sent, width=width) -> Iterator[pa.RecordBatch]:
            own = Search(sent.value.ids, sent.value.queries, k + 1)
            own.least = sent.value.least.copy()
            for batch in batches:
                if batch.num_rows:
                    own.add(batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), width))
            q, score, ids = own.found
            itself = (own.queries ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(own.ids[q]), pa.array(q.astype(np.int32)), pa.array(ids),
                                              pa.array(score), pa.array((ids == own.ids[q]) & (score == itself[q]))],
                                             names=["query_id", "number", "vec_id", "score", "own"])

        found = vectors.mapInArrow(run, schema)
        best = best.union(found.checkpoint() if blocks > 1 else found)
    query = Window.partitionBy("query_id", "number")
    # Of the best k + 1, the query's own row goes, or one that gives the same match.
    ranked = (best.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id")))
              .where(F.col("rank") <= k + 1).withColumn("itself", F.min(F.when(F.col("own"), F.col("rank"))).over(query)))
    after = F.coalesce(F.col("rank") > F.col("itself"), F.lit(False)).cast("int")
    return (ranked.where("itself IS NULL OR rank <> itself").withColumn("rank", F.col("rank") - after)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = whole_numbers(table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
