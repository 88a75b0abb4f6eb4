"""Vector compression by product codes: each part of a vector becomes the number of a codebook entry.

Vectors are scaled to whole numbers and cut into equal parts, each position with a codebook of its
own. It starts as the parts of the first vectors and moves to the means of the parts assigned to it,
as in k-means. All distances are whole numbers, so results don't depend on how tasks share the work.

The nearest entry is found with pivots (LAESA). A part's distances to a few fixed points are computed
once and kept with it. In each round only the entries' distances to them are new; by the triangle
inequality, no entry is nearer than the largest difference of the two. Entries are tried in the order
of these bounds until the next bound exceeds the best distance found.

Vectors that are null or hold null, NaN or infinite components take no part. Shorter vectors count
as filled up with zeros, up to a multiple of the number of parts. Distances are exact while scaled
components stay below 2 ** 28. Rows with equal ids are coded one by one; null ids come last. With fewer
vectors than entries, the codebooks are as small. An empty table gives no rows. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, lists, table
from rivulet.llm.topk import matrix
from rivulet.session import ensure_checkpoint_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 4
# Vectors that a task compares at once.
VECTORS = 4096


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances from parts (n, position, width) to the points of their position (position, m, width)."""
    return np.sqrt(((parts[:, :, None] - points[None]) ** 2).sum(-1))


def choose_pivots(codebooks: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Per position, entries far from each other: each next one is the farthest from those chosen."""
    position = np.arange(len(codebooks))
    pivots = codebooks[:, :1]
    while pivots.shape[1] < count:
        nearest = ((codebooks[:, :, None] - pivots[:, None]) ** 2).sum(-1).min(-1)
        pivots = np.concatenate([pivots, codebooks[position, nearest.argmax(1)][:, None]], axis=1)
    return pivots


def assign(parts: np.ndarray, to_pivots: np.ndarray, codebooks: np.ndarray,
           between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lowest among equals, and its squared distance.

    ``to_pivots`` (n, position, pivot) and ``between`` (position, pivot, entry) are distances to the pivots.
    """
    n, positions, width = parts.shape
    bounds = np.zeros((n, positions, codebooks.shape[1]), np.float32)
    for p in range(between.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, :, p, None] - between[None, :, p]), out=bounds)
    # Slightly smaller, as roots are rounded; whole squares below are exact.
    slack = np.float32(1e-5) * (1 + to_pivots.max(-1, initial=0)[:, :, None])
    bounds = (bounds * np.float32(1 - 1e-5) - slack).reshape(n * positions, -1)
    flat = parts.reshape(-1, width)
    position = np.tile(np.arange(positions), n)
    best = np.full(len(flat), np.iinfo(np.int64).max)
    code = np.zeros(len(flat), np.int64)
    open_parts = np.arange(len(flat))
    while len(open_parts):
        entry = bounds[open_parts].argmin(1)
        bound = bounds[open_parts, entry]
        near = np.maximum(bound, 0).astype(float) ** 2 <= best[open_parts]
        open_parts, entry = open_parts[near], entry[near]
        squared = ((flat[open_parts] - codebooks[position[open_parts], entry]) ** 2).sum(1)
        better = (squared < best[open_parts]) | ((squared == best[open_parts]) & (entry < code[open_parts]))
        best[open_parts[better]] = squared[better]
        code[open_parts[better]] = entry[better]
        bounds[open_parts, entry] = np.inf
    return code.reshape(n, positions), best.reshape(n, positions)


def scaled(vectors: DataFrame, vec: str, embedding: str, label: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components floor(scale * x), without unusable vectors."""
    x = column(embedding)
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(column(vec).alias("vec_id"), column(label).alias("label"), F.transform(
        x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def compress(vectors: DataFrame, vec: str = "vec_id", embedding: str = "embedding", label: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, error`` for every usable vector, and the codebooks (part, entry, width).

    ``error`` is the squared distance between a scaled vector and the entries that stand for it. The
    scaled vectors are checkpointed with their distances to the pivots; each round reads them once,
    and only sums for each entry leave the tasks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = scaled(vectors, vec, embedding, label, scale)
    width = -(-max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    codebooks = matrix(first["vector"].combine_chunks(), parts * width).reshape(-1, parts, width).swapaxes(0, 1)
    if not first.num_rows:
        return usable.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                             F.lit(0).cast("long").alias("error")), codebooks
    pivots = choose_pivots(codebooks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS):
                part = batch.slice(start, VECTORS)
                yield part, matrix(part.column("vector"), parts * width).astype(np.int64).reshape(-1, parts, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in cut(batches):
            far = distances(x, pivots).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(pa.array(far.ravel()), np.full(len(x), far[0].size))], names=schema.names)

    schema = T.StructType([*usable.schema, T.StructField("to_pivots", T.ArrayType(T.FloatType()))])
    measured = usable.mapInArrow(measure, schema).checkpoint()

    def nearest(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
        between = distances(pivots.swapaxes(0, 1), codebooks).swapaxes(0, 1)
        for batch, x in cut(batches):
            far = batch.column("to_pivots").flatten().to_numpy().reshape(len(x), parts, -1)
            yield batch, x, *assign(x, far, codebooks, between)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
            for _, x, codes, _ in nearest(batches, codebooks):
                counted = np.concatenate([x, np.ones((len(x), parts, 1), np.int64)], axis=2)
                np.add.at(total, (np.arange(parts)[None], codes), counted)
            used = np.flatnonzero(total[:, :, -1].ravel())
            for i in range(width + 1):
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), i)),
                                                  pa.array(total.reshape(-1, width + 1)[used, i])], names=["entry", "at", "total"])

        moved = np.zeros((codebooks.shape[0] * codebooks.shape[1], width + 1), np.int64)
        summed = (measured.mapInArrow(sums, "entry long, at long, total long").groupBy("entry", "at")
                  .agg(F.sum("total").alias("total")).toArrow())
        moved[summed["entry"].to_numpy(), summed["at"].to_numpy()] = summed["total"].to_numpy()
        used = moved[:, -1] > 0
        codebooks = codebooks.reshape(-1, width).copy()
        codebooks[used] = moved[used, :-1] // moved[used, -1:]
        codebooks = codebooks.reshape(parts, -1, width)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x, codes, squared in nearest(batches, codebooks):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), lists(pa.array(codes.astype(np.int32).ravel()), np.full(len(x), parts)),
                 pa.array(squared.sum(1))], names=["vec_id", "label", "codes", "error"])

    out = measured.select("vec_id", "label").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")
    return measured.mapInArrow(code, out), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the embeddings table, with the error of each vector and of each label."""
    coded, codebooks = compress(table(spark, folder, "embeddings"))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
