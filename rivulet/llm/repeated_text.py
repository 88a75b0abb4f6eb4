"""Remove passages that occur elsewhere, found with merged Burrows-Wheeler transforms.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere else, in the same
document or another. Texts are UTF-8 bytes, and strings never cross documents.

Equal strings have the same smallest k-gram hash, so they are found in segments that share this
hash: each document is cut into runs of string starts with the same smallest hash. Hashes that
occur once are dropped, and equal segments are counted, not compared. The different segments of a
hash are gathered, and a shard of them gets a Burrows-Wheeler transform, over symbols that each
stand for a fifth of ``length`` bytes.
If a hash has too many segments for one shard, its shards' transforms are merged by refining their
interleave, a symbol per round, so that suffixes are never sorted again. Rounds also tell where
common prefixes end; intervals that are still together after ``length`` bytes are repeats.
A passage with many different surroundings has many different segments at its edges. Where those
of one hash are too many for a task, they are cut again by the hashes of longer grams, at last of
whole strings, until each group fits. Equal strings agree on all of these hashes and still meet.

Null and empty texts, and those shorter than ``length``, keep all bytes. Repeated rows repeat each
other's text and lose it. Extra columns pass through; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, lists, map_texts, slices, table
from rivulet.llm.near_duplicates import whole_groups
from rivulet.operators.joins import join_spread
from rivulet.session import ensure_checkpoint_dir

LENGTH = 200
GRAM = 24
# A string of ``length`` bytes is so many symbols, and as many rounds.
SYMBOLS = 5
# Longest stretch of a text that is hashed at once, and bytes of segments in one shard.
STRETCH = 1 << 20
SHARD_BYTES = 1 << 16
# Bytes of different segments of one hash that a task compares at once.
GROUP_BYTES = 4 << 20
# The encoding in which each byte is a character.
BYTES = "iso-8859-1"
# Up to this many removed spans are sent to every task; more are joined by a shuffle.
BROADCAST_SPANS = 500_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    made = []
    for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
        row = np.full(STRETCH + 1, base, np.uint64)
        row[0] = 1
        made.append(np.multiply.accumulate(row))
    return made[0], made[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``size`` bytes, and the sums that give those of other sizes."""
    up, down = powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:len(data) - size + 1]), sums


def segments(data: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Columns (first start, number of starts, smallest hash, digest, repeats itself?) of one text."""
    made = [np.zeros((5, 0), np.int64)]
    window = length - gram + 1
    for first in range(0, len(data) - length + 1, STRETCH - length + 1):
        part = np.frombuffer(data, np.uint8, min(STRETCH, len(data) - first), first)
        hashes, sums = rolling(part, gram)
        # Hash in the high bits, place in the low ones: of equal hashes the first is smallest.
        placed = (hashes & ~np.uint64(STRETCH - 1)) | np.arange(len(hashes), dtype=np.uint64)
        filled = np.full(-(-len(placed) // window) * window, 2 ** 64 - 1, np.uint64)
        filled[:len(placed)] = placed
        filled = filled.reshape(-1, window)
        ahead = np.minimum.accumulate(filled, 1).ravel()
        behind = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1].ravel()
        starts = len(part) - length + 1
        least = np.minimum(behind[:starts], ahead[window - 1:window - 1 + starts])
        key = hashes[least & np.uint64(STRETCH - 1)]
        cut = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        if (np.diff(cut, append=starts) > window).any():  # periodic text
            cut = np.concatenate([np.arange(a, b, window) for a, b in zip(cut, np.append(cut[1:], starts))])
        stop = np.append(cut[1:], starts)
        moves = np.concatenate([[0], np.cumsum(least[1:] != least[:-1])])
        made.append(np.array([cut + first, stop - cut, key[cut].view(np.int64),
                              mixed((sums[stop + length - 1] - sums[cut]) * powers()[1][cut]).view(np.int64),
                              moves[stop - 1] > moves[cut]]))
    return np.concatenate(made, axis=1)


class Shard:
    """Burrows-Wheeler transform of segments, each read as ``width`` strings of symbols.

    A symbol is the hash of the ``width`` bytes from a place on. A string takes every ``width``-th
    place of a segment, so that its symbols don't overlap. Rows are string ends, in order, and
    then all places sorted by what follows them.
    """

    def __init__(self, texts: list[bytes], width: int) -> None:
        size = np.array([len(t) for t in texts])
        symbols, _ = rolling(np.frombuffer(b"".join(texts), np.uint8), width)
        begin = np.concatenate([[0], np.cumsum(size)])
        owner = np.repeat(np.arange(len(texts)), size)
        inside = np.arange(len(owner)) - begin[owner]
        places = np.flatnonzero(inside <= size[owner] - width)
        ends = np.flatnonzero((inside > size[owner] - 2 * width) & (inside <= size[owner] - width))
        self.ends = len(ends)
        self.owner, self.inside = owner, inside
        # What stands before each place and each end; a string's first place has nothing before it.
        self.before = np.concatenate([np.where(inside >= width, np.arange(len(owner)) - width, -1), ends])
        self.rows = np.concatenate([len(owner) + np.arange(len(ends)), places])
        self.symbols, self.steps = symbols, int(size.max()) // width + 1

    def coded(self, alphabet: np.ndarray) -> np.ndarray:
        """For each row's place, the rank of the symbol before it, or 0."""
        ranks = np.searchsorted(alphabet, self.symbols[self.before]) + 1
        return np.where(self.before >= 0, ranks, 0).astype(np.uint16 if len(alphabet) < 65_535 else np.uint32)

    def sort(self, steps: int) -> np.ndarray:
        """Order the rows by their next ``steps`` symbols; return each row's interval."""
        code = self.coded(np.unique(self.symbols[self.rows[self.ends:]]))
        interval = np.zeros(len(self.rows), np.int64)
        for _ in range(steps):
            said = code[self.rows]
            order, interval = refine(said, interval, self.ends)
            self.rows[self.ends:] = self.before[self.rows[order]]
        return interval


def refine(said: np.ndarray, interval: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: where each sorted row comes from, and intervals that agree on a symbol more."""
    order = np.flatnonzero(said)
    order = order[np.argsort(said[order], kind="stable")]
    said, came = said[order], interval[order]
    new = np.arange(len(interval))
    new[ends:] = ends + np.cumsum(np.concatenate([[0], (said[1:] != said[:-1]) | (came[1:] != came[:-1])]))
    return order, new


def merge(shards: list[Shard], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by their next ``steps`` symbols.

    Returns, for each merged row, its number among the shards' rows laid end to end, and its
    interval. Only the shard of each row is carried from round to round: the rows of a shard stay
    in their order, which is what makes the transforms enough.
    """
    alphabet = np.unique(np.concatenate([s.symbols[s.rows[s.ends:]] for s in shards]))
    said = np.concatenate([s.coded(alphabet)[s.rows] for s in shards])
    kind = np.uint16 if len(shards) < 65_536 else np.uint32
    at_end = np.concatenate([np.full(s.ends, i, kind) for i, s in enumerate(shards)])
    shard = np.concatenate([at_end, *(np.full(len(s.rows) - s.ends, i, kind) for i, s in enumerate(shards))])
    interval = np.zeros(len(shard), np.int64)
    row = np.empty(len(shard), np.int64)
    for _ in range(steps):
        row[np.argsort(shard, kind="stable")] = np.arange(len(shard))
        order, interval = refine(said[row], interval, len(at_end))
        shard = np.concatenate([at_end, shard[order]])
    row[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    return row, interval


def repeats(texts: list[bytes], copies: np.ndarray, length: int = LENGTH,
            shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that occur more than once."""
    ends = np.cumsum([len(t) for t in texts])
    part = (ends - 1) // shard_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    shards = [Shard(texts[a:b], length // SYMBOLS) for a, b in zip(cuts[:-1], cuts[1:])]
    if len(shards) == 1:
        interval = shards[0].sort(SYMBOLS)
    else:
        for s in shards:
            s.sort(s.steps)
        row, interval = merge(shards, SYMBOLS)
    owner = np.concatenate([np.where(s.rows < len(s.owner), s.owner[np.minimum(s.rows, len(s.owner) - 1)] + a, -1)
                            for s, a in zip(shards, cuts)])
    inside = np.concatenate([s.inside[np.minimum(s.rows, len(s.owner) - 1)] for s in shards])
    if len(shards) > 1:
        owner, inside = owner[row], inside[row]
    often = np.bincount(interval, np.where(owner >= 0, copies[owner], 0))
    sizes = np.array([len(t) for t in texts])
    found = (owner >= 0) & (inside <= sizes[owner] - length) & (often[interval] > 1)
    owner, inside = owner[found], inside[found]
    order = np.lexsort([inside, owner])
    return np.split(inside[order], np.searchsorted(owner[order], np.arange(1, len(texts))))


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings with the given sorted starts."""
    if not len(starts):
        return []
    apart = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, apart + 1)].tolist(), (starts[np.append(apart, len(starts) - 1)] + length).tolist()))


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def judge_segments(found: DataFrame, length: int) -> DataFrame:
    """Repeated spans within each of the different segments (key, digest, copies, data)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            keys, copies = group.column("key").to_numpy(), group.column("copies").to_numpy()
            data = group.column("data").to_pylist()
            cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] - 1)).tolist()
            size = np.concatenate([[0], np.cumsum([len(d) for d in data])])
            spans, start = [], 0
            for stop, following in zip(cuts[1:], [*cuts[2:], None]):
                # Hashes share a shard as long as they fit.
                if following is None or size[following] - size[start] > SHARD_BYTES:
                    spans += [covered(s, length) for s in repeats(data[start:stop], copies[start:stop], length)]
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [group.column("key").combine_chunks(), group.column("digest").combine_chunks(),
                 pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], _ARROW_SPANS)], names=["key", "digest", "spans"])

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("spans", SPANS)])
    # Repeated rows each bring their copy of a segment; one of them is enough.
    once = found.repartition("key").groupBy("key", "digest").agg(F.first("copies").alias("copies"), F.first("data").alias("data"))
    return once.sortWithinPartitions("key").mapInArrow(run, schema)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_key`` and merged ``spans`` of the texts (doc_key, text) that hold repeated strings."""
    return spans_of(texts.withColumn("copies", F.lit(1).cast("long")), length, GRAM, "utf-8")


def spans_of(texts: DataFrame, length: int, gram: int, encoding: str) -> DataFrame:
    """The same for texts that stand for ``copies`` each, cut by the hashes of ``gram`` bytes."""
    fields = [T.StructField(c, T.LongType()) for c in ("start", "starts", "key", "digest", "periodic")]

    def cut(values: list[str]) -> list[pa.Array]:
        found = [segments(v.encode(encoding), length, gram) for v in values]
        flat = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
        made = pa.StructArray.from_arrays([pa.array(c) for c in flat], names=[f.name for f in fields])
        return [lists(made, [f.shape[1] for f in found])]

    places = (map_texts(texts, "text", [T.StructField("segments", T.ArrayType(T.StructType(fields)))], cut)
              .select("doc_key", "copies", F.inline("segments")))
    keys = (places.groupBy("key").agg(F.sum("copies").alias("n"), (F.min("digest") != F.max("digest")).alias("several"),
                                      F.max("periodic").alias("self"))
            .where("n > 1 OR self = 1").select("key", "n", (F.col("several") | (F.col("self") == 1)).alias("compare")).checkpoint())
    shared = join_spread(places.drop("periodic"), keys, "key", "n", keys.agg(F.sum("n")).first()[0] or 0).drop("n").checkpoint()

    different = (shared.where("compare").groupBy("key", "digest")
                 .agg(F.sum("copies").alias("copies"), F.min(F.struct("doc_key", "start", "starts")).alias("at")))
    wanted = different.groupBy("at.doc_key").agg(F.collect_list(F.struct(
        "key", "digest", "copies", F.col("at.start").alias("start"), (F.col("at.starts") + length - 1).alias("size"))).alias("wanted"))
    whole_text = F.encode("text", BYTES) if encoding == BYTES else F.col("text").cast("binary")
    data = (texts.join(wanted, "doc_key").select(whole_text.alias("data"), F.explode("wanted").alias("w"))
            .select("w.key", "w.digest", "w.copies", F.substring("data", F.col("w.start").cast("int") + 1, F.col("w.size").cast("int")).alias("data")))
    crowded = (different.groupBy("key").agg(F.sum(F.col("at.starts") + length - 1).alias("size"))
               .where(F.col("size") > GROUP_BYTES).select("key").checkpoint())
    if gram == length or crowded.isEmpty():
        judged = judge_segments(data, length)
    else:
        data = data.withColumn("doc_key", F.xxhash64("key", "digest")).checkpoint()
        again = data.join(F.broadcast(crowded), "key", "left_semi").dropDuplicates(["doc_key"])
        # One character per byte, since segments may begin or end inside a character.
        found = spans_of(again.select("doc_key", F.decode("data", BYTES).alias("text"), "copies"), length,
                         length - GRAM if gram < length - GRAM else length, BYTES)
        judged = (judge_segments(data.join(F.broadcast(crowded), "key", "left_anti"), length)
                  .union(again.select("doc_key", "key", "digest").join(found, "doc_key").select("key", "digest", "spans")))
    judged = judged.where(F.size("spans") > 0)

    whole = shared.where("NOT compare").select("doc_key", "start", (F.col("start") + F.col("starts") + length - 1).alias("end"))
    parts = (shared.where("compare").join(judged, ["key", "digest"])
             .select("doc_key", F.col("start").alias("from"), F.inline("spans"))
             .select("doc_key", (F.col("from") + F.col("start")).alias("start"), (F.col("from") + F.col("end")).alias("end")))
    gathered = (whole.union(parts).distinct().groupBy("doc_key")
                .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [united(s.values.field("start").to_numpy(), s.values.field("end").to_numpy()) for s in batch.column(1)],
                _ARROW_SPANS)], names=["doc_key", "spans"])

    return gathered.mapInArrow(unite, gathered.schema)


def united(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of the bytes that the spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.append(np.flatnonzero(first)[1:], len(starts)) - 1
    return [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), ends[last].tolist())]


def without_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", length: int = LENGTH,
                    as_text: bool = False, kept_as: str = "kept", removed_as: str = "removed") -> DataFrame:
    """Add ``kept``, the bytes of each text that are left, and ``removed``, the spans that are not.

    With ``as_text``, ``kept`` is text: characters of which only some bytes are left go, and null
    texts stay null. Existing columns of these names are replaced.
    """
    if length % SYMBOLS or length < 2 * GRAM:
        raise ValueError(f"length must be a multiple of {SYMBOLS} and at least {2 * GRAM}")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop(kept_as, removed_as).withColumn("_doc_key", F.xxhash64(column(doc), column(text)))
    spans = repeated_spans(docs.select(F.col("_doc_key").alias("doc_key"), column(text).alias("text")), length).checkpoint()
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS
    removed = spans.select(F.col("doc_key").alias("_doc_key"), F.col("spans").alias(removed_as))
    joined = docs.join(F.broadcast(removed) if few else removed, "_doc_key", "left").drop("_doc_key")
    schema = T.StructType([*joined.schema.fields, T.StructField(kept_as, T.StringType() if as_text else T.BinaryType())])
    at, spans_at = [c.lower() for c in joined.columns].index(text.lower()), joined.columns.index(removed_as)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                kept = []
                for value, removed in zip(part.column(at).to_pylist(), part.column(spans_at).to_pylist()):
                    data, done, left = (value or "").encode(), 0, []
                    for span in removed or ():
                        left.append(data[done:span["start"]])
                        done = span["end"]
                    rest = b"".join([*left, data[done:]])
                    kept.append((rest.decode(errors="ignore") if value is not None else None) if as_text else rest)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(kept, pa.string() if as_text else pa.binary())], names=schema.names)

    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    found = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit("")))
    return found.select(
        "doc_id", size.cast("long").alias("n_bytes"), (size - F.length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
