"""Best-fit packing of tokenized documents into training sequences of a fixed length.

A document's tokens are followed by one end token. Documents longer than a sequence are cut
into full pieces and a rest; nothing else is cut. Pieces are then dealt to tasks, and each task
packs its own, longest first, with bounded-space best fit: a fixed number of open sequences,
found through a bitset keyed by free space, of which the fullest closes when there are too many.

Null and empty texts are a single end token. Repeated rows are packed as often as they occur.
Ties in length go by document and piece, so a task that runs again packs alike. An empty table
gives no rows.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rivulet.llm.common import column, lists, map_texts, read_bytes, table, tokenizer_file
from rivulet.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
# Sequences that one task fills; a task leaves at most a few of them partly empty.
SEQUENCES_PER_TASK = 16_384

# Bytes of words and ids that a Python worker remembers.
MEMORY_BYTES = 64 << 20


# Signs that may follow a word; an apostrophe may belong to it.
SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others for letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordIds(dict):
    """Ids of words between spaces, as little-endian 32-bit bytes, remembered across batches.

    For byte-level tokenizers that drop white space and case and encode letters apart from signs.
    What was learned for ``word`` then also serves ``Word`` and ``word,``, and words of letters
    can go straight to the merges, which takes a third of the time.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.letters = byte_letters()
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(SIGNS)
        lower = letters.lower()
        # A capital sigma's lower case depends on its place, which the tokenizer ignores.
        if not (letters.isalpha() and lower.isalpha() and "Σ" not in letters and is_normalized("NFC", letters)):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif word == lower:
            mapped = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.merges.tokenize(mapped)]).tobytes()
        else:
            signs = word[len(letters):]
            ids = self[lower] + (self[signs] if signs else b"")
        self[word] = ids
        self.held += 200 + len(word) + len(ids)
        return ids

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.held > MEMORY_BYTES:
            self.clear()
            self.held = 0
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=2)
def word_ids(definition: bytes) -> WordIds:
    """One memory of words per Python worker and tokenizer."""
    return WordIds(definition)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
           doc: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, input_ids."""
    definition = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    kinds = [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    if with_ids:
        kinds.append(T.StructField("input_ids", T.ArrayType(T.IntegerType())))

    def run(texts: list[str]) -> list[pa.Array]:
        counts, starts, lengths, sums, ids = [], [], [], [], []
        for tokens in word_ids(definition.value).of(texts):
            tokens += end
            cuts = range(0, len(tokens), 4 * capacity)
            counts.append(len(cuts))
            starts += [c // 4 for c in cuts]
            for c in cuts:
                part = tokens[c:c + 4 * capacity]
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            if with_ids:
                ids.append(tokens)
        made = [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
        if with_ids:
            made.append(lists(pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)), lengths))
        return [lists(pa.StructArray.from_arrays(made, names=[k.name for k in kinds]), counts)]

    found = map_texts(docs.select(column(doc).alias("doc_id"), column(text).alias("text")), "text",
                      [T.StructField("pieces", T.ArrayType(T.StructType(kinds)))], run)
    return (found.select("doc_id", F.posexplode("pieces").alias("piece", "of"))
            .select("doc_id", "piece", "of.*"))


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while an open sequence has exactly s tokens free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open sequence that still takes it."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        if left := space - length:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
         sequences_per_task: int = SEQUENCES_PER_TASK) -> DataFrame:
    """Give every piece (doc_id, piece, length and any other columns) a sequence_id and an offset.

    The pieces are checkpointed first: their total length sets the number of tasks, and a lost
    executor then costs a packing task, not the tokenization.
    """
    ensure_checkpoint_dir(parts.sparkSession)
    parts = parts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    total = parts.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + total // (capacity * sequences_per_task)
    dealt = (parts.repartition(tasks, F.xxhash64("_row"))
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "_row").drop("_row"))
    schema = T.StructType([*dealt.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], names=schema.names)

    return dealt.mapInArrow(run, schema)


def pack_documents(docs: DataFrame) -> DataFrame:
    """The token ids of every piece of every document, and where in which sequence they lie."""
    return pack(pieces(docs, tokenizer_file("word_bpe_49k.json"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "input_ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the documents table, with checksums in place of the ids."""
    return pack(pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False))
