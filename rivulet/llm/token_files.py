"""Token ids of a corpus in binary files, packed into 64-bit words (Simple-8b).

Every task tokenizes one range of documents and writes its ids to one file. A word's top four bits
select how many ids of how many bits its other 60 hold: 60 ids of one bit up to one id of 60.
Larger ids stand in a list beside the words, and an escape word holds the place of one in it. Ids are coded in blocks
of a fixed number, and the files keep where every block starts, so any stretch of ids is read and
decoded with a few array operations.

A file holds, all little-endian: eight bytes ``TOKENIDS``; the words; where the words of each block
end (64-bit); the escaped ids (64-bit); an Arrow stream with ``doc_id`` and ``n_tokens`` of its
documents; and five 64-bit numbers: the words, blocks, escapes, stream bytes and ids of the file.
The table ``files`` beside them lists the files in order. Files of tasks that failed are not in it.

Documents stand in ascending order of doc_id, null first, and equal ids as the table has them. Null
and empty texts have only the end id. Special tokens' strings in a text are ordinary text. An empty
table gives no files, and reading them no rows. Other columns are left out.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.byte_bpe import SPACE
from rivulet.llm.common import column, lists, read_bytes, slices, table, tokenizer_file
from rivulet.llm.packing import MEMORY_BYTES, SIGNS, byte_letters
from rivulet.session import scratch_path

# Ids in a word by selector. Selector 0 is the escape; 60 bits are shared out among the others.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
BLOCK_IDS = 8192
# Ids that a task decodes at once, or one document.
READ_IDS = 1 << 20

MAGIC = b"TOKENIDS"
FIELD = np.uint64((1 << 60) - 1)

# White space and the word after it; no token of a byte-level vocabulary spans two of these.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# White space with several spaces in it, where a text can't be split at every space.
SPACES = re.compile(f" [{SPACE}]* ")


def pack_block(ids: np.ndarray, escaped: list[int]) -> np.ndarray:
    """Code up to ``BLOCK_IDS`` ids, each word taking as many as fit; large ones join ``escaped``."""
    # The densest selector that each id allows, then the least dense of every stretch of 1, 2, 3, ... ids.
    allowed = np.ones(len(ids), np.uint8)
    for bits in BITS[1:]:
        allowed += ids >> np.uint64(bits) != 0
    selectors, before = np.zeros(len(ids), np.uint8), 1
    for s in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[s])
        if len(ids) < count:
            break
        allowed = np.maximum(allowed[:len(ids) + 1 - count], allowed[count - before:])
        if not (fits := allowed <= s).any():
            break
        np.copyto(selectors[:len(fits)], np.uint8(s), where=fits)
        before = count
    starts, at, steps = [], 0, COUNTS[selectors].tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    selectors = selectors[first].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        rows = np.flatnonzero(selectors == s)
        if s == 0:
            words[rows] = np.arange(len(escaped), len(escaped) + len(rows), dtype=np.uint64)
            escaped += ids[first[rows]].tolist()
            continue
        for i in range(COUNTS[s]):
            words[rows] |= ids[first[rows] + i] << np.uint64(i * BITS[s])
    return words


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of any number of whole words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selectors):
        rows = np.flatnonzero(selectors == s)
        fields, first = words[rows] & FIELD, ends[rows] - COUNTS[s]
        if s == 0:
            ids[first] = escaped[fields.astype(np.int64)]
            continue
        for i in range(COUNTS[s]):
            ids[first + i] = (fields >> np.uint64(i * BITS[s])) & np.uint64((1 << int(BITS[s])) - 1)
    return ids


class TokenWriter:
    """Writes one file, block by block."""

    def __init__(self, out: pa.NativeFile) -> None:
        self.out = out
        self.rest = np.zeros(0, np.uint64)
        self.escaped: list[int] = []
        self.ends: list[int] = []
        self.ids = self.words = 0
        self.documents: list[pa.RecordBatch] = []
        out.write(MAGIC)

    def add(self, doc_ids: pa.Array, counts: list[int], ids: np.ndarray) -> None:
        """Append documents, given the number of ids of each and all their ids in a row."""
        self.documents.append(pa.record_batch([doc_ids, pa.array(counts, pa.int64())], ["doc_id", "n_tokens"]))
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids.astype(np.uint64)])
        whole = len(ids) - len(ids) % BLOCK_IDS
        self._code(ids[:whole])
        self.rest = ids[whole:]

    def _code(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK_IDS):
            words = pack_block(ids[start:start + BLOCK_IDS], self.escaped)
            self.words += len(words)
            self.ends.append(self.words)
            self.out.write(words.astype("<u8").tobytes())

    def close(self) -> None:
        self._code(self.rest)
        documents = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        documents = documents.getvalue()
        self.out.write(np.array(self.ends + self.escaped, "<u8").tobytes())
        self.out.write(documents)
        self.out.write(np.array([self.words, len(self.ends), len(self.escaped), documents.size, self.ids],
                                "<u8").tobytes())
        self.out.close()


class TokenReader:
    """Reads the documents of one file, or any stretch of its ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        file.seek(file.size() - 40)
        words, blocks, escapes, size, self.ids = np.frombuffer(file.read(40), "<u8").tolist()
        file.seek(len(MAGIC) + 8 * words)
        self.ends = np.frombuffer(file.read(8 * blocks), "<u8").astype(np.int64)
        self.escaped = np.frombuffer(file.read(8 * escapes), "<u8")
        self.documents = pa.ipc.open_stream(file.read(size)).read_all()

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, from the blocks that hold them."""
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        begin = int(self.ends[first - 1]) if first else 0
        self.file.seek(len(MAGIC) + 8 * begin)
        words = np.frombuffer(self.file.read(8 * (int(self.ends[last]) - begin)), "<u8")
        return unpack(words, self.escaped)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all machines reach, and the path there."""
    return fs.FileSystem.from_uri("/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder)


class Signs(dict):
    """Ids of the signs that words end in; only short ones are remembered, of which there are few."""

    def __init__(self, plain: Callable[[str], bytes]) -> None:
        self.plain = plain

    def __missing__(self, signs: str) -> bytes:
        ids = self.plain(signs)
        if len(signs) < 4:
            self[signs] = ids
        return ids


class WordIds(dict):
    """Ids of words after a space, as little-endian 32-bit bytes, remembered across batches.

    For byte-level tokenizers that keep case and white space. Letters and signs never share a token,
    so words of letters go straight to the merges, which takes half the time.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.letters = byte_letters()
        self.space = self.letters[32]
        self.signs = Signs(self.plain)
        self.held = 0

    def plain(self, text: str) -> bytes:
        """The ids of any text by the library alone."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters_only(self, word: str, space: str = "") -> bytes:
        """The ids of letters, with the sign for a space before them if there is one."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.merges.tokenize(space + word)]).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """The ids of a word and the white space before it, if any."""
        if chunk[0] == " ":
            return self[chunk[1:]]
        line = chunk[0] == "\n"  # a token of its own, other than a space
        word = chunk[line:].rstrip(SIGNS)
        if not word.isalpha():
            return self.plain(chunk)
        return (self.signs["\n"] if line else b"") + self.letters_only(word) + self.signs[chunk[line + len(word):]]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(SIGNS)
        if letters.isalpha():
            ids = self.letters_only(word, self.space) if letters == word else self[letters] + self.signs[word[len(letters):]]
        elif "\n" in letters and not CHUNK.match(word)[0][0].isspace():
            first, *others = CHUNK.findall(word)
            ids = self[first] + b"".join(map(self.chunk, others))
        else:
            ids = self.plain(" " + word)
        if self.held < MEMORY_BYTES:  # by then the frequent words are known
            self[word] = ids
            self.held += 200 + len(word) + len(ids)
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a text."""
        if SPACES.search(text):
            return b"".join(map(self.chunk, CHUNK.findall(text)))
        first, *words = text.split(" ")
        return b"".join([*map(self.chunk, CHUNK.findall(first)), *map(self.__getitem__, words)])


@lru_cache(maxsize=2)
def kept_word_ids(definition: bytes) -> WordIds:
    """One memory of words per Python worker and tokenizer."""
    return WordIds(definition)


def word_ids(definition: bytes) -> WordIds:
    """The worker's memory for a new task, emptied if it is full of another task's words."""
    found = kept_word_ids(definition)
    if found.held >= MEMORY_BYTES:
        found.clear()
        found.signs.clear()
        found.held = 0
    return found


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                 doc: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write the ids, each text's followed by ``end_id``.

    ``folder`` must be new and on storage that all machines share.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    files, path = storage(folder)
    files.create_dir(path)
    # The row's place in the table keeps repeated ids in order and lets them spread over tasks.
    ordered = (docs.select(column(doc).alias("doc_id"), F.coalesce(column(text), F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        encode = word_ids(definition.value).of
        for batch in batches:
            for part in slices(batch, 1):
                if writer is None:
                    # A name of its own for every attempt: only those of finished tasks are listed.
                    name = f"{uuid.uuid4().hex}.ids"
                    files, path = storage(folder)
                    writer = TokenWriter(files.open_output_stream(f"{path}/{name}"))
                found = [encode(t) + end for t in part.column(1).to_pylist()]
                writer.add(part.column(0), [len(f) // 4 for f in found], np.frombuffer(b"".join(found), "<u4"))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"place": TaskContext.get().partitionId(), "name": name,
                                               "n_tokens": writer.ids}])

    ordered.mapInArrow(run, "place long, name string, n_tokens long").write.parquet(f"{folder.rstrip('/')}/files")


def read_tokens(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, input_ids`` of every document; ``start`` counts the ids before it.

    With ``checksums``, ``ids_crc32`` takes the place of the ids: the checksum of them all as
    little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    written = spark.read.parquet(f"{folder.rstrip('/')}/files")
    # One row a file, dealt in turn so that every task reads one.
    listed = written.select("name", F.coalesce(before, F.lit(0)).alias("start")).repartition(max(1, written.count()))
    last = "ids_crc32 long" if checksums else "input_ids array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = storage(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{path}/{row['name']}") as file:
                    yield from documents(TokenReader(file), row["start"])

    def documents(reader: TokenReader, first: int) -> Iterator[pa.RecordBatch]:
        counts = reader.documents.column("n_tokens").to_numpy()
        ends = np.cumsum(counts)
        at = 0
        while at < len(ends):
            begin = int(ends[at] - counts[at])
            stop = max(at + 1, int(np.searchsorted(ends, begin + READ_IDS, side="right")))
            ids = reader.stretch(begin, int(ends[stop - 1]))
            if checksums:
                data, cuts = memoryview(ids.astype("<u4").tobytes()), (4 * (ends[at:stop] - begin)).tolist()
                made = pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *cuts], cuts)], pa.int64())
            else:
                made = lists(pa.array(ids.view(np.int64)), counts[at:stop])
            yield pa.RecordBatch.from_arrays(
                [reader.documents.column("doc_id").slice(at, stop - at).combine_chunks(),
                 pa.array(first + ends[at:stop] - counts[at:stop]), pa.array(counts[at:stop]), made],
                names=["doc_id", "start", "n_tokens", last.split()[0]])
            at = stop

    return listed.mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of the documents table to files, and read back where each document's lie."""
    written = scratch_path(spark, "token-ids")
    write_tokens(table(spark, folder, "documents"), written, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, written, checksums=True)
