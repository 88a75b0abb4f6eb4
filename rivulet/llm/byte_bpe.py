"""Byte-level BPE: texts to token ids with a local rank file, and ids back to bytes.

The tiktoken library encodes each match of ``SPLIT_PATTERN`` on its own. Long texts are first
cut where a match always ends, so that the library never works on more than a part of them.

Null and empty texts have no tokens. Strings that look like special tokens are ordinary text.
Rows are independent: repeated rows and extra columns pass through, and an empty table gives
an empty table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, lists, map_texts, read_bytes, table, tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of up to this many characters go to the library whole.
PART_CHARS = 50_000

# What \s means in the split pattern, and runs of it that its backtracking can't take.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")
# A match that holds a visible character never goes on into white space.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding that a rank file's content describes, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text where matches of the split pattern end; True marks a part that is one match."""
    start = 0
    for run in [*LONG_SPACE.finditer(text), None]:
        stop = run.start() if run else len(text)
        while stop - start > size and (cut := SAFE_CUT.search(text, start + size, stop)):
            yield text[start:cut.start()], False
            start = cut.start()
        if start < stop:
            yield text[start:stop], False
        if run:
            # Before a visible character, the run's last space belongs to what follows.
            start = run.end() - (run.end() < len(text))
            yield text[run.start():start], True


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of one text."""
    if len(text) <= PART_CHARS and not LONG_SPACE.search(text):
        return encoding(ranks).encode_to_numpy(text, disallowed_special=())
    whole = encoding(ranks, r"(?s).+")
    return np.concatenate([(whole if one else encoding(ranks)).encode_to_numpy(part, disallowed_special=())
                           for part, one in safe_parts(text)])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "input_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def run(texts: list[str]) -> list[pa.Array]:
        found = [encode_text(t, ranks.value) for t in texts]
        return [lists(pa.array(np.concatenate(found).astype(np.int32)), [len(x) for x in found])]

    return map_texts(docs, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], run)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "input_ids", out: str = "decoded") -> DataFrame:
    """Add the raw bytes that the token ids stand for; null ids give no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    kept = [c for c in tokens.columns if c.lower() != out.lower()]
    source = tokens.select(*(column(c) for c in kept), column(ids).alias("_ids_to_decode"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_bytes = encoding(ranks.value).decode_bytes
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = pa.array([decode_bytes(x.values.tolist() if x.is_valid else [])
                                 for x in part.column(len(kept))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=schema.names)

    return source.mapInArrow(run, schema)


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(tokens, ranks).select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("input_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
