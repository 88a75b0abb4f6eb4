"""Byte-level BPE and packing, against the tokenizer libraries themselves."""

import base64
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rivulet.llm import byte_bpe, packing
from rivulet.llm.common import read_bytes, tokenizer_file

TEXTS = ["", None, "plain words, twice. plain words, twice.", "It's  <|endoftext|> 12345\n\n\tx ", "Ünï ΣΑΣ İstanbul é 漢字",
         "a" * 120_000, "one two  three\n" * 9000, " " * 30_000 + "end", "x" + "\n" * 30_000, "same", "same"]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, input_ids string")


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, read_bytes(path).splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs(spark), path), path).orderBy("doc_id").collect()
    for row, text in zip(found, TEXTS, strict=True):
        assert row["input_ids"] == plain.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_runs_of_spaces_that_the_library_cannot_take(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    text = "a" + " " * 1_000_000 + "b"
    row = byte_bpe.decode(byte_bpe.encode(docs(spark, [text]), path), path).first()
    assert bytes(row["decoded"]).decode() == text


def test_packing_places_every_token_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(packing.pieces(docs(spark), path, capacity=64), capacity=64).collect()
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["input_ids"], "<u4").tobytes())
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *places], places)) and sum(places[-1]) <= 64
    for i, text in enumerate(TEXTS):
        pieces = sorted((r["piece"], r["start"], r["input_ids"]) for r in rows if r["doc_id"] == i)
        assert sum((p[2] for p in pieces), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p[1] for p in pieces] == [64 * k for k in range(len(pieces))]
    assert len(used) <= 1 + sum(r["length"] for r in rows) / 64 * 1.01


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (9, 4, 6, 7, 8)] == [(0, 0), (1, 0), (1, 4), (2, 0), (3, 0)]
    assert bins.place(1) == (3, 8)  # sequence 0 had less space left, and was closed


@pytest.mark.parametrize("texts", [[]])
def test_empty_tables(spark, texts):
    assert byte_bpe.encode(docs(spark, texts), tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack_documents(docs(spark, texts)).count() == 0
