"""Token files, against the tokenizer library and by exact round trips."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import token_files
from rivulet.llm.common import read_bytes, tokenizer_file
from rivulet.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"


@pytest.mark.parametrize("limit", [2, 300, 50_257, 2 ** 60, 2 ** 64 - 1])
@pytest.mark.parametrize("count", [1, 59, 60, 8192])
def test_ids_of_any_size_come_back(limit, count):
    ids = np.random.default_rng(count).integers(0, limit, count, dtype=np.uint64, endpoint=True)
    ids[count // 2] = 2 ** 64 - 1
    escaped = []
    words = token_files.pack_block(ids, escaped)
    assert token_files.unpack(words, np.array(escaped, np.uint64)).tolist() == ids.tolist()


def test_small_ids_share_words():
    assert len(token_files.pack_block(np.ones(600, np.uint64), [])) == 10
    assert len(token_files.pack_block(np.full(600, 4095, np.uint64), [])) == 120


def test_remembered_words_equal_the_library():
    definition = read_bytes(tokenizer_file(VOCABULARY))
    library = Tokenizer.from_str(definition.decode())
    library.encode_special_tokens = True
    words = token_files.WordIds(definition)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "a", "Word", "É", "漢字", "42", "½", "'s", "'", ",", "$$$",
             "<|endoftext|>", "é", "_", "🙂"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(words.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_files_keep_every_document_in_order(spark, monkeypatch):
    texts = {5: "five words, and   a\n\nline", 1: "", None: "no id", 3: None, 4: "long " * 30_000, 2: "same"}
    rows = [*((i, t, "x") for i, t in texts.items()), (2, "same", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    folder = scratch_path(spark, "token-test")
    token_files.write_tokens(docs, folder, tokenizer_file(VOCABULARY))
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    found = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, 1, 2, 2, 3, 4, 5]
    start = 0
    for r in found:
        assert r["input_ids"] == [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"]) == (start, len(r["input_ids"]))
        start += r["n_tokens"]
    sums = token_files.read_tokens(spark, folder, checksums=True).orderBy("start").collect()
    assert [r["ids_crc32"] for r in sums] == [zlib.crc32(np.array(r["input_ids"], "<u4").tobytes()) for r in found]


def test_an_empty_table_gives_no_files(spark):
    folder = scratch_path(spark, "token-test")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file(VOCABULARY))
    assert token_files.read_tokens(spark, folder).count() == 0
