"""Each stage of the corpus pipeline, on made-up documents."""

from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm.common import tokenizer_file


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [clean, clean + " more", 'plain text with password = "abcdefghijklmnop" inside', "", None]
    docs = spark.createDataFrame([(10 ** 9 + i, t, None, None, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = {r["doc_id"] - 10 ** 9: r["text"] for r in docs.collect()}
    assert left == {0: clean, 2: "plain text with [SECRET]\" inside", 3: "", 4: None}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(packed) == 4
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in packed:
        assert row["input_ids"] == [*tokenizer.encode(left[row["doc_id"] - 10 ** 9] or "", add_special_tokens=False).ids, 0]
