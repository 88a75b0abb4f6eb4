"""Language identification by unigrams over word pieces, summed over every segmentation.

The vocabulary is that of a public tokenizer and never changes. For each language, the model
holds a probability for each piece. A word's probability is the sum over all ways to cut it into
pieces, computed by a forward pass; a text's is the product over its words. Words are runs of
letters in lower case; those of more than 48 letters are scored in parts.

Texts that are null or have no letter get the language ``und`` and score 0, and so does every
text when there is nothing to learn from. Null languages are not learned. Ties go to the first
language in alphabetical order. Rows are independent: repeated rows and extra columns pass
through, and an empty table gives an empty table.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, drawn, map_texts, read_bytes, table, tokenizer_file

WORDS = re.compile(r"[^\W\d_]{1,48}")
START = "▁"  # begins a word in the vocabulary

# The model is fitted on about this many documents of each language at most.
DOCUMENTS_PER_LANGUAGE = 3000
SMOOTHING = 0.1
# Words whose probabilities a Python worker remembers.
REMEMBERED_WORDS = 400_000

def letter_runs(text: str) -> list[str]:
    """The words of a text: runs of letters, in lower case."""
    text = text.lower()
    words = WORDS.findall(text)
    if all(map(str.isalpha, words)):
        return words
    # The pattern takes number signs such as ½ for letters.
    return WORDS.findall("".join(c if c.isalpha() else " " for c in text))


_BASE = np.uint64(0x9E3779B97F4A7C15)


def hashes(codes: np.ndarray, length: int, before: np.ndarray | None) -> np.ndarray:
    """Hash of the ``length`` characters from each position, from that of one character fewer."""
    last = codes[length - 1:].astype(np.uint64) + np.uint64(1)
    return last if before is None else before[:len(last)] * _BASE + last


class Model:
    """Piece probabilities of each language, and the words that were scored so far."""

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray]) -> None:
        """``counts``: for each piece, how often each language has it."""
        self.languages = languages
        self.longest = max(map(len, counts))
        ids = {}
        for piece in counts:
            code = None
            letters = np.array([ord(c) for c in piece], np.uint32)
            for k in range(1, len(piece) + 1):
                code = hashes(letters, k, code)
            ids[int(code[0])] = piece
        self.keys = np.array(sorted(ids), np.uint64)
        table = np.array([counts[ids[int(k)]] for k in self.keys]) + SMOOTHING
        # The last row is for what no piece covers: single characters only.
        self.probability = np.vstack([table / table.sum(0), np.full(len(languages), 1e-7)])
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all segmentations."""
        words = [START + w for w in words]
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
        lengths = lengths[order]
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        piece, code = [], None
        for k in range(1, self.longest + 1):
            code = hashes(codes, k, code)
            at = np.minimum(np.searchsorted(self.keys, code), len(self.keys) - 1)
            piece.append(np.where(self.keys[at] == code, at, -1 if k == 1 else -2))
        total = np.zeros((lengths[0] + 1, len(words), len(self.languages)))
        total[0] = 1
        for end in range(1, lengths[0] + 1):
            active = int(np.searchsorted(-lengths, -end, side="right"))
            for k in range(1, min(end, self.longest) + 1):
                found = piece[k - 1][starts[:active] + end - k]
                known = np.flatnonzero(found > -2)
                total[end, known] += total[end - k, known] * self.probability[found[known]]
        made = np.empty((len(words), len(self.languages)))
        made[order] = np.log(np.maximum(total[lengths, np.arange(len(words))], 1e-300))
        return made

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability."""
        words = [letter_runs(t) for t in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        new = sorted(distinct.difference(self.rows), key=len)
        made = [self.scores]
        for first in range(0, len(new), 20_000):
            part = new[first:first + 20_000]
            self.rows.update(zip(part, range(len(self.rows), len(self.rows) + len(part))))
            made.append(self.forward(part))
        self.scores = np.concatenate(made)
        languages, shares = [], []
        for row in words:
            if not row:
                languages.append("und")
                shares.append(0.0)
                continue
            sums = self.scores[np.fromiter(map(self.rows.__getitem__, row), np.int64, len(row))].sum(0)
            best = int(sums.argmax())
            languages.append(self.languages[best])
            shares.append(float(1 / np.exp(sums - sums[best]).sum()))
        return languages, shares


def vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer whose pieces the model counts."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def learn(docs: DataFrame, vocabulary_path: str, language: str = "lang", text: str = "text", doc: str = "doc_id",
          documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Fit piece probabilities on a bounded, hash-chosen sample of each language's documents."""
    docs = docs.select(column(language).alias("lang"), column(text).alias("text"),
                       column(doc).alias("doc")).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {START: np.zeros(0)})
    shares = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(documents_per_language / n if n > documents_per_language else 2.0)) for k, n in sizes.items()))
    proto = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary_path))
    kind = T.StructType([T.StructField("piece", T.StringType()), T.StructField("n", T.LongType())])

    def count(texts: list[str]) -> list[pa.Array]:
        processor = vocabulary(proto.value)
        rows = []
        for value in texts:
            ids = processor.encode(" ".join(letter_runs(value)))
            found, often = np.unique(np.array(ids, np.int64), return_counts=True)
            rows.append([{"piece": processor.id_to_piece(int(i)), "n": int(n)} for i, n in zip(found, often)])
        return [pa.array(rows, pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())])))]

    sample = docs.where(drawn(F.col("doc"), shares[F.col("lang")])).drop("doc")
    counted = (map_texts(sample, "text", [T.StructField("pieces", T.ArrayType(kind))], count)
               .select("lang", F.inline("pieces")).groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted(sizes)
    counts: dict[str, np.ndarray] = {}
    for r in counted:
        counts.setdefault(r["piece"], np.zeros(len(languages)))[languages.index(r["lang"])] = r["n"]
    return Model(languages, counts or {START: np.zeros(len(languages))})


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for every whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list[pa.Array]:
        if sent.value.languages:
            languages, shares = sent.value.predict(texts)
        else:
            languages, shares = ["und"] * len(texts), [0.0] * len(texts)
        return [pa.array(languages, pa.string()), pa.array(shares, pa.float64())]

    return map_texts(docs, text, [T.StructField("lang_pred", T.StringType()),
                                  T.StructField("score", T.DoubleType())], run)


def fold(doc: str, folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(column(doc).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in five is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang",
                                                    (fold("doc_id", 5) == 0).alias("held_out"))
    model = learn(docs.where("NOT held_out"), tokenizer_file("piece_bpe_32k.model"))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
