"""Toxicity scores from a learned lexicon, misspellings included, read in context.

The lexicon holds words and stems that mark toxic documents among the labelled ones. It is a
trie, and intersecting it with a Levenshtein automaton gives one automaton that accepts a term
with up to one error, if the term is long enough to bear it. Digits and signs within a word may
stand for letters: those that look alike, or a single one for any letter. Each hit is scored by the words
around it: other hits and direct address speak for abuse, quotation marks and words of reporting
for quotation. A logistic regression turns the sums of a text into a score from 0 to 1.

Null and empty texts have no hits and get the score of such texts. Without toxic and clean labels
to learn from, every score is 0. Null labels are ignored. Rows are independent: repeated rows and
extra columns pass through, and an empty table gives an empty table.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, drawn, map_texts, table
from rivulet.llm.language import fold
from rivulet.session import ensure_checkpoint_dir

WORDS = re.compile(r"[^\W\d_]+")
# Letters that digits and signs look like; a star stands for any letter.
LOOKS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "€": "e", "!": "il", "|": "il", "+": "t"}
# Words with digits or signs inside, or a look-alike in front.
SPELLED = re.compile(r"(?<![^\W_])(?:[0-9@$€!|+][^\W\d_]+|[^\W\d_]+[0-9@$€!|+*#%&_]+[^\W\d_]+)"
                     r"(?:[0-9@$€!|+*#%&_]+[^\W\d_]+)*")
# Quotations: from a mark that doesn't follow a letter or digit to the next one in the same line.
QUOTATIONS = re.compile("(?<!\\w)[\"“„«»][^\"“”„«»\\n]{1,300}[\"“”«»]")

# Words of direct address and of reporting, in English, German, French and Spanish.
ADDRESS = {"you", "your", "du", "dich", "dein", "ihr", "tu", "toi", "ton", "vous", "tú", "ti", "usted"}
REPORTING = {"said", "called", "wrote", "word", "quote", "sagte", "nannte", "schrieb", "wort",
             "dit", "appelé", "écrit", "mot", "dijo", "llamó", "escribió", "palabra"}
CONTEXT_WORDS = 10

# The lexicon and the regression are fitted on about this many documents of each label at most.
DOCUMENTS_PER_LABEL = 10_000
# A term occurs in this share of toxic documents, and so many times more often than in clean ones.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_RATIO = 0.005, 3, 20
STEM_LETTERS, STEM_WORDS = (4, 5, 6, 7), 3
# Terms of this many letters are also found with one letter wrong, missing or added.
LETTERS_FOR_ERROR = 6

FEATURES = 5
TOXIC_SCORE = 0.7


class Lexicon:
    """A trie of terms, intersected with a Levenshtein automaton step by step as words are read.

    A term ending in ``*`` is a stem and accepts any ending. States are sets of (trie node, errors
    so far); each is built when a word first reaches it, and characters that no term has share one
    transition, so the automaton stays as small as the lexicon makes it.
    """

    def __init__(self, terms: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[tuple[bool, int] | None] = [None]  # whether a stem, and errors that it bears
        self.bears = [0]
        for term in terms:
            letters = term.rstrip("*")
            errors, node = int(len(letters) >= LETTERS_FOR_ERROR), 0
            for letter in letters:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                    self.bears.append(0)
                node = self.next[node][letter]
                self.bears[node] = max(self.bears[node], errors)
            self.bears[0] = max(self.bears[0], errors)
            self.ends[node] = (term != letters or bool(self.ends[node] and self.ends[node][0]), errors)
        self.letters = {c for n in self.next for c in n}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []  # errors of the best term that ends here, or -1
        self.state(frozenset())
        self.first = self.state(self.closed({(0, 0)}))

    def closed(self, items: set) -> frozenset:
        """Add what missing letters lead to, and turn finished stems into a lasting hit."""
        todo = list(items)
        while todo:
            node, errors = todo.pop()
            if node < 0:
                continue
            end = self.ends[node]
            new = {(-1, errors)} if end and end[0] and errors <= end[1] else set()
            new |= {(n, errors + 1) for n in self.next[node].values() if errors < self.bears[n]}
            todo += new - items
            items |= new
        return frozenset(items)

    def state(self, items: frozenset) -> int:
        if items not in self.states:
            self.states[items] = len(self.sets)
            self.sets.append(items)
            self.moves.append({})
            self.accepts.append(min((e for n, e in items if n < 0 or self.ends[n] and e <= self.ends[n][1]), default=-1))
        return self.states[items]

    def step(self, state: int, letter: str) -> int:
        items = set()
        for node, errors in self.sets[state]:
            if node < 0:
                items.add((node, errors))
                continue
            if errors < self.bears[node]:
                items.add((node, errors + 1))
            for c, n in self.next[node].items():
                if c == letter or letter == "*" or c in LOOKS.get(letter, ""):
                    items.add((n, errors))
                elif errors < self.bears[n]:
                    items.add((n, errors + 1))
        return self.state(self.closed(items))

    def errors(self, word: str) -> int:
        """Errors in the word as the closest term, or -1 if it is none."""
        state = self.first
        for letter in word:
            letter = letter if letter in self.letters or letter in LOOKS or letter == "*" else ""
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self.step(state, letter)
            state = moves[letter]
            if not state:
                return -1
        return self.accepts[state]

    def spelled(self, word: str) -> bool:
        """Whether a word is a term once its digits and signs are read as letters."""
        signs = [i for i, c in enumerate(word) if not c.isalpha()]
        if 2 * len(signs) > len(word):
            return False
        if len(signs) == 1 and signs[0]:
            word = word[:signs[0]] + "*" + word[signs[0] + 1:]
        return self.errors(word) >= 0


def features(text: str, lexicon: Lexicon, known: dict[str, int]) -> list[float]:
    """Exact hits, misspelled hits, abusive context, quoted share and density, for one text."""
    lower = text.lower()
    words = WORDS.findall(lower)
    for word in set(words).difference(known):
        known[word] = lexicon.errors(word)
    hits = [i for i, w in enumerate(words) if known[w] >= 0]
    spelled = [m.start() for m in SPELLED.finditer(lower)
               if all(known[w] < 0 for w in WORDS.findall(m[0])) and lexicon.spelled(m[0])]
    if spelled:  # each counts at the first of its parts
        hits = sorted([*hits, *np.searchsorted([m.start() for m in WORDS.finditer(lower)], spelled).tolist()])
    if not hits:
        return [0.0] * FEATURES
    starts = [m.start() for m in WORDS.finditer(text)]
    marks = [edge for m in QUOTATIONS.finditer(text) for edge in m.span()]
    places, quoted, abuse = np.array(hits), 0, 0.0
    inside = np.searchsorted(marks, [starts[min(i, len(starts) - 1)] for i in hits]) % 2
    near = np.searchsorted(places, places + CONTEXT_WORDS, "right") - np.searchsorted(places, places - CONTEXT_WORDS) - 1
    for i, marked, others in zip(hits, inside, near):
        around = words[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS + 1]
        if marked or not REPORTING.isdisjoint(around):
            quoted += 1
        else:
            abuse += 1 + int(others > 0) + (not ADDRESS.isdisjoint(around))
    exact = sum(known[words[i]] == 0 for i in hits)
    return [float(np.log1p(exact)), float(np.log1p(len(hits) - exact)), float(np.log1p(abuse)),
            quoted / len(hits), float(np.log1p(100 * len(hits) / len(words)))]


def with_features(docs: DataFrame, terms: list[str], text: str) -> DataFrame:
    """Add the features of every whole text."""
    def run(texts: list[str]) -> list[pa.Array]:
        lexicon, known = Lexicon(terms), {}
        return [pa.array([features(t, lexicon, known) for t in texts], pa.list_(pa.float64()))]

    return map_texts(docs, text, [T.StructField("_features", T.ArrayType(T.DoubleType()))], run)


def choose_terms(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words and stems that mark toxic documents, from word counts over the sample."""
    words = (sample.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    stems = (words.select(F.explode(F.array(*(F.when(F.length("term") > n, F.substring("term", 1, n))
                                              for n in STEM_LETTERS))).alias("stem"), "bad", "good")
             .where("stem IS NOT NULL").groupBy("stem")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count_if(F.col("bad") > 0).alias("words"))
             .where(F.col("words") >= STEM_WORDS).select(F.concat("stem", F.lit("*")).alias("term"), "bad", "good"))
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)
    marked = [r["term"] for r in words.union(stems).where(
        (F.col("bad") >= least) & (F.col("bad") / toxic >= LEAST_RATIO * (F.col("good") + 0.5) / clean)).collect()]
    kept: list[str] = []
    found = {t[:-1] for t in marked if t.endswith("*")}
    for term in sorted(marked, key=lambda t: (len(t.rstrip("*")), t)):
        letters = term.rstrip("*")
        if not any(letters[:n] in found for n in STEM_LETTERS if n < len(letters)):
            kept.append(term)
    return kept


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty,
                                            x.T @ (p - y) + penalty @ weights)
    return weights


def score(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text", label: str = "toxic",
          documents_per_label: int = DOCUMENTS_PER_LABEL, out: str = "score") -> DataFrame:
    """Add a score to every document, learned from those that ``labels`` names.

    The sample is drawn from the labels, by a hash of the id. It is small enough to be sent to
    every task, so texts are not shuffled to find theirs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.select(column(doc).alias("doc_id"), column(label).cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # A share above 1 takes every row.
    share = lambda toxic: F.lit(documents_per_label / sizes.get(toxic, 1) if sizes.get(toxic, 1) > documents_per_label else 2.0)
    chosen = labels.where(drawn(F.col("doc_id"), F.when(F.col("toxic") == 1, share(1)).otherwise(share(0))))
    sample = (docs.select(column(doc).alias("doc_id"), column(text).alias("text")).where("text IS NOT NULL")
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).checkpoint())
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.withColumn(out, F.lit(0.0))
    terms = choose_terms(sample, sizes[1], sizes[0])
    known = with_features(sample.select("toxic", "text"), terms, "text").select("toxic", F.col("_features").alias("features")).collect()
    weights = fit(np.array([r["features"] for r in known]), np.array([r["toxic"] for r in known]))
    found = with_features(docs, terms, text)
    total = sum((F.col("_features")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return found.withColumn(out, 1 / (1 + F.exp(-total))).drop("_features")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; one fold in three is held out from learning."""
    return toxicity_of(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def toxicity_of(docs: DataFrame, labels: DataFrame, out: str = "score") -> DataFrame:
    """Add ``held_out`` and the score; labels of held-out documents are not learned from."""
    held_out = fold("doc_id", 3) == 1
    return score(docs, labels.where(~held_out), out=out).withColumn("held_out", held_out)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents whose score is below ``TOXIC_SCORE``."""
    scored = score(docs, labels.where(fold("doc_id", 3) != 1), out="_score")
    return scored.where(F.col("_score") < TOXIC_SCORE).select(docs.columns)
