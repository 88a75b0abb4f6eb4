"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Fixed rules reject very short and very repetitive texts. Further rules reject texts whose rate
of symbols, repeated lines, repeated words or shouted words exceeds a cutoff. The cutoffs are
chosen on labelled documents, one per rule and length band: from the loosest on, a cutoff is
accepted while an exact binomial test shows that it rejects at most ``risk`` of the good ones.
A rule stops at its first failed test, so its cutoffs need no correction among themselves; the
tests of different rules and bands share ``error`` (Bonferroni), and the rules share ``risk``.
A band with too few good labels gets no cutoff and keeps its documents.

Null texts are empty and fail the fixed rules. A document labelled more than once counts once,
as good if any of its labels says so; null labels are ignored. Repeated documents stay repeated,
an empty table gives no rows, and without labels only the fixed rules apply.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import column, map_texts, table
from rivulet.session import ensure_checkpoint_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")

# Rate that each rule looks at: a count per count.
RULES = {"symbols": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", "n_lines"),
         "repeats": ("n_repeat_words", "n_words"), "shouting": ("n_shouted", "n_words")}

# Cutoffs from the loosest to the strictest: 1 down to about 0.01.
CUTOFFS = tuple(0.9 ** k for k in range(44))
# Length bands begin at so many words; repeats and symbols vary with length.
BANDS = (0, 100, 1000)

RISK = 0.02
ERROR = 0.05


def measure(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = WORDS.findall(text)
    seen = Counter(line for line in text.split("\n") if WORDS.search(line))
    repeated = 0
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) < len(windows):
        often, until = Counter(windows), 0
        for i, w in enumerate(windows):
            if often[w] > 1:
                repeated += i + WINDOW - max(i, until)
                until = i + WINDOW
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), seen.total() - len(seen), repeated,
            seen.total(), sum(map(str.isupper, words)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every whole text."""
    def run(texts: list[str]) -> list[pa.Array]:
        found = [measure(t) for t in texts]
        return [pa.array([x[i] for x in found], pa.int64()) for i in range(len(COUNTS))]

    return map_texts(docs, text, [T.StructField(c, T.LongType()) for c in COUNTS], run)


def at_most(rejected: int, good: int, risk: float) -> float:
    """Chance of so few rejections among ``good`` documents if the true rate were ``risk``."""
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(risk) + (good - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def band() -> Column:
    """Index of the length band."""
    return sum((F.col("n_words") >= n).cast("int") for n in BANDS[1:])


def rate(rule: str) -> Column:
    """The rate a rule looks at; 0 for empty texts."""
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def base_failed() -> Column:
    """The fixed rules."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, doc: str = "doc_id", good: str = "quality",
                   risk: float = RISK, error: float = ERROR) -> dict[tuple[int, str], float]:
    """The strictest safe cutoff per band and rule, from counts over all labelled documents."""
    labelled = labels.groupBy(column(doc).alias(doc)).agg(F.max(column(good)).alias("_good")).where("_good = 1")
    # Rejections by cutoff k are the documents whose rate lies above it: sums over a small histogram.
    above = {r: sum((rate(r) > c).cast("int") for c in CUTOFFS) for r in RULES}
    counts = (measured.where(~base_failed()).join(labelled, doc)
              .select(band().alias("band"), F.explode(F.array(*(
                  F.struct(F.lit(r).alias("rule"), above[r].alias("above")) for r in RULES))).alias("x"))
              .groupBy("band", "x.rule", "x.above").count().collect())
    chosen = {}
    for b in range(len(BANDS)):
        for r in RULES:
            found = {x["above"]: x["count"] for x in counts if x["band"] == b and x["rule"] == r}
            total = sum(found.values())
            for k, cutoff in enumerate(CUTOFFS):
                # The rate exceeds cutoff k when it exceeds at least len(CUTOFFS) - k of them.
                rejected = sum(n for a, n in found.items() if a >= len(CUTOFFS) - k)
                if at_most(rejected, total, risk / len(RULES)) > error / (len(BANDS) * len(RULES)):
                    break
                chosen[b, r] = cutoff
    return chosen


def judge(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text", good: str = "quality",
          risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``, the verdict of all rules."""
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measures(docs.select(column(doc).alias(doc), column(text).alias("text")), "text").drop("text").checkpoint()
    fails = base_failed()
    for (b, rule), cutoff in choose_cutoffs(measured, labels, doc, good, risk, error).items():
        fails = fails | ((band() == b) & (rate(rule) > cutoff))
    return measured.select("*", base_failed().alias("base_failed"), (~fails).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document of the documents table."""
    return judge(table(spark, folder, "documents"), table(spark, folder, "labels")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept")
