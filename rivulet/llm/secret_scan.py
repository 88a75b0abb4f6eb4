"""Find credentials in texts: known shapes, and strings too random to be language.

Known shapes are assignments (``token = "..."``), access keys and hexadecimal runs. Any other
long run of encoded characters is put through a battery of tests. Their null hypothesis is
ordinary language, so a small p-value speaks for a random string:

* chi-squared: characters spread evenly over the alphabet of the encoding, not as in language;
* runs: digits, lower and upper case change more often than in words, names like ``getUserName`` and numbers;
* serial correlation: vowels and consonants don't alternate.

Fisher's method combines them. Paths, links, identifiers and UUIDs are words or numbers joined by
signs, so only strings with a long enough part between signs are tested, by that part. Within a text, a Benjamini-Hochberg procedure whose weights grow
with length bounds the share of false finds.

Null and empty texts have no spans. Rows are independent: repeated rows and extra columns pass
through, and an empty table gives an empty table. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.common import lists, map_texts, table

SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "random")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Parts of a string between signs, and capitals that begin a word.
PART = re.compile(r"[A-Za-z0-9+]+")
LEAST_PART = 16
CAPITAL = re.compile(r"[A-Z](?=[a-z]{2})|(?<=[a-z])[A-Z](?=[a-z])")

# Encodings from the narrowest alphabet to the widest, with the number of characters in each.
# Decimal numbers are no secrets, however random.
ENCODINGS = ((re.compile(r"[0-9_/+-]+"), 0), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
             (re.compile(r"[a-z]+|[A-Z]+"), 26), (re.compile(r"[A-Z2-7]+=*"), 32),
             (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 36), (re.compile(r"[0-9A-Za-z]+"), 62),
             (re.compile(r".+"), 64))

# Language: chance that two of its letters are equal, share of neighbours of different character
# classes, and correlation between neighbours being vowels.
LANGUAGE_MATCHES = 0.066
LANGUAGE_CHANGES = 0.1
LANGUAGE_CORRELATION = -0.35

FALSE_DISCOVERIES = 0.001

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def normal_tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def uniformity(token: str, alphabet: int) -> float:
    """Chance that language spreads over the alphabet as evenly as the token does."""
    n = len(token)
    chi = alphabet / n * sum(token.count(c) ** 2 for c in set(token)) - n
    away = n * max(0.5, alphabet * LANGUAGE_MATCHES - 1)  # how far language is from even
    return normal_tail((alphabet - 1 + away - chi) / math.sqrt(2 * (alphabet - 1) + 4 * away))


def class_changes(token: str) -> float:
    """Chance that language changes between digits and cases as often as the token does."""
    token = CAPITAL.sub(lambda m: m[0].lower(), token)
    classes = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in token]
    n, seen = len(token) - 1, sum(a != b for a, b in zip(classes, classes[1:]))
    return min(1.0, sum(math.comb(n, k) * LANGUAGE_CHANGES ** k * (1 - LANGUAGE_CHANGES) ** (n - k)
                        for k in range(seen, n + 1))) if n < 500 else normal_tail(
        (seen - n * LANGUAGE_CHANGES) / math.sqrt(n * LANGUAGE_CHANGES * (1 - LANGUAGE_CHANGES)))


def serial_correlation(token: str) -> float:
    """Chance that vowels and consonants of language alternate as little as the token's."""
    vowels = [c in "aeiouyAEIOUY" for c in token]
    n, share = len(token), sum(vowels) / len(token)
    if share in (0, 1):
        return 1.0
    pairs = sum((a - share) * (b - share) for a, b in zip(vowels, vowels[1:]))
    return normal_tail((pairs / (n * share * (1 - share)) - LANGUAGE_CORRELATION) * math.sqrt(n))


def randomness(token: str) -> float:
    """Combined p-value of the battery: small for random strings, large for language."""
    token = max(PART.findall(token), key=len, default="")
    if len(token) < LEAST_PART:
        return 1.0
    alphabet = next(size for shape, size in ENCODINGS if shape.fullmatch(token))
    if not alphabet:
        return 1.0
    half = -sum(math.log(max(p, 1e-300)) for p in
                (uniformity(token, alphabet), class_changes(token), serial_correlation(token)))
    return math.exp(-half) * (1 + half + half * half / 2)


def discoveries(tokens: list[str], rate: float) -> list[int]:
    """Indices of the random tokens, the share of false ones being at most ``rate`` on average."""
    mean = sum(map(len, tokens)) / max(1, len(tokens))
    ranked = sorted((randomness(t) * mean / len(t), i) for i, t in enumerate(tokens))
    last = max((k for k, (p, _) in enumerate(ranked, 1) if p <= rate * k / len(tokens)), default=0)
    return sorted(i for _, i in ranked[:last])


def find_spans(text: str, rate: float = FALSE_DISCOVERIES) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, index of the kind, end), in this order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    encoded = list(ENCODED.finditer(text))
    for i in discoveries([m[0] for m in encoded], rate):
        start, end = encoded[i].span()
        if not any(a < end and start < b for a, _, b in spans):
            spans.append((start, 3, end))
    return sorted(spans)


def secret_spans(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add ``spans``: kind, start and end of every secret in the whole text."""
    def run(texts: list[str]) -> list[pa.Array]:
        found = [find_spans(t, rate) for t in texts]
        flat = [s for spans in found for s in spans]
        made = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int64()),
             pa.array([e for _, _, e in flat], pa.int64())], names=["kind", "start", "end"])
        return [lists(made, [len(x) for x in found])]

    return map_texts(docs, text, [T.StructField("spans", SPANS)], run)


def without_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret by ``mask``; null texts stay null."""
    def run(texts: list[str]) -> list[pa.Array]:
        made = []
        for value in texts:
            parts, done = [], 0
            for start, _, end in find_spans(value):
                if start >= done:
                    parts += [value[done:start], mask]
                done = max(done, end)
            made.append("".join(parts) + value[done:] if parts else value)
        return [pa.array(made, pa.string())]

    masked = map_texts(docs, text, [T.StructField("_masked", T.StringType())], run)
    return masked.withColumn(text, F.when(F.col(text).isNotNull(), F.col("_masked"))).drop("_masked")


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the known shapes and all spans, for every document."""
    spans = F.col("spans")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return secret_spans(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in SHAPES),
        F.sha2(joined(of(*SHAPES)), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )
