"""Find personal data by weak supervision: labelers vote, and their votes train a classifier.

Patterns propose spans: e-mail and IP addresses, card and phone numbers, and looser forms of them.
Labelers then vote on each span or abstain: the format's own check, lists of known top-level
domains, card issuers and calling codes, words nearby, and the characters on either side.
Expectation-maximisation estimates from agreement alone how reliable each labeler is for each
kind. The resulting probabilities train a naive Bayes classifier on votes and shape, which judges
the spans that the strict patterns don't settle. Strict matches always stay.

Everything runs as DataFrame expressions. Votes and shapes have few values, so what the driver
sees is a table of counts whose size doesn't depend on the data.

Null and empty texts have no spans. Rows are independent: repeated rows and rows with null ids are
kept, and an empty table gives no rows. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import column, table
from rivulet.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# A match can start where the last one ended or where its first run of characters starts; other
# starts would fail alike, and trying them makes long runs slow. Possessive repeats don't recurse.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Spelled-out addresses, and phone numbers without a calling code.
    "loose": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9.-]{1,253}"
             r"|(?<![0-9+.(-])(?<!\+[0-9]{1,3}[\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
}
# Text without these characters needs no search.
NEEDED = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
          "loose": r"[\[(](?:at|AT)[\])]|[0-9]{3}[.-][0-9]{4}"}

# Public lists, by kind: frequent top-level domains, card issuers' first digits, calling codes.
KNOWN = {
    "email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|us|ca|au|at|ch|mx|ar)$",
    "ip": r"^(?!0|127\.|22[4-9]|23|24|25)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|[^+])",
}
# Words that announce each kind, in English, German, French and Spanish.
NEARBY = {
    "email": r"(?i)\b(e-?mail|mail|contact|kontakt|correo|courriel|write to)\b",
    "ip": r"(?i)\b(ip|server|host|address|adresse|dirección|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|karte|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|call|tel|telefon|fax|mobile|handy|téléphone|teléfono)\b",
}
CONTEXT = 40
VOTES = ("valid", "known", "nearby", "bounded")
SHAPE = ("loose", "grouped", "size")
ACCEPTED = 0.95


OCTET = r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"

VOTE_VALUES = (-1, 0, 1)  # abstains, against, for


def luhn(digits: Column) -> Column:
    """Whether a number passes the Luhn checksum."""
    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def proposals(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Matches of every pattern with their places; a document without any keeps one row of nulls."""
    source = docs.select(F.monotonically_increasing_id().alias("row"), column(doc).alias("doc_id"),
                         F.coalesce(column(text), F.lit("")).alias("text"))
    needed = {p: F.col("text").rlike(NEEDED[p]) for p in PATTERNS}
    cut = source.select(
        "row", "doc_id",
        *(F.when(needed[p], F.regexp_extract_all("text", F.lit(PATTERNS[p]), F.lit(0))).alias(f"match_{p}") for p in PATTERNS),
        *(F.when(needed[p], F.split("text", PATTERNS[p], -1)).alias(f"around_{p}") for p in PATTERNS))

    def found(p: str) -> Column:
        around = F.col(f"around_{p}")
        zipped = F.arrays_zip(f"match_{p}", around, F.slice(around, F.lit(2), F.size(around)))
        return F.transform(zipped, lambda x, i: F.struct(
            F.lit(p).alias("pattern"), i.alias("at"), x[f"match_{p}"].alias("match"),
            F.length(x[f"around_{p}"]).alias("gap"), F.right(x[f"around_{p}"], F.lit(CONTEXT)).alias("before"),
            F.left(x["2"], F.lit(CONTEXT)).alias("after")))

    every = F.concat(*(F.coalesce(found(p), F.slice(found(p), 1, 0), F.array()) for p in PATTERNS))
    rows = cut.select("row", "doc_id", F.explode_outer(F.filter(every, lambda x: x["match"].isNotNull())).alias("m"))
    order = Window.partitionBy("row", "m.pattern").orderBy("m.at")
    size = F.length("m.match")
    return (rows.withColumn("end", F.sum(F.col("m.gap") + size).over(order))
            .select("row", "doc_id", "m.pattern", "m.match", "m.before", "m.after",
                    (F.col("end") - size).alias("start"), "end"))


def with_votes(spans: DataFrame) -> DataFrame:
    """Add kind, ``strict``, the labelers' votes and the shape of each span."""
    match, pattern = F.col("match"), F.col("pattern")
    digits = F.regexp_replace(match, "[^0-9]", "")
    loose = pattern == "loose"
    kind = F.when(~loose, pattern).when(match.rlike("(?i)[\\[(]at[\\])]"), "email").when(loose, "phone")
    strict = (F.when(pattern == "email", True)
              .when(pattern == "ip", match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
              .when(pattern == "card", F.when(F.length(digits) <= 19, luhn(digits)).otherwise(False))
              .when(pattern == "phone", F.length(digits).between(10, 15)).otherwise(False))
    by_kind = lambda rules, value: F.coalesce(*(F.when(F.col("kind") == k, value.rlike(rules[k])) for k in KINDS))
    vote = lambda says: says.cast("int")
    return (spans.withColumn("kind", kind).withColumn("strict", strict)
            .withColumn("valid", F.when(loose, -1).otherwise(vote(F.col("strict"))))
            .withColumn("known", vote(by_kind(KNOWN, match)))
            .withColumn("nearby", F.when(by_kind(NEARBY, F.concat_ws(" ", "before", "after")), 1).otherwise(-1))
            .withColumn("bounded", vote(~F.col("before").rlike(r"[\p{L}\p{N}]$") & ~F.col("after").rlike(r"^[\p{L}\p{N}]")))
            .withColumn("loose", vote(loose))
            .withColumn("grouped", vote(match.rlike(r"[\x20().-]")))
            .withColumn("size", F.least(F.length("match") / 8, F.lit(4)).cast("int")))


def estimate(counts: list[tuple[tuple, int]], rounds: int = 50) -> list[float]:
    """Probability that spans with the given votes are personal data, by expectation-maximisation."""
    chance = [min(0.9, max(0.1, (1 + sum(votes)) / (2 + sum(v >= 0 for v in votes)))) for votes, _ in counts]
    for _ in range(rounds):
        yes = [p * n for p, (_, n) in zip(chance, counts)]
        total, share = sum(n for _, n in counts), sum(yes)
        logs = [math.log((share + 1) / (total - share + 1))] * len(counts)
        for labeler in range(len(VOTES)):
            said = defaultdict(lambda: [1.0, 1.0])
            for (votes, n), y in zip(counts, yes):
                said[votes[labeler]][0] += y
                said[votes[labeler]][1] += n - y
            a, b = share + len(VOTE_VALUES), total - share + len(VOTE_VALUES)
            logs = [x + (math.log(said[v[labeler]][0] / a) - math.log(said[v[labeler]][1] / b) if v[labeler] >= 0 else 0)
                    for x, (v, _) in zip(logs, counts)]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in logs]
    return chance


def train(counts: list[tuple[tuple, int]]) -> list[float]:
    """Probabilities by a naive Bayes classifier on votes and shape, trained on the estimates."""
    by_votes: dict[tuple, int] = defaultdict(int)
    for features, n in counts:
        by_votes[features[:len(VOTES)]] += n
    estimated = dict(zip(by_votes, estimate(list(by_votes.items()))))
    yes = sum(estimated[f[:len(VOTES)]] * n for f, n in counts)
    no = sum(n for _, n in counts) - yes
    logs = [math.log((yes + 1) / (no + 1))] * len(counts)
    for i in range(len(VOTES) + len(SHAPE)):
        seen = defaultdict(lambda: [1.0, 1.0])
        for f, n in counts:
            seen[f[i]][0] += estimated[f[:len(VOTES)]] * n
            seen[f[i]][1] += (1 - estimated[f[:len(VOTES)]]) * n
        logs = [x + math.log(seen[f[i]][0] / (yes + len(seen))) - math.log(seen[f[i]][1] / (no + len(seen)))
                for x, (f, _) in zip(logs, counts)]
    return [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in logs]


def find(docs: DataFrame, doc: str = "doc_id", text: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """``doc_id`` and its ``spans`` by start and kind: start, order of the kind, kind, end and strict."""
    ensure_checkpoint_dir(docs.sparkSession)
    spans = with_votes(proposals(docs, doc, text)).drop("match", "before", "after").checkpoint()
    features = [*VOTES, *SHAPE]
    counts = defaultdict(list)
    for r in spans.where("kind IS NOT NULL").groupBy("kind", *features).count().collect():
        counts[r["kind"]].append((tuple(r[f] for f in features), r["count"]))
    added = [":".join(map(str, (kind, *f))) for kind, rows in counts.items()
             for (f, _), p in zip(rows, train(rows)) if p >= accepted]
    taken = F.col("strict") | F.concat_ws(":", "kind", *features).isin(added)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(taken, F.struct("start", order.alias("order"), "kind", "end", "strict"))
    return spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of the strict matches, and all spans, for every document."""
    found = find(table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
