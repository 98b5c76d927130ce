"""Find and mask personal data with labelers that vote, in SQL functions only.

Patterns propose spans. Three labelers vote on each: a pattern labeler checks
its inner form (digit counts, check digits, number ranges), a gazetteer labeler
looks up its domain, calling code or issuer, and a context labeler reads the
words before it. None of them is always right, so expectation-maximisation
estimates from their agreement how reliable each is per kind, and gives every
vote pattern a probability. A span classifier is then trained on these
probabilities with the look of the spans as features. It decides which of the
loosely written spans are added; strictly written spans are always reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict forms. Possessive parts and the look-behinds change no match; they
#: keep long runs of letters or digits from being tried at every position.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms: addresses written out against harvesting, and local numbers.
LOOSE = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]{1,64}+\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Z0-9-]{1,63}+"
    r"(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Z0-9-]{1,63}+)+",
    "phone": r"(?<![0-9+().-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
#: What a text with such spans must hold; quick to look for in all the others.
STRICT_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"(?i)[\[(]\x20?at\x20?[\])]", "phone": r"[0-9]{3}[.-][0-9]{4}"}

#: Gazetteers: endings of mail domains, calling codes, first digits of issuers.
KNOWN = {
    "email": r"(?i)[.\])\x20](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at|cl|mx|br)$",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
}
#: Addresses that name no one outside their own network.
RESERVED_IP = r"^(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|2[2-5][0-9])\."
#: Words before a span that speak for its kind, or for another reading of it.
SPEAKS_FOR = {
    "email": r"(?i)(?:mail|contact|write|address|correo|courriel|kontakt)\W*(?:\w+\W+)?$",
    "ip": r"(?i)(?:\bip|address|host|server|from|client|login)\W*(?:\w+\W+)?$",
    "card": r"(?i)(?:card|visa|credit|payment|tarjeta|carte|karte)\W*(?:\w+\W+)?$",
    "phone": r"(?i)(?:phone|call|tel|fax|mobile|cell|whatsapp|tel[eé]fono|telefon)\W*(?:\w+\W+)?$",
}
SPEAKS_AGAINST = r"(?i)(?:version|isbn|section|release|order|invoice|id|no|part|serial|issn|doi)[\x20.:#=]*$"

CONTEXT_CHARS = 32
EM_ROUNDS = 50
#: Probability from which a loosely written span is added.
ADD_FROM = 0.5


def _located(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches as (start, end, kind number, match, before, strict) structs.

    The parts between the matches give the places: splitting by the pattern
    leaves one part more than there are matches.
    """
    parts, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.zip_with(
        F.slice(parts, F.lit(1), F.size(found)),
        found,
        lambda part, match: F.struct(F.length(part).alias("gap"), match.alias("match")),
    )
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,match:string,strict:boolean>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["match"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            F.lit(KINDS.index(kind)).alias("kind"),
            item["match"].alias("match"),
            F.lit(strict).alias("strict"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    spans = F.aggregate(matches, start, step, lambda state: state["spans"])
    hint = (STRICT_HINTS if strict else LOOSE_HINTS)[kind]
    return F.when(text.rlike(hint), spans).otherwise(empty)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(match)), "(?<=[0-9])(?=[0-9])"), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def well_formed(span: Column) -> Column:
    """The pattern labeler: whether a span's inner form fits its kind."""
    match, count = span["match"], F.length(_digits(span["match"]))
    parts = F.split(match, r"\.")
    octets = F.forall(F.split(match, "[.]"), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    return (
        F.when(span["kind"] == KINDS.index("ip"), octets)
        .when(span["kind"] == KINDS.index("card"), count.between(12, 19) & _passes_luhn(match))
        .when(span["kind"] == KINDS.index("phone"), count.between(9, 15))
        .otherwise(True)
    )


def strict_spans(text: Column) -> Column:
    """The strictly written, well-formed spans of a text, in order of place."""
    found = [_located(text, kind, pattern, True) for kind, pattern in STRICT.items()]
    return F.filter(F.array_sort(F.flatten(F.array(*found))), well_formed)


def loose_spans(text: Column, strict: Column) -> Column:
    """Loosely written spans that touch no strict one."""
    found = F.flatten(F.array(*[_located(text, kind, pattern, False) for kind, pattern in LOOSE.items()]))
    return F.filter(
        F.array_sort(found),
        lambda s: ~F.exists(strict, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])),
    )


def _by_kind(span: Column, choices: dict[str, Column]) -> Column:
    chosen = F.lit(0)
    for kind, vote in choices.items():
        chosen = F.when(span["kind"] == KINDS.index(kind), vote).otherwise(chosen)
    return chosen


def _features(text: Column, span: Column) -> Column:
    """What the classifier sees of a span: the three votes and its look."""
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    known = {k: F.when(span["match"].rlike(pattern), 1).otherwise(-1) for k, pattern in KNOWN.items()}
    known["ip"] = F.when(span["match"].rlike(RESERVED_IP), -1).otherwise(1)
    speaks = {k: F.when(before.rlike(pattern), 1).otherwise(0) for k, pattern in SPEAKS_FOR.items()}
    return F.struct(
        F.element_at(F.array(*[F.lit(k) for k in KINDS]), span["kind"] + 1).alias("kind"),
        F.when(well_formed(span), 1).otherwise(-1).alias("form"),
        _by_kind(span, known).alias("known"),
        F.when(before.rlike(SPEAKS_AGAINST), -1).otherwise(_by_kind(span, speaks)).alias("context"),
        F.when(span["strict"], 1).otherwise(0).alias("strict"),
        F.when(before.rlike(r"[\w]$"), 1).otherwise(0).alias("joined"),
    )


VOTES = ("form", "known", "context")
LOOKS = ("strict", "joined")


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of each kind and of each of its feature values."""

    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        """Whether spans with these features are personal data."""
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for item in sorted(self.weights.items()) for x in item])
        names = [F.concat(features["kind"], F.lit("|"))]
        names += [F.concat(features["kind"], F.lit(f"|{f}="), features[f].cast("string")) for f in (*VOTES, *LOOKS)]
        total = sum((F.coalesce(F.try_element_at(table, name), F.lit(0.0)) for name in names), F.lit(0.0))
        return total > math.log(ADD_FROM / (1 - ADD_FROM))


def _tables(rows: list[Row], chances: list[float], names: tuple[str, ...]) -> dict[tuple, tuple[float, float]]:
    """Smoothed share of each feature value among personal and other spans."""
    seen: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for row, chance in zip(rows, chances):
        for name in names:
            seen[name, row[name]][0] += row["n"] * chance
            seen[name, row[name]][1] += row["n"] * (1 - chance)
    yes = 1.5 + sum(r["n"] * c for r, c in zip(rows, chances))
    no = 1.5 + sum(r["n"] * (1 - c) for r, c in zip(rows, chances))
    return {key: ((a + 0.5) / yes, (b + 0.5) / no) for key, (a, b) in seen.items()}


def estimate_chances(rows: list[Row], rounds: int = EM_ROUNDS) -> list[float]:
    """Probability that each vote pattern of one kind means personal data.

    Starts from the majority of the votes; then reliabilities and
    probabilities are estimated from each other in turn.
    """
    chances = [1 / (1 + math.exp(-sum(row[v] for v in VOTES))) for row in rows]
    total = sum(row["n"] for row in rows)
    for _ in range(rounds):
        votes = _tables(rows, chances, VOTES)
        share = (1 + sum(r["n"] * c for r, c in zip(rows, chances))) / (2 + total)
        for k, row in enumerate(rows):
            odds = share / (1 - share)
            for v in VOTES:
                yes, no = votes[v, row[v]]
                odds *= yes / no
            chances[k] = odds / (1 + odds)
    return chances


def train_classifier(docs: DataFrame, *, text: str = "text") -> SpanClassifier:
    """Train on the spans of all documents, whose votes stand in for labels.

    Only counts of feature patterns leave the executors: a few hundred rows.
    """
    strict = docs.select(F.col(text).alias("text"), strict_spans(F.col(text)).alias("strict"))
    spans = strict.select(
        "text", F.explode(F.concat("strict", loose_spans(F.col("text"), F.col("strict")))).alias("span")
    )
    patterns = spans.select(_features(F.col("text"), F.col("span")).alias("f")).groupBy("f").agg(F.count("*").alias("n"))
    by_kind: dict[str, list[Row]] = defaultdict(list)
    for row in patterns.select("f.*", "n").collect():
        by_kind[row["kind"]].append(row)
    weights: dict[str, float] = {}
    for kind, rows in by_kind.items():
        rows.sort()
        chances = estimate_chances(rows)
        yes = sum(r["n"] * c for r, c in zip(rows, chances))
        weights[f"{kind}|"] = math.log((yes + 1) / (sum(r["n"] for r in rows) - yes + 1))
        for (name, value), (a, b) in _tables(rows, chances, (*VOTES, *LOOKS)).items():
            weights[f"{kind}|{name}={value}"] = math.log(a / b)
    return SpanClassifier(weights)


def with_personal_spans(docs: DataFrame, classifier: SpanClassifier, *, text: str = "text", into: str) -> DataFrame:
    """Add a struct ``into`` of ``strict`` and ``all`` spans of each text.

    Spans hold ``start``, ``end`` (exclusive; both in code points) and the
    number of their ``kind``. Null and empty texts have none.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    strict = docs.withColumn(into, strict_spans(content))
    added = F.filter(loose_spans(content, F.col(into)), lambda s: classifier.accepts(_features(content, s)))
    return strict.withColumn(
        into, F.struct(F.col(into).alias("strict"), F.array_sort(F.concat(F.col(into), added)).alias("all"))
    )


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(
        F.transform(
            ordered, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of strict spans of each kind, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_personal_spans(docs, train_classifier(docs), into="found")
    kinds = F.col("found.strict.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed("found.strict"), 256).alias("base_sha256"),
        _listed("found.all").alias("spans"),
    )


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier, *, text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; null texts stay null."""
    into = "_found"
    while into in docs.columns:
        into = f"_{into}"
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    whole = F.col(f"`{text}`")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        written = F.concat(state["parts"], F.array(gap, F.element_at(names, span["kind"] + 1)))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(span["end"], state["at"]).alias("at"), F.when(inside, state["parts"]).otherwise(written).alias("parts")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        F.col(f"{into}.all"),
        start,
        step,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(whole, state["at"] + 1, F.length(whole))),
    )
    found = with_personal_spans(docs, classifier, text=text, into=into)
    return found.withColumn(text, F.when(F.size(f"{into}.all") > 0, masked).otherwise(whole)).drop(into)


def mask_kept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data masked and their lengths brought up to date."""
    masked = mask_personal_data(docs, train_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
