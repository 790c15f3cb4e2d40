"""Personal data in texts, found by patterns and by a classifier trained without labels.

Four kinds follow fixed patterns and are always reported: e-mail addresses, IP addresses, card
numbers and international phone numbers. Long numbers and secret-like strings are candidates
that need judgement. Three labelers vote on each candidate: a regex on its shape, a gazetteer of
words that stand before personal data (or before harmless numbers), and its direct context.
Expectation-maximisation on the table of vote patterns estimates how reliable each labeler is;
the resulting probabilities train the final classifier, which sees the candidate's features.

Everything that touches texts is Spark SQL. The driver gets one row for each combination of
votes and features, a few thousand at most whatever the corpus holds.

A null text is empty. Repeated rows each get their own result. Without candidates (as in an empty
table) the classifier accepts none, and the fixed patterns still apply.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segmint.sources import read_table

# Words that stand before personal data, and before numbers that are none.
PERSONAL_WORDS = "token secret password passwd pwd apikey api_key key bearer auth card visa iban account phone telephone tel call dial mobile fax ssn passport"
HARMLESS_WORDS = "version isbn issn doi commit sha build revision page chapter section license"
# What may part two digits of a number, and what leads from a word to the value it names: a sign, or
# only a space if the value holds a digit.
_PARTED = r"(?:[ ./-]?+\(|\)[ ./-]?+|[ ./-])?+"
_NAMING = rf"(?i)\b(?:{'|'.join(PERSONAL_WORDS.split())})\b[\"']?+(?:\s{{0,3}}+[=:]\s{{0,3}}+[\"']?+|\s{{1,3}}+(?:is\s{{1,3}}+)?+[\"']?+(?=[^\s\"',;]*[0-9]))"
# Patterns of the fixed kinds and the candidates. A match starts at the first place it can; possessive quantifiers
# and the guards before them keep the search linear in the text without changing any match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": rf"(?:\((?=[0-9]++\)))?+[0-9](?:{_PARTED}[0-9]){{8,}}+",
    "secret": r"(?:\G|(?<![A-Za-z0-9_+/-]))[A-Za-z0-9_+/-]{20,}+",
    "named": rf"{_NAMING}(?:\(?+[0-9](?:{_PARTED}[0-9]){{3,}}+(?![^\s\"',;.)])|[^\s\"',;]{{3,}}[^\s\"',;.)!?])",
}
FIXED = ["email", "ip", "card", "phone"]
JUDGED = ["number", "secret"]
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _matches(text: Column, kind: str) -> Column:
    """Matches of a pattern with their places: a match starts where the text before it, split off
    by the same pattern, and all earlier matches end."""
    pattern = PATTERNS[kind]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    pairs = F.filter(F.zip_with(values, gaps, lambda v, g: F.struct(v.alias("v"), g.alias("g"))), lambda p: p["v"].isNotNull())
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["g"]
        end = start + F.char_length(pair["v"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out")).cast(f"struct<at:int,out:array<{SPAN}>>")

    return F.aggregate(pairs, zero.cast(f"struct<at:int,out:array<{SPAN}>>"), step, lambda s: s["out"])


def _named(text: Column) -> Column:
    """Values that follow a word for personal data, as numbers or secrets of any length."""

    def value_only(span: Column) -> Column:
        value = F.regexp_replace(span["value"], f"^{_NAMING}", "")
        kind = F.when(value.rlike("^[0-9 ()./-]+$"), "number").otherwise("secret")
        return F.struct(kind.alias("kind"), (span["end"] - F.char_length(value)).alias("start"), span["end"].alias("end"), value.alias("value"))

    return F.transform(_matches(text, "named"), value_only)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.char_length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    if kind == "secret":
        return value.rlike("[0-9][^0-9]*[0-9][^0-9]*[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _ordered(spans: Column) -> Column:
    order = F.create_map(*[F.lit(x) for i, k in enumerate(PATTERNS) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as column ``doc``, its ``text``, ``fixed`` spans and the ``judged`` candidates
    that overlap none of them. A secret that reaches beyond a fixed span, such as a key with a card
    number's digits in it, stays a candidate."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def found(kind: str) -> Column:
        # One plain search spares most texts the pattern: all kinds but e-mail hold a digit.
        possible = F.contains("text", F.lit("@")) if kind == "email" else F.col("text").rlike("[0-9]")
        spans = F.filter(_matches(F.col("text"), kind), lambda s: _valid(kind, s["value"]))
        return F.when(possible, spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    spotted = packed.select("doc", "text", _ordered(F.concat(*map(found, FIXED))).alias("fixed"), F.concat(*map(found, JUDGED)).alias("judged"), _named(F.col("text")).alias("named"))
    shorter = F.filter("named", lambda c: ~F.exists("judged", lambda s: (s["start"] <= c["start"]) & (c["end"] <= s["end"])))
    spotted = spotted.select("doc", "text", "fixed", F.concat("judged", shorter).alias("judged"))

    def taken(c: Column, s: Column) -> Column:
        beyond = (c["kind"] == "secret") & ((c["start"] < s["start"]) | (c["end"] > s["end"]))
        return (s["start"] < c["end"]) & (c["start"] < s["end"]) & ~beyond

    apart = F.filter("judged", lambda c: ~F.exists("fixed", lambda s: taken(c, s)))
    return spotted.withColumn("judged", apart)


def _words(names: str) -> str:
    return rf"(?i)\b(?:{'|'.join(names.split())})\b[^A-Za-z0-9]*(?:is\b[^A-Za-z0-9]*)?$"


def _described(text: Column, span: Column) -> dict[str, Column]:
    """The labelers' votes (1: personal, -1: not, 0: no opinion) and the classifier's features."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    last = F.right(before, F.lit(1))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    value, digits = span["value"], F.char_length(_digits(span["value"]))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    hexadecimal = value.rlike("^[0-9a-fA-F]{32,64}$")
    plain_number = value.rlike("^[0-9]+$") & digits.between(12, 19)
    local_phone = value.rlike(r"^\(?[0-9]{3}\)?[ ./-]?[0-9]{3}[ ./-][0-9]{4}$")
    date = value.rlike(r"^[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}([^0-9]|$)")
    assigned = before.rlike("[=:]\\s*[\"']?$")
    share = (10 * digits / F.char_length(value)).cast("int")
    return {
        "v_shape": vote(hexadecimal | plain_number | local_phone | (value.rlike("[a-z]") & value.rlike("[A-Z]") & (digits >= 4)), value.rlike("^(.)\\1+$") | date | (digits < 3)),
        "v_gazetteer": vote(before.rlike(_words(PERSONAL_WORDS)), before.rlike(_words(HARMLESS_WORDS))),
        "v_context": vote(last.isin("=", ":", '"', "'") | assigned, last.isin("/", "_", ".", "-") | after.isin("/", "_")),
        "f_kind": F.concat(span["kind"], F.lit(":"), F.least(F.char_length(value) / 8, F.lit(8)).cast("int").cast("string")),
        "f_digits": share.cast("string"),
        "f_form": F.when(local_phone, "phone").when(date, "date").otherwise("other"),
        "f_before": F.when(last == "", "start").when(assigned, "assign").when(last.rlike(r"\s"), "space").when(last.rlike(r"[\"'=:]"), "assign").otherwise("other"),
        "f_word": F.when(before.rlike(_words(PERSONAL_WORDS)), "personal").when(before.rlike(_words(HARMLESS_WORDS)), "harmless").otherwise("none"),
    }


def _probabilities(rows: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that candidates with a vote pattern are personal data.

    Each labeler says 1, 0 or -1 with chances that depend on the truth; the expectation step
    infers the truth from the chances, the maximisation step the chances from the truth.
    """
    patterns: dict[tuple[int, ...], int] = {}
    for votes, n in rows:
        patterns[votes] = patterns.get(votes, 0) + n
    belief = {v: 1 / (1 + math.exp(-2 * sum(v) + 1)) for v in patterns}
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        prior = (sum(belief[v] * n for v, n in patterns.items()) + 1) / (total + 2)
        chances = []
        for i in range(len(next(iter(patterns)))):
            # Pseudo-counts say that labelers are right more often than wrong.
            yes, no = {1: 4.0, 0: 2.0, -1: 1.0}, {1: 1.0, 0: 2.0, -1: 4.0}
            for v, n in patterns.items():
                yes[v[i]] += belief[v] * n
                no[v[i]] += (1 - belief[v]) * n
            chances.append(({k: x / sum(yes.values()) for k, x in yes.items()}, {k: x / sum(no.values()) for k, x in no.items()}))
        for v in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(y[s] / n[s]) for s, (y, n) in zip(v, chances, strict=True))
            belief[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief


def train(found: DataFrame) -> dict[str, float]:
    """Weights of the final classifier, a naive Bayes model: ``"feature=value"`` to log odds."""
    exploded = found.where(F.size("judged") > 0).select("text", F.explode("judged").alias("span"))
    described = _described(F.col("text"), F.col("span"))
    rows: list[Row] = exploded.select(*[c.alias(n) for n, c in described.items()]).groupBy(*described).count().collect()
    votes, features = [n for n in described if n.startswith("v_")], [n for n in described if n.startswith("f_")]
    belief = _probabilities([(tuple(r[v] for v in votes), r["count"]) for r in rows])
    yes: dict[str, float] = {}
    no: dict[str, float] = {}
    for r in rows:
        p = belief[tuple(r[v] for v in votes)]
        for key in ["bias", *(f"{f}={r[f]}" for f in features)]:
            yes[key] = yes.get(key, 0.0) + p * r["count"]
            no[key] = no.get(key, 0.0) + (1 - p) * r["count"]
    if not rows:
        return {"bias": -1.0}
    bias = math.log((yes["bias"] + 1) / (no["bias"] + 1))
    return {k: bias if k == "bias" else math.log((yes[k] + 0.5) / (no[k] + 0.5)) - bias for k in yes}


def with_spans(found: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``found`` with all accepted ``spans``: the fixed ones and the candidates of positive score."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def accepted(span: Column) -> Column:
        features = {n: c for n, c in _described(F.col("text"), span).items() if n.startswith("f_")}
        parts = [F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{n}="), c)), F.lit(0.0)) for n, c in features.items()]
        return reduce(Column.__add__, parts, F.lit(weights["bias"])) > 0

    chosen = F.filter("judged", accepted)
    # A long number inside a secret is part of it.
    whole = F.filter(chosen, lambda c: (c["kind"] == "secret") | ~F.exists(chosen, lambda s: (s["kind"] == "secret") & (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return found.withColumn("spans", F.when(F.size("judged") == 0, F.col("fixed")).otherwise(_ordered(F.concat("fixed", whole))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the kind in brackets; a null text stays
    null, and the other columns are unchanged."""
    found = with_candidates(docs)
    marked = with_spans(found, train(found))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, span: Column) -> Column:
        # A span that starts inside an earlier one only extends what is hidden.
        kept = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], F.array(kept, label)).alias("out")).cast("struct<at:int,out:array<string>>")

    hidden = F.aggregate("spans", zero.cast("struct<at:int,out:array<string>>"), step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))
    text = F.when(F.size("spans") > 0, hidden).otherwise(F.col("doc.text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document of the corpus: counts, fixed spans' digest and all spans."""
    found = with_candidates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    marked = with_spans(found, train(found))
    kinds = F.transform("fixed", lambda s: s["kind"])

    def count(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    return marked.select("doc.doc_id", *map(count, FIXED), F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
