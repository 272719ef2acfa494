"""Find personal data in texts: strict patterns first, then spans that weak labelers agree on.

Electronic addresses, card and phone numbers follow patterns and checks that
decide alone.  Keys, written-out addresses and local numbers have no such form.
For these, three labelers vote on each candidate: its shape (a regular
expression), telling words before it (a gazetteer), and the signs around it
(context).  Expectation-maximisation over the counts of all vote patterns
estimates how far each labeler can be trusted.  The resulting probabilities are
soft labels for a naive Bayes classifier over features of the span, which
decides which candidates are kept.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.documents import text_digest
from ledgerkit.llm.lines import let
from ledgerkit.session import stage


class Kind(NamedTuple):
    """A kind of span: what it looks like, and a cheap test that texts without one fail."""

    name: str
    pattern: str
    hint: str


# Possessive repeats and the tests before a match keep the time in proportion to the text.
BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]++\.",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9](?:[\x20-]?[0-9]){11}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)

#: Kinds without a strict form; labelers judge their candidates.
WEAK = (
    Kind("address", r"[A-Za-z0-9._%+-]++ [(\[]?at[)\]]? [A-Za-z0-9-]++ [(\[]?dot[)\]]? [A-Za-z]{2,}+", r" [(\[]?dot[)\]]? "),
    Kind("key", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+", r"[A-Za-z0-9_/+-]{20}"),
    Kind("number", r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[ -][0-9]{2,4}[ -][0-9]{3,4}(?![0-9-])", r"[0-9]\)?[ -][0-9]{2,4}[ -][0-9]{3}"),
)

#: Shapes that speak for a candidate of each weak kind.
SHAPES = {
    "address": r"^[a-z0-9._%+-]+ [(\[]?at[)\]]? [a-z0-9-]+ [(\[]?dot[)\]]? (?:com|org|net|edu|de|fr|es|uk|io)$",
    "key": r"^(?=(?:[^0-9]*[0-9]){4})(?=(?:[^A-Za-z]*[A-Za-z]){4})[A-Za-z0-9_/+-]+$",
    "number": r"^(?:\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$",
}

#: Words that announce personal data, in the four languages the corpus has.
CUES = (
    "account", "call", "clave", "compte", "contact", "contraseña", "email", "fax", "key", "konto", "mail", "mobile",
    "passport", "password", "passwort", "phone", "schlüssel", "secret", "ssn", "tel", "telefon", "teléfono",
    "téléphone", "token",
)

_BLOCK = 256


def _found(text: Column, kind: Kind) -> Column:
    """Start (in characters), and value of each match of a pattern.

    The starts are running totals of the matches' lengths and of the gaps
    between them; totals per block keep the steps few when there are many.
    """
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("values"),
        F.transform(F.split(text, kind.pattern), F.char_length).alias("gaps"),
    )

    def starts(p: Column) -> Column:
        steps = F.zip_with(p["values"], p["gaps"], lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        steps = F.slice(steps, 1, F.size(p["values"]))

        def total(of: Column) -> Column:
            return F.aggregate(of, F.lit(0), lambda a, x: a + x["gap"] + F.char_length(x["value"]))

        blocks = F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int"))
        before = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda a, b: F.concat(a, F.array(F.element_at(a, -1) + total(F.slice(steps, b * _BLOCK + 1, _BLOCK)))),
        )
        return let(
            F.struct(steps.alias("steps"), before.alias("before")),
            lambda s: F.transform(
                s["steps"],
                lambda x, i: F.struct(
                    (
                        F.get(s["before"], F.floor(i / _BLOCK).cast("int"))
                        + total(F.slice(s["steps"], i - i % _BLOCK + 1, i % _BLOCK))
                        + x["gap"]
                    ).alias("start"),
                    x["value"].alias("value"),
                ),
            ),
        )

    none = F.array().cast("array<struct<start:int,value:string>>")
    return F.when(text.rlike(kind.hint), let(parts, starts)).otherwise(none)


def _passes(name: str, value: Column) -> Column:
    """The check beyond the pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if name == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if name == "phone":
        return F.char_length(digits).between(9, 15)
    if name == "card":
        # Luhn: from the right, every second digit counts double, less 9 beyond 9.
        places = F.sequence(F.lit(1), F.least(F.char_length(digits), F.lit(19)))

        def counted(i: Column) -> Column:
            digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

        luhn = F.aggregate(places, F.lit(0), lambda a, i: a + counted(i)) % 10 == 0
        return (F.char_length(digits) <= 19) & luhn
    return F.lit(True)


def _judged(text: Column, kind: Kind) -> Column:
    """Candidates of a weak kind with the labelers' votes (y, n or - for none) and the classifier's features."""

    def describe(x: Column) -> Column:
        value, start = x["value"], x["start"]
        before = F.lower(F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40))))
        after = F.substring(text, start + F.char_length(value) + 1, F.lit(1))
        shape = F.when(value.rlike(SHAPES[kind.name]), "y").otherwise("n")
        cue = F.when(before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(CUES)})(?!\p{{L}})"), "y").otherwise("-")
        context = F.when(before.rlike(r"[=:]\s*[\"']?$"), "y").when(after.rlike(r"[\p{L}_@/=]"), "n").otherwise("-")
        features = (
            F.lit(f"kind {kind.name}"),
            F.concat(F.lit("length "), F.floor(F.log2(F.char_length(value))).cast("string")),
            F.concat(F.lit("digits "), F.floor(4 * F.regexp_count(value, F.lit("[0-9]")) / F.char_length(value)).cast("string")),
            F.concat(F.lit("quoted "), before.rlike("[\"']$").cast("string")),
            F.concat(F.lit("assigned "), before.rlike(r"[=:]\s*[\"']?$").cast("string")),
            F.concat(F.lit("announced "), (cue == "y").cast("string")),
            F.concat(F.lit("mixed "), value.rlike("[0-9][A-Za-z]").cast("string")),
        )
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + F.char_length(value)).alias("stop"),
            F.concat(shape, cue, context).alias("votes"),
            F.array(*features).alias("features"),
        )

    return F.transform(_found(text, kind), describe)


def estimate_labels(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each vote pattern is to mark personal data, by expectation-maximisation.

    ``patterns`` counts the candidates with each string of votes.  Labelers are
    taken to err independently; the start trusts the majority of the votes.
    """
    likely = {v: (1 + v.count("y")) / (2 + v.count("y") + v.count("n")) for v in patterns}
    for _ in range(rounds):
        rates = []
        for truth in (0, 1):
            weight = {v: n * (likely[v] if truth else 1 - likely[v]) for v, n in patterns.items()}
            total = sum(weight.values())
            labelers = range(max(map(len, patterns), default=0))
            vote = [{x: 0.5 + sum(w for v, w in weight.items() if v[i] == x) for x in "yn-"} for i in labelers]
            rates.append((total + 1, [{x: w / (total + 1.5) for x, w in seen.items()} for seen in vote]))
        for v in patterns:
            no, yes = (total * math.prod(rate[i][x] for i, x in enumerate(v)) for total, rate in rates)
            likely[v] = yes / (yes + no)
    return likely


def train_classifier(counts: list[tuple[str, str, int]]) -> tuple[float, dict[str, float]]:
    """Naive Bayes: the prior and each feature's log odds, from counts of (votes, feature, candidates)."""
    kinds = [(v, n) for v, f, n in counts if f.startswith("kind ")]
    patterns: dict[str, int] = {}
    for votes, n in kinds:
        patterns[votes] = patterns.get(votes, 0) + n
    likely = estimate_labels(patterns)
    yes = 1 + sum(likely[v] * n for v, n in patterns.items())
    no = 1 + sum((1 - likely[v]) * n for v, n in patterns.items())
    with_yes: dict[str, float] = {}
    with_no: dict[str, float] = {}
    for votes, feature, n in counts:
        with_yes[feature] = with_yes.get(feature, 0.5) + likely[votes] * n
        with_no[feature] = with_no.get(feature, 0.5) + (1 - likely[votes]) * n
    return math.log(yes / no), {f: math.log(with_yes[f] / yes) - math.log(with_no[f] / no) for f in with_yes}


def _fields(span: Column, *names: str) -> Column:
    return F.struct(*(span[name].alias(name) for name in names))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, digest (of the text) and the personal data in each whole text.

    ``base`` holds the spans of the strict kinds email, ip, card and phone,
    ``added`` those of the kinds address, key and number that the classifier
    keeps and that touch no base span.  A span is (kind, start, stop), in
    characters from 0, stop exclusive; both arrays are sorted by start and kind,
    in the order named.  One row per row of ``docs`` (doc_id, text); a null text
    holds nothing.  With no candidates at all nothing is added.
    """
    text = F.coalesce("text", F.lit(""))

    def base(number: int, kind: Kind) -> Column:
        passed = F.filter(_found(text, kind), lambda x: _passes(kind.name, x["value"]))
        return F.transform(
            passed,
            lambda x: F.struct(
                x["start"].alias("start"),
                F.lit(number).alias("rank"),
                F.lit(kind.name).alias("kind"),
                (x["start"] + F.char_length(x["value"])).alias("stop"),
            ),
        )

    found = stage(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.sort_array(F.concat(*(base(i, kind) for i, kind in enumerate(BASE)))).alias("base"),
            F.concat(*(_judged(text, kind) for kind in WEAK)).alias("candidates"),
        )
    )
    votes = found.select(F.explode("candidates").alias("c")).select("c.votes", F.explode("c.features").alias("feature"))
    # At most 27 vote patterns and a few dozen features, whatever the corpus.
    counts = votes.groupBy("votes", "feature").count().collect()
    if not counts:
        kept = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    else:
        prior, odds = train_classifier([tuple(x) for x in counts])
        table = F.create_map(*(F.lit(x) for pair in sorted(odds.items()) for x in pair))

        def keep(c: Column) -> Column:
            score = F.aggregate(c["features"], F.lit(prior), lambda a, f: a + table[f])
            touched = F.exists("base", lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"]))
            return (score > 0) & ~touched

        kept = F.filter("candidates", keep)
    ordered = F.sort_array(F.transform(kept, lambda x: _fields(x, "start", "kind", "stop")))
    return found.select(
        "doc_id",
        "digest",
        F.transform("base", lambda x: _fields(x, "kind", "start", "stop")).alias("base"),
        F.transform(ordered, lambda x: _fields(x, "kind", "start", "stop")).alias("added"),
    )
