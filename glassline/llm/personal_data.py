"""Find personal data with labelers whose reliability is learned without labelled text.

Strict formats (e-mail and IP addresses, payment cards, phone numbers) are always reported.
Looser candidates, numbers that may be phone numbers and names behind a title, are judged:
a format, a gazetteer and a context labeler vote on every candidate, expectation-maximisation
estimates from all votes of the corpus how far each can be trusted, and a classifier trained
on the resulting probabilities decides. Everything runs as column expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassline.llm.tables import store

STRICT = ("email", "ip", "card", "phone")
LOOSE = ("number", "name")
LABELERS = ("format", "gazetteer", "context")
VOTES = (-1, 0, 1)
FEATURES = ("kind", "length", "cue", "shape")

# Expressions cannot start inside a run that they would have matched from its start, or run
# on beyond it, so long runs of digits or letters are read once. \G is the last match's end.
# A look at the first character comes first, as it rules out most places.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?=[(0-9])(?<![0-9+.-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "name": r"(?=[DFHMPS])\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra?)\.? "
            r"\p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?",
}
# What a text must hold for the expression to have a chance.
_NEEDS = {"email": "@", "phone": "+"}

# Words that stand before personal data, and before numbers that are something else.
CUES = (r"(?i)\b(?:phone|tel|telephone|telefon|mobile|handy|móvil|teléfono|téléphone|portable|fax"
        r"|call|contact|whatsapp|anruf|llame|appelez|name|contacto|kontakt)\b[^\n]{0,20}$")
COUNTER_CUES = (r"(?i)\b(?:version|isbn|issn|order|invoice|page|figure|table|serial|id|no|nr"
                r"|article|artikel|total|sum|price|preis|prix|precio)\b[^\n]{0,12}$")
# Trunk and country prefixes of phone numbers, and given names.
PREFIXES = r"^\(?(?:0[1-9]|00[1-9]|1[ .-]?\(?[2-9][0-9]{2})"
GIVEN_NAMES = (r"\b(?:Anna|Maria|John|James|Mary|Peter|Paul|Michael|Thomas|Hans|Karl|Jean|Pierre"
               r"|Marie|Sophie|Carlos|José|Juan|Carmen|Ana|Luis|David|Sarah|Laura|Julia)\b")

_GROUP = 100
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, kind: str) -> Column:
    """Places, texts and what stands before the leftmost, non-overlapping matches of a kind."""
    pattern = F.lit(_PATTERNS[kind])
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found")))

    def add_group(state: Column, first: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("found"))
        group = F.aggregate(F.slice(pairs, first, _GROUP), start, add)
        return F.struct(group["at"].alias("at"),
                        F.concat(state["found"], F.array(group["found"])).alias("found"))

    # Arrays are copied with every span that joins them, so long lists of spans grow in groups.
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    found = F.aggregate(F.sequence(F.lit(1), F.size(pairs), F.lit(_GROUP)), start, add_group,
                        lambda s: F.flatten(s["found"]))
    has_some = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike(_PATTERNS[kind])
    return F.when(has_some, found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str):
    """Whether a match of a strict kind passes the kind's check."""
    def ip(span: Column) -> Column:
        parts = F.transform(F.split(span["value"], r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))

    return {
        "email": lambda span: F.lit(True),
        "ip": ip,
        "card": lambda span: (F.length(_digits(span["value"])).between(16, 19)
                              & F.call_function("luhn_check", _digits(span["value"]))),
        "phone": lambda span: F.length(_digits(span["value"])).between(8, 15),
    }[kind]


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with strict spans and loose candidates as arrays, one column per kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select("*", *[_matches(text, k).alias(f"pii {k}") for k in (*STRICT, *LOOSE)])
    found = found.withColumns({f"pii {k}": F.filter(f"pii {k}", _holds(k)) for k in STRICT})
    strict = F.concat(*[F.col(f"`pii {k}`") for k in STRICT])

    def apart(span: Column) -> Column:
        return ~F.exists(strict, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    return found.withColumns({f"pii {k}": F.filter(f"pii {k}", apart) for k in LOOSE})


def _describe(kind: str):
    """Makes the function from a candidate of a kind to its votes and features."""
    return lambda span: _described(span, kind)


def _described(span: Column, kind: str) -> Column:
    value, before = span["value"], span["before"]
    count = F.length(_digits(value))
    cue = F.when(before.rlike(CUES), 1).when(before.rlike(COUNTER_CUES), -1).otherwise(0)
    if kind == "number":
        form = F.when(count > 15, -1).when(value.rlike(r"^\(?[0-9]{2,5}\)?[ .-][0-9 .-]+$"), 1).otherwise(-1)
        known = F.when(value.rlike(PREFIXES), 1).otherwise(-1)
    else:
        form = F.when(value.rlike(r"^\S+ \S+ \S+$"), 1).otherwise(0)
        known = F.when(value.rlike(GIVEN_NAMES), 1).otherwise(0)
    shape = F.when(value.rlike("[().-]"), "marks").when(value.contains(" "), "spaces").otherwise("plain")
    return F.struct(
        F.lit(kind).alias("kind"), F.least(F.length(value), F.lit(24)).cast("string").alias("length"),
        cue.cast("string").alias("cue"), shape.alias("shape"),
        form.alias("format"), known.alias("gazetteer"), cue.alias("context"))


def learn_labelers(votes: DataFrame, rounds: int = 10) -> tuple[Column, dict]:
    """Estimate from votes alone how likely a candidate is personal data.

    ``votes`` has a column for each labeler and ``n``, the candidates with these votes. A
    candidate is personal data or not, and each labeler votes by chances that depend on it
    alone. Expectation-maximisation starts from labelers that are right more often than not.
    Returns the probability as an expression over the votes, and the chances.
    """
    chance = {(labeler, vote, real): {1: 0.5, 0: 0.3, -1: 0.2}[vote if real else -vote]
              for labeler in LABELERS for vote in VOTES for real in (True, False)}
    prior = 0.5
    for _ in range(rounds):
        probability = _posterior(prior, chance)
        sums = votes.agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * probability).alias("real"),
            *[F.sum(F.when(F.col(name) == vote, F.col("n") * (probability if real else 1 - probability))
                    .otherwise(0.0)).alias(f"{name} {vote} {real}") for name, vote, real in chance]).first()
        if not sums["n"]:
            break
        prior = min(max(sums["real"] / sums["n"], 0.001), 0.999)
        size = {True: sums["real"], False: sums["n"] - sums["real"]}
        # As if each labeler had cast ten more votes by its first chances.
        chance = {(name, vote, real): (sums[f"{name} {vote} {real}"]
                                       + 10 * {1: 0.5, 0: 0.3, -1: 0.2}[vote if real else -vote])
                  / (size[real] + 10) for name, vote, real in chance}
    return _posterior(prior, chance), chance


def _posterior(prior: float, chance: dict) -> Column:
    odds = F.lit(math.log(prior / (1 - prior)))
    for name in LABELERS:
        for vote in VOTES:
            weight = math.log(chance[name, vote, True] / chance[name, vote, False])
            odds = odds + F.when(F.col(name) == vote, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def train_classifier(votes: DataFrame, probability: Column) -> dict[tuple[str, str], float]:
    """Log odds for each value of each feature, from candidates weighted by ``probability``."""
    weighted = votes.select("n", probability.alias("real"), F.explode(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("f"))
    rows = (weighted.groupBy("f.feature", "f.value")
            .agg(F.sum(F.col("n") * F.col("real")).alias("real"), F.sum("n").alias("n")).collect())
    real = sum(r["real"] for r in rows) / len(FEATURES)
    other = sum(r["n"] for r in rows) / len(FEATURES) - real
    weights = {(r["feature"], r["value"]): math.log((r["real"] + 1) / (real + 2))
               - math.log((r["n"] - r["real"] + 1) / (other + 2)) for r in rows}
    weights["prior", ""] = math.log((real + 1) / (other + 1))
    return weights


def find_personal_data(docs: DataFrame, text_col: str = "text", least: float = 0.9) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start and end of every span found in a text.

    Positions count characters from 0, the end is exclusive. Spans are ordered by kind (the
    strict ones, then numbers and names) and start. Strict spans of different kinds may
    overlap; a loose one is reported if it overlaps none and the classifier gives it at least
    the probability ``least``. A null or empty text has none.
    """
    only_text = _candidates(docs.select(F.col(text_col).alias("text")), "text")
    described = F.concat(*[F.transform(f"pii {k}", _describe(k)) for k in LOOSE])
    votes = store(only_text.select(F.explode(described).alias("c")).select("c.*")
                  .groupBy(*FEATURES, *LABELERS).agg(F.count("*").alias("n")), "votes")
    probability, _ = learn_labelers(votes)
    weights = train_classifier(votes, probability)

    def likely(span: Column, kind: str) -> Column:
        features = _described(span, kind)
        scores = [F.when(features[f] == value, weight).otherwise(0.0)
                  for (f, value), weight in sorted(weights.items()) if f != "prior"]
        odds = reduce(lambda a, b: a + b, scores, F.lit(weights["prior", ""]))
        return odds >= math.log(least / (1 - least))

    def named(kind: str) -> Column:
        spans = F.col(f"`pii {kind}`")
        if kind in LOOSE:
            spans = F.filter(spans, lambda s: likely(s, kind))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))

    kept = [c for c in docs.columns if c.lower() != "personal_data"]
    return _candidates(docs.select(*kept), text_col).select(
        *kept, F.concat(*[named(k) for k in (*STRICT, *LOOSE)]).alias("personal_data"))
