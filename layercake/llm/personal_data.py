"""Find personal data and credentials in texts with DataFrame expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns and
checks. Credentials have no fixed form, so they are learned without labelled examples. Every
long run of letters and digits is a candidate, and several labelers vote on it or abstain: its
format (regular expressions), a gazetteer of words that announce a credential, the characters
around it, and its mix of letters and digits. Expectation-maximisation estimates from the
corpus's votes how reliable each labeler is and how likely each candidate is real. A naive
Bayes span classifier trained on those likelihoods decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive quantifiers keep matching linear and iterative on very long texts. A match starts
# where no shorter start can do, or right after the match before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Words that announce a credential.
GAZETTEER = ("password", "passwd", "pwd", "token", "secret", "credential", "api_key", "apikey")
CHUNK = 128  # matches whose spans are listed at a time
BEFORE = 24  # characters before a candidate in which they are looked for


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)
        ),
    )
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """The checks that a match must pass beyond its pattern."""
    if kind == "ip":
        return F.regexp_like(found, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    count = F.length(_digits(found))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(_digits(found))).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str, context: int = 0) -> Column:
    """Matches of a kind, in order: array of (start, kind number, end, found, before).

    Offsets are code points. They follow from the lengths of the matches and of the text
    between them, which are added up for chunks of matches first: a list that grows match by
    match would be copied each time.
    """
    pattern = PATTERNS[kind]
    shape = "array<struct<start:int,kind:int,end:int,found:string,before:string>>"
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    none = F.from_json(F.lit("[]"), shape)

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["found"]), F.lit(0))

    def chunks(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK))
        return F.transform(starts, lambda at: F.slice(pieces, at, F.lit(CHUNK)))

    def sized(chunk: Column) -> Column:
        total = F.aggregate(chunk, F.lit(0), lambda n, piece: n + length(piece))
        return F.struct(chunk.alias("pieces"), total.alias("size"))

    def listed(parts: Column) -> Column:
        def spans(part: Column, number: Column) -> Column:
            before = F.slice(parts, F.lit(1), number)
            at = F.aggregate(before, F.lit(0), lambda n, other: n + other["size"])
            zero = F.struct(at.alias("at"), none.alias("spans"))
            return F.aggregate(part["pieces"], zero, add, lambda state: state["spans"])

        return F.flatten(F.transform(parts, spans))

    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """use(value), with the value worked out once."""
        return F.transform(F.array(value), use)[0]

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            piece["found"].alias("found"),
            (F.right(piece["gap"], F.lit(context)) if context else F.lit("")).alias("before"),
        )
        more = F.when(piece["found"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))
        )
        return F.struct(end.alias("at"), more.cast(shape).alias("spans"))

    mark = "@" if kind == "email" else "+" if kind == "phone" else None
    possible = F.contains(text, F.lit(mark)) if mark else F.regexp_like(text, F.lit("[0-9]"))
    parts = bound(pieces, lambda p: F.transform(chunks(p), sized))
    found = bound(parts, listed)
    return F.when(possible, F.filter(found, lambda s: _valid(kind, s["found"]))).otherwise(none)


def _share(found: Column, letters: str) -> Column:
    """Fifths of a string that are of a character class, 0 to 5."""
    return F.floor(5 * F.length(F.regexp_replace(found, f"[^{letters}]", "")) / F.length(found))


def _votes(span: Column) -> Column:
    """The labelers' votes on a candidate as one string: y, n, or - for no opinion."""
    found, before = span["found"], F.lower(span["before"])
    letters, digits = F.regexp_like(found, F.lit("[A-Za-z]")), F.regexp_like(found, F.lit("[0-9]"))
    keyed = F.regexp_like(found, F.lit("^(?:[A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{16,}|[0-9A-F]{16,})$"))
    named = F.regexp_like(before, F.lit("|".join(GAZETTEER)))
    given = F.regexp_like(before, F.lit("[=:]\\s*[\"']?$"))
    return F.concat(
        F.when(keyed & letters, "y").when(~digits, "n").otherwise("-"),
        F.when(named, "y").otherwise("-"),
        F.when(given, "y").when(F.regexp_like(before, F.lit("[a-z,.;] $")), "-").otherwise("n"),
        F.when(letters & digits, "y").otherwise("n"),
    )


def _traits(span: Column) -> Column:
    """What the span classifier looks at, as short strings."""
    found = span["found"]
    return F.array(
        F.concat(F.lit("digits"), _share(found, "0-9")),
        F.concat(F.lit("capitals"), _share(found, "A-Z")),
        F.concat(F.lit("length"), F.least(F.floor(F.length(found) / 8), F.lit(6))),
        F.concat(F.lit("votes"), F.substring(_votes(span), 2, 2)),
    )


def estimate(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """How likely a candidate with each combination of votes is real, by EM.

    Each labeler has one rate of "y" and of "n" for real candidates and one for others; votes
    are independent given the truth. Starts from the majority of votes.
    """
    real = {v: (1 + v.count("y")) / (2 + v.count("y") + v.count("n")) for v in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        share = (1 + sum(n * real[v] for v, n in counts.items())) / (2 + total)
        rates: dict[tuple, float] = defaultdict(lambda: 1.0)
        sums = {True: 3.0, False: 3.0}
        for votes, n in counts.items():
            for truth in (True, False):
                part = n * (real[votes] if truth else 1 - real[votes])
                sums[truth] += part
                for labeler, vote in enumerate(votes):
                    rates[truth, labeler, vote] += part
        for votes in counts:
            odds = log(share / (1 - share)) + sum(
                log(rates[True, i, v] / sums[True]) - log(rates[False, i, v] / sums[False])
                for i, v in enumerate(votes)
            )
            real[votes] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return real


@dataclass(frozen=True)
class SecretModel:
    prior: float
    evidence: dict[str, float]  # log odds that each trait adds


def fit(docs: DataFrame, text: str = "text") -> SecretModel:
    """Train the span classifier on all candidates of the corpus; no labels are needed.

    Only counts by votes and traits, at most a few thousand combinations, reach the driver.
    """
    spans = _spans(F.coalesce(F.col(text), F.lit("")), "secret", BEFORE)
    groups = (
        docs.select(F.explode(spans).alias("span"))
        .groupBy(_votes(F.col("span")).alias("votes"), _traits(F.col("span")).alias("traits"))
        .count().collect()
    )
    counts: dict[str, int] = defaultdict(int)
    for g in groups:
        counts[g["votes"]] += g["count"]
    real = estimate(counts)
    yes: dict[str, float] = defaultdict(lambda: 0.5)
    no: dict[str, float] = defaultdict(lambda: 0.5)
    sums = [1.0, 1.0]
    for g in groups:
        part = g["count"] * real[g["votes"]]
        sums[0], sums[1] = sums[0] + part, sums[1] + g["count"] - part
        for trait in g["traits"]:
            yes[trait] += part
            no[trait] += g["count"] - part
    evidence = {t: log(yes[t] / sums[0]) - log(no[t] / sums[1]) for t in {*yes, *no}}
    return SecretModel(log(sums[0] / sums[1]), evidence)


def find_personal_data(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add `found`: all spans of each text as (start, kind, end), by start, then kind.

    `kind` indexes KINDS. Offsets are code points, the end exclusive. Spans of one kind don't
    overlap; those of different kinds may. Null and empty texts have none. A column named
    found is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = [_spans(whole, kind) for kind in KINDS[:-1]]
    candidates = _spans(whole, "secret", BEFORE)
    if model.evidence:
        odds = F.create_map(*[F.lit(x) for item in sorted(model.evidence.items()) for x in item])

        def is_secret(span: Column) -> Column:
            evidence = F.transform(_traits(span), lambda trait: F.coalesce(odds[trait], F.lit(0.0)))
            return F.aggregate(evidence, F.lit(model.prior), lambda a, b: a + b) > 0

        spans.append(F.filter(candidates, is_secret))
    slim = [F.transform(s, lambda x: F.struct(x["start"], x["kind"], x["end"])) for s in spans]
    return docs.withColumn("found", F.array_sort(F.concat(*slim)))
