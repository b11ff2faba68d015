"""Personal data in texts: exact patterns, and a span classifier learned without labelled spans.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns and checks of
their own.  Other spans that may identify someone or open an account (keys, tokens, grouped
numbers) are candidates on which three labelers vote: a regex for known formats, a gazetteer of
words that announce such data, and the signs around the span.  None of them is reliable.  An
expectation-maximisation over how often each combination of votes occurs in the whole corpus
estimates how reliable each one is, and so how likely each combination marks personal data.
These likelihoods train a classifier on the spans' shape and surroundings.

Everything that touches texts is column expressions.  Only counts of vote and shape
combinations, of which there are at most 3 * 3 * 3 * 36, come to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = "A-Za-z0-9._%+-"
#: Possessive, and starting only where a run starts, so that long runs take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
#: What a text must hold for a pattern to be tried at all.
HINTS = {"email": r"@[A-Za-z0-9-]+\.", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "secret", "number"]

CANDIDATE = r"(?<![A-Za-z0-9])(?:[A-Za-z0-9_]{12,}+|[0-9]++(?:[ .-][0-9]++){2,}+)"
KNOWN_FORMAT = (
    r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk_|pk_|xox)[A-Za-z0-9_]{12,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})$"
)
ANNOUNCES = r"(?i)\b(?:token|key|secret|password|passwd|pwd|credential|bearer|ssn|social security|phone|tel|mobile|fax|iban|account|passport|tax id)\W{0,6}$"
EM_STEPS = 50


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the check that payment cards do."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def small(part: Column) -> Column:
    value = F.ltrim(part, F.lit("0"))
    return (F.length(value) < 3) | ((F.length(value) == 3) & (value <= "255"))


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), small),
    "card": lambda m: F.length(digits(m)).between(12, 19) & luhn(digits(m)),
    "phone": lambda m: F.length(digits(m)).between(9, 15),
}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once even where lambdas inside ``use`` refer to it."""
    return F.transform(F.array(value), use)[0]


def located(pattern: str, hint: str, keep: Callable[[Column], Column], more: Callable[[Column, Column, Column], list[Column]]) -> Column:
    """Matches of ``pattern`` in ``text`` that pass ``keep``, as (start, end, ...) in characters.

    Matches and the stretches between them alternate, so their lengths add up to positions.
    ``more`` makes further fields of the stretch before, the match and the stretch after.
    """
    text = F.col("text")
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = once(between, lambda b: F.zip_with(
        F.zip_with(b, F.slice(b, F.lit(2), F.size(b)), lambda x, y: F.struct(x.alias("before"), y.alias("after"))),
        matches, lambda x, m: F.struct(x["before"].alias("before"), x["after"].alias("after"), m.alias("match")),
    ))

    def span(at: Column, x: Column) -> Column:
        start = at + F.length(x["before"])
        return F.struct(start.alias("start"), (start + F.length(x["match"])).alias("end"), *more(x["before"], x["match"], x["after"]))

    shape = "array<struct<start:int,end:int" + "".join(f",{n}:{t}" for n, t in FIELDS[len(more(F.lit(""), F.lit(""), F.lit("")))]) + ">>"
    empty = F.array().cast(shape)
    begin = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(so_far: Column, x: Column) -> Column:
        ends = so_far["at"] + F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0))
        found = F.when(x["match"].isNotNull() & keep(x["match"]), F.concat(so_far["found"], F.array(span(so_far["at"], x)).cast(shape))).otherwise(so_far["found"])
        return F.struct(ends.alias("at"), found.alias("found"))

    return F.when(text.rlike(hint), F.aggregate(steps, begin, step, lambda x: x["found"])).otherwise(empty)


#: Further fields of a span, by their number.
FIELDS = {0: [], 2: [("kind", "string"), ("traits", "string")]}


def traits(before: Column, match: Column, after: Column) -> list[Column]:
    """A candidate's kind, and its votes and shape as letters.

    Three votes (y, n or - for none) come first: format, gazetteer, signs around.  Then come
    length, share of digits, case and the sign before.
    """
    last, share = F.right(before, F.lit(1)), F.length(digits(match)) / F.length(match)
    cases = F.when(match.rlike("[a-z]") & match.rlike("[A-Z]"), "m").when(match.rlike("[A-Za-z]"), "s").otherwise("d")
    quoted = last.rlike("[\"'=:]") & F.left(after, F.lit(1)).rlike("^[\"';,]?$|^\\s")
    return [
        F.when(match.rlike("[A-Za-z]"), "secret").otherwise("number").alias("kind"),
        F.concat(
            F.when(match.rlike(KNOWN_FORMAT), "y").otherwise("n"),
            F.when(F.right(before, F.lit(40)).rlike(ANNOUNCES), "y").otherwise("-"),
            F.when(quoted, "y").when(last.rlike(r"^\s?$"), "n").otherwise("-"),
            F.when(F.length(match) < 20, "a").when(F.length(match) < 32, "b").otherwise("c"),
            F.when(share < 0.2, "a").when(share < 0.9, "b").otherwise("c"),
            cases,
            F.when(last.rlike("[\"'=:]"), "q").otherwise("o"),
        ).alias("traits"),
    ]


def candidates(base: Column) -> Column:
    """Spans to classify: long runs of letters and digits, and grouped numbers, outside the exact ones."""
    mixed = lambda m: m.rlike("[0-9]") & (F.length(digits(m)) >= 4)
    both = F.struct(base.alias("base"), located(CANDIDATE, r"[0-9]", mixed, traits).alias("found"))
    return once(both, lambda x: F.filter(x["found"], lambda c: ~F.exists(x["base"], lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))


def estimate_votes(counts: dict[str, int]) -> dict[str, float]:
    """How likely each combination of votes marks personal data: expectation-maximisation.

    Starts from labelers that are right four times in five; an abstention tells nothing.
    """
    prior, hit, false = 0.5, [0.8] * 3, [0.2] * 3

    def likely(votes: str) -> float:
        yes, no = prior, 1 - prior
        for k, v in enumerate(votes):
            if v != "-":
                yes *= hit[k] if v == "y" else 1 - hit[k]
                no *= false[k] if v == "y" else 1 - false[k]
        return yes / (yes + no)

    for _ in range(EM_STEPS):
        known = {v: likely(v) for v in counts}
        total = sum(counts.values())
        prior = (sum(n * known[v] for v, n in counts.items()) + 1) / (total + 2)
        for k in range(3):
            voted = {v: n for v, n in counts.items() if v[k] != "-"}
            hit[k] = (sum(n * known[v] for v, n in voted.items() if v[k] == "y") + 4) / (sum(n * known[v] for v, n in voted.items()) + 5)
            false[k] = (sum(n * (1 - known[v]) for v, n in voted.items() if v[k] == "y") + 1) / (sum(n * (1 - known[v]) for v, n in voted.items()) + 5)
    return {v: likely(v) for v in counts}


def train_spans(counts: dict[str, int]) -> set[str]:
    """The traits that mark personal data: naive Bayes over shape and signs, trained on the votes' likelihoods."""
    votes: dict[str, int] = defaultdict(int)
    for t, n in counts.items():
        votes[t[:3]] += n
    likely = estimate_votes(votes)
    seen = [defaultdict(float), defaultdict(float)]
    totals = [1.0, 1.0]
    for t, n in counts.items():
        for side, weight in enumerate((n * (1 - likely[t[:3]]), n * likely[t[:3]])):
            totals[side] += weight
            for k, value in enumerate(t[3:]):
                seen[side][k, value] += weight

    def odds(t: str) -> float:
        shape = sum(math.log((seen[1][k, v] + 0.5) / (totals[1] + 1)) - math.log((seen[0][k, v] + 0.5) / (totals[0] + 1)) for k, v in enumerate(t[3:]))
        return math.log(totals[1] / totals[0]) + shape

    return {t for t in counts if odds(t) > 0 and likely[t[:3]] > 0.5}


def numbered(spans: Column, kind_no: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind_no.alias("kind_no"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, kind_no, end) by start, one row for each row.

    ``base`` holds the exact kinds, ``spans`` also what the classifier adds.  Positions count
    characters, ends exclusive; kind_no indexes KINDS.  A missing text holds nothing.
    """
    kinds = [numbered(located(p, HINTS[kind], CHECKS[kind], lambda *_: []), F.lit(KINDS.index(kind))) for kind, p in PATTERNS.items()]
    based = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("base", F.array_sort(F.concat(*kinds)))
    counted = based.select(F.explode(candidates(F.col("base"))["traits"]).alias("traits")).groupBy("traits").count()
    accepted = sorted(train_spans({r["traits"]: r["count"] for r in counted.collect()}))
    more = F.transform(
        F.filter(candidates(F.col("base")), lambda c: c["traits"].isin(accepted)),
        lambda c: F.struct(c["start"].alias("start"), F.when(c["kind"] == "secret", KINDS.index("secret")).otherwise(KINDS.index("number")).alias("kind_no"), c["end"].alias("end")),
    )
    return based.withColumn("spans", F.array_sort(F.concat("base", more)) if accepted else F.col("base"))


def spelled(spans: str) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind_no"]], s["start"], s["end"])), ",")


def count_kind(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")
