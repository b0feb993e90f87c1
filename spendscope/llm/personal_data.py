"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Three labelers vote on every candidate span: its rule (checksum, value range or
number of digits), a gazetteer of well-known beginnings or endings, and the
text around it.  Expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is and how likely each span is real; a
naive Bayes classifier fitted to these estimates then decides about spans
whose rule fails, and about wider candidates: addresses written with "at" in
brackets, and numbers without a country code after a word such as "phone".
Spans of the plain patterns whose rule holds are always reported.  Only DataFrame
functions touch the texts; the driver sees a count for each combination of votes.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendscope.session import shared_dir

_LOCAL, _LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
#: What each kind looks like.  The patterns for e-mail addresses and cards expect
#: a text in which _MASKS has replaced dots and separators that can't be part of one.
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_LABEL}]++\.[{_LABEL}.]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][\x20\-0-9]{12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(_PATTERNS)
#: Wider candidates, each with the kind it is reported as.  They can't overlap a span of that kind's own pattern.
_WIDER = {"written email": "email", "local phone": "phone"}
_PATTERNS |= {
    "written email": rf"(?<![{_LOCAL}@])[{_LOCAL}]++\x20?[\[(]\x20?(?i:at)\x20?[\])]\x20?[{_LABEL}]++(?:\.[{_LABEL}]++){{1,8}}+(?![{_LOCAL}]*+@)",
    "local phone": r"(?<=\b(?i:phone|telephone|telefon|tel|call|mobile|fax)(?i:\x20number|\x20no)?[\x20.:]{1,3})\(?[0-9][\x20()/.0-9-]{4,20}[0-9](?![0-9])",
}
#: One character for one, so that places stay the same.  Nested repetitions would
#: exhaust the stack of Java's regular expressions on long texts.
_MASKS = {
    "email": (rf"\.(?![{_LABEL}])|(?<![{_LABEL}])\.", "%"),
    "card": (r"[\x20\-](?![0-9])|(?<![0-9])[\x20\-]", "."),
}
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Common top-level domains, private networks, card issuers' first digits, frequent calling codes.
_GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|de|fr|es|uk|eu|io)$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|33|34|44|49)",
    "written email": r"\.(?:com|org|net|edu|gov|de|fr|es|uk|eu|io)$",
    "local phone": r"^\(?0",
}
_CUES = {
    "email": r"(?i)(?:e-?mail|contact|write)\W*$",
    "ip": r"(?i)(?:ip|address|host|server)\W*$",
    "card": r"(?i)(?:card|visa|credit|payment)\W*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax)\W*$",
    "written email": r"(?i)(?:e-?mail|contact|write)\W*$",
    "local phone": r"(?i)(?:phone|telefon|tel|call|mobile|fax|number|no)\W*$",
}
_AROUND = 24
_BLOCK_SPANS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def part(place: Column) -> Column:
        digit = F.ascii(F.substr(digits, -place, F.lit(1))) - 48
        doubled = 2 * digit
        return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(places, part), F.lit(0), lambda total, x: total + x) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The rule of a kind, for a span that looks like it."""
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"),
        "card": F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
        "written email": value.rlike(r"\.[A-Za-z]{2,}$"),
        "local phone": F.length(digits).between(7, 15),
    }[kind]


def _spans(kind: str, text: Column) -> Column:
    """All spans of a kind with the labelers' votes (1 for, -1 against, 0 neither)."""
    masked = F.regexp_replace(text, *_MASKS[kind]) if kind in _MASKS else text
    found = F.regexp_extract_all(masked, F.lit(_PATTERNS[kind]), F.lit(0))
    gaps = F.split(masked, _PATTERNS[kind], -1)
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(_AROUND)).alias("before")))
    steps = F.zip_with(steps, F.slice(gaps, 2, F.size(found)), lambda step, gap: F.struct(step["value"].alias("value"), step["gap"].alias("gap"), step["before"].alias("before"), F.left(gap, F.lit(1)).alias("after")))
    fields = "start:int,end:int,value:string,before:string,after:string"
    none, no_blocks = F.array().cast(f"array<struct<{fields}>>"), F.array().cast(f"array<array<struct<{fields}>>>")

    # Appending copies an array, so spans gather in short blocks: texts with very many stay affordable.
    def place(done: Column, step: Column) -> Column:
        start = done["end"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), *[step[name].alias(name) for name in ("value", "before", "after")]))
        full = F.size(done["block"]) == _BLOCK_SPANS
        return F.struct(
            end.alias("end"),
            F.when(full, span).otherwise(F.concat(done["block"], span)).alias("block"),
            F.when(full, F.concat(done["blocks"], F.array(done["block"]))).otherwise(done["blocks"]).alias("blocks"),
        )

    start = F.struct(F.lit(0).alias("end"), none.alias("block"), no_blocks.alias("blocks"))
    placed = F.aggregate(steps, start, place, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["block"]))))
    if kind == "card":
        placed = F.filter(placed, lambda s: F.length(_digits(s["value"])).between(13, 19))

    def vote(span: Column) -> Column:
        before, after = span["before"], span["after"]
        around = F.when(before.rlike(_CUES[kind]), 1).when(before.rlike(r"[\p{L}\p{N}]$") | after.rlike(r"^[\p{L}\p{N}]"), -1).otherwise(0)
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.when(_holds(kind, span["value"]), 1).otherwise(-1).alias("rule"),
            F.when(span["value"].rlike(_GAZETTEER[kind]), 1).otherwise(0).alias("known"),
            around.alias("around"),
            F.least(F.length(span["value"]), F.lit(40)).alias("length"),
        )

    return F.transform(placed, vote)


_VOTES = ("rule", "known", "around")


def estimate(counts: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """How likely a span with given votes is real, by expectation-maximisation over all spans of a kind.

    Starts from the balance of votes, the rule's counting three times.  Each labeler's votes are taken as
    independent of the others' for real spans, and for false ones.
    """
    real = {votes: 1 / (1 + math.exp(-2 * (2 * votes[0] + sum(votes)))) for votes, _ in counts}
    total = sum(n for _, n in counts)
    for _ in range(rounds):
        share = (1 + sum(real[v] * n for v, n in counts)) / (2 + total)
        chance: list[dict[int, list[float]]] = []
        for place in range(len(_VOTES)):
            seen = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
            for votes, n in counts:
                seen[votes[place]][0] += real[votes] * n
                seen[votes[place]][1] += (1 - real[votes]) * n
            sums = [sum(x[k] for x in seen.values()) for k in (0, 1)]
            chance.append({vote: [x[k] / sums[k] for k in (0, 1)] for vote, x in seen.items()})
        for votes, _ in counts:
            odds = share / (1 - share) * math.prod(c[v][0] / c[v][1] for c, v in zip(chance, votes))
            real[votes] = odds / (1 + odds)
    return real


def accepted(rows: list[Row]) -> list[tuple]:
    """Which combinations of kind, votes and length a naive Bayes classifier takes for real.

    ``rows`` count the spans of each combination.  The classifier learns from
    the estimated labels which votes and lengths real spans have.
    """
    by_kind: dict[str, list[Row]] = defaultdict(list)
    for row in rows:
        by_kind[row.kind].append(row)
    good = []
    for kind, own in by_kind.items():
        counts: dict[tuple[int, ...], int] = defaultdict(int)
        for row in own:
            counts[tuple(row[v] for v in _VOTES)] += row["count"]
        real = estimate(list(counts.items()))
        names, soft = (*_VOTES, "length"), defaultdict(lambda: [1.0, 1.0])
        for row in own:
            chance = real[tuple(row[v] for v in _VOTES)]
            for key in ("all", *((name, row[name]) for name in names)):
                soft[key][0] += chance * row["count"]
                soft[key][1] += (1 - chance) * row["count"]
        prior = math.log(soft["all"][0] / soft["all"][1])
        for row in own:
            score = prior + sum(math.log(soft[name, row[name]][0] / soft[name, row[name]][1]) - prior for name in names)
            if score > 0:
                good.append((kind, *(row[name] for name in names)))
    return good


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data found in each text: the id and ``spans``.

    A span has ``kind`` (email, ip, card, phone), ``start`` and ``end`` (code
    points, end exclusive) and ``base``, true where the kind's rule holds and
    false where only the classifier took it for real.  Spans are ordered by
    kind as listed, then by start, and don't overlap within a kind.  Null and
    empty texts have none.  Rows are judged one by one.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,rule:int,known:int,around:int,length:int>>")
    number = text.rlike("[0-9]")
    worth = {"email": F.contains(text, F.lit("@")), "ip": number, "card": number, "phone": F.contains(text, F.lit("+"))}
    worth |= {"written email": text.rlike(r"(?i)[\[(]\x20?at\x20?[\])]"), "local phone": text.rlike(r"(?i)(?:phone|telefon|tel|call|mobile|fax)[a-z\x20.:]{1,10}\(?[0-9]")}
    spans = F.concat(*[F.when(worth[kind], _spans(kind, text)).otherwise(nothing) for kind in _PATTERNS])
    found = docs.select(id_col, spans.alias("_spans")).checkpoint()

    key = ("kind", *_VOTES, "length")
    counts = found.select(F.inline("_spans")).groupBy(*key).count().collect()
    good = [":".join(map(str, x)) for x in accepted(counts)]
    spell = lambda s: F.concat_ws(":", *[s[name].cast("string") for name in key])
    base = lambda s: (s["rule"] == 1) & s["kind"].isin(*KINDS)
    kept = F.filter("_spans", lambda s: base(s) | F.array_contains(F.lit(good).cast("array<string>"), spell(s)))

    def shown(kind: str) -> Column:
        names = [kind, *(wider for wider, of in _WIDER.items() if of == kind)]
        own = F.filter(kept, lambda s: s["kind"].isin(*names))
        return F.array_sort(F.transform(own, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), base(s).alias("base"))))

    return found.select(id_col, F.concat(*map(shown, KINDS)).alias("spans"))
