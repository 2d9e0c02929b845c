"""Personal data in texts: exact patterns, and identifiers found by weak supervision.

E-mail addresses, network addresses, card and phone numbers follow patterns. Other identifiers
(access tokens, account or document numbers) do not: here any word of letters and digits may be
one. Three labelers vote on each such word: its form, a gazetteer of field names before it, and the
punctuation of its context. None is reliable. Expectation-maximisation estimates from their
agreement over the whole corpus how far each can be trusted, and a classifier of spans is trained
on the resulting probabilities. All that these steps need are counts by pattern of votes and form,
a table whose size does not depend on the corpus.

Numbers and identifiers written in groups are candidates too, with labelers of their own. Most numbers in a
corpus are harmless, so what their labelers were taken for at first counts as much as all votes seen, a
labeler without an opinion says nothing, and the share of personal numbers is given rather than estimated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "identifier")
SPAN = "struct<start:int,end:int,kind:string>"
_MARK = "\x01"
# The possessive forms match what the plain ones do and read each text once.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?=[0-9](?:[\x20-]?[0-9]){13})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IP = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
_WORD = "[A-Za-z0-9_-]"
CANDIDATE = (rf"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]){_WORD}{{8,}}+(?![@.]{_WORD})")
# Field names that stand before identifiers.
FIELDS = ("token", "key", "apikey", "secret", "password", "passwort", "passwd", "pwd", "auth", "bearer",
          "credential", "session", "cookie", "account", "konto", "cuenta", "compte", "iban", "ssn", "passport",
          "pasaporte", "passeport", "reisepass", "license", "licence", "id", "uid", "login", "user")
# Digits in one or more groups, and account numbers written in groups of four.
NUMBER = (r"(?<![\p{L}0-9_.%+@/-])(?<!\+[0-9]{1,3}\x20)(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?"
          r"|\(?[0-9](?:[\x20./()-]{0,2}[0-9]){6,29})(?![\p{L}0-9_@%-]|\.[\p{L}0-9_@])")
NUMBER_FIELDS = (*FIELDS, "phone", "telephone", "tel", "mobile", "cell", "fax", "telefon", "handy", "mobil",
                 "téléphone", "portable", "teléfono", "móvil", "kontonummer", "telefonnummer", "passnummer")
# Social security numbers, phone numbers and grouped account numbers.
_PERSONAL = (r"\A(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}"
             r"|\(?0[1-9][0-9]{1,4}\)?[\x20/-]{1,2}[0-9][0-9\x20-]{4,}|[A-Z]{2}.*)\z")
# Dates, spans of years and dotted versions.
_HARMLESS = (r"\A(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
             r"|(?:1[0-9]|20)[0-9]{2}[\x20/-]+(?:1[0-9]|20)[0-9]{2}|[0-9]+(?:\.[0-9]+){3,})\z")
_CONTEXT = 24  # characters before a word that the labelers see


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def found(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value, before), in code points. ``before`` is the
    end of the text between the last match and this one.

    A match starts where the parts before it end. Their lengths are added up in blocks, because adding
    matches to an array one by one copies it each time."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)

    def listed(parts: Column, sizes: Column, width: Column, starts: Column) -> Column:
        def match(i: Column) -> Column:
            block = F.floor(i / width).cast("int")
            start = F.get(starts, block) + _total(F.slice(sizes, block * width + 1, i - block * width))
            return _with(start, lambda at: F.struct(
                at.alias("start"), (at + F.get(sizes, i)).alias("end"), F.get(parts, i).alias("value"),
                F.right(F.get(parts, i - 1), F.lit(_CONTEXT)).alias("before")))

        # Every second part is a match.
        return F.transform(F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1), match)

    def placed(parts: Column, sizes: Column, width: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / width).cast("int"))
        sums = F.transform(blocks, lambda b: _total(F.slice(sizes, b * width + 1, width)))
        starts = _with(sums, lambda s: F.transform(s, lambda _, b: _total(F.slice(s, F.lit(1), b))))
        return _with(starts, lambda starts: listed(parts, sizes, width, starts))

    matches = _with(parts, lambda p: _with(F.transform(p, F.char_length), lambda sizes: _with(
        F.ceil(F.sqrt(F.size(sizes))).cast("int"), lambda width: placed(p, sizes, width))))
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>"))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        doubled = d * 2 - F.when(d > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.char_length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """The valid matches of one kind as (start, end, kind)."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    valid = F.filter(found(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                  F.lit(kind).alias("kind")))
    return F.when(needs, spans).otherwise(F.array()).cast(f"array<{SPAN}>")


def _candidates(text: Column, pattern: str = CANDIDATE) -> Column:
    return F.when(text.rlike("[0-9]"), found(text, pattern)).otherwise(F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>"))


def _signature(m: Column) -> Column:
    """Votes of the three labelers (2 yes, 0 no, 1 none) and the form of a candidate, as text."""
    value, before = m["value"], F.lower(m["before"])
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    size = F.char_length(value)
    form = F.when(value.rlike(r"\A(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})\z")
                  | ((size >= 20) & (digits * 5 >= size)), "2").when(value.rlike(r"\A[a-z]+[0-9]{1,4}\z"), "0").otherwise("1")
    name = F.regexp_extract(before, r"([\p{L}]+)[^\p{L}]*\z", 1)
    gazetteer = F.when(name.isin(*FIELDS), "2").when(name == "", "1").otherwise("0")
    context = F.when(before.rlike(r"""[=:]\s*["']?\z"""), "2").when(before.rlike(r"\p{L}\s\z"), "0").otherwise("1")
    return F.concat(form, gazetteer, context, F.when(size >= 24, "L").when(size >= 14, "M").otherwise("S"),
                    F.when(digits * 2 >= size, "D").otherwise("d"))


def _number_signature(m: Column) -> Column:
    """Votes of the three labelers on a number or grouped identifier, after a mark for its sort."""
    value, before = m["value"], F.lower(m["before"])
    numbered = r"(?:number|no|nr|num|nummer|número|numéro)"
    name = F.regexp_extract(before, rf"([\p{{L}}]+)(?:[^\p{{L}}]+{numbered})?[^\p{{L}}]*\z", 1)
    form = F.when(value.rlike(_HARMLESS), "0").when(value.rlike(_PERSONAL), "2").otherwise("1")
    gazetteer = F.when(name.isin(*NUMBER_FIELDS), "2").when(name == "", "1").otherwise("0")
    context = F.when(before.rlike(rf"(?:[=:#]|(?<!\p{{L}}){numbered}\.?)\s*\z"), "2").when(
        before.rlike(r"\p{L}\s\z"), "0").otherwise("1")
    return F.concat(F.lit("#"), form, gazetteer, context)


# How often a labeler votes yes (2), nothing (1) or no (0) on an identifier and on anything else, at first.
Votes = tuple[dict[str, float], dict[str, float]]
WORD_VOTES: list[Votes] = [({"2": .7, "1": .2, "0": .1}, {"2": .1, "1": .2, "0": .7})] * 3
NUMBER_VOTES: list[Votes] = [({"2": .8, "1": .19, "0": .01}, {"2": .01, "1": .59, "0": .4}),
                             ({"2": .6, "1": .1, "0": .3}, {"2": .01, "1": .2, "0": .79}),
                             ({"2": .5, "1": .1, "0": .4}, {"2": .15, "1": .15, "0": .7})]


def estimate(counts: dict[str, int], first: list[Votes] = WORD_VOTES, seen_before: float = 10,
             share: float | None = None, silent: str = "", rounds: int = 50) -> dict[str, float]:
    """The probability that a candidate with a given signature is an identifier, by EM over two
    classes in which the labelers vote independently. ``first`` says how each labeler votes at first, which also
    counts as ``seen_before`` votes, so that few data change little. The share of identifiers is estimated
    unless given. ``silent`` names a vote that says nothing about the class."""
    yes_share, total = share or 0.5, sum(counts.values())
    chance = [tuple(dict(c) for c in x) for x in first]
    sure: dict[str, float] = {}
    for _ in range(rounds):
        for s in counts:
            yes, no = yes_share, 1 - yes_share
            for vote, (if_yes, if_no) in zip(s, chance):
                if vote != silent:
                    yes, no = yes * if_yes[vote], no * if_no[vote]
            sure[s] = yes / (yes + no)
        if share is None:
            yes_share = (sum(n * sure[s] for s, n in counts.items()) + 5) / (total + 10)
        for i, start in enumerate(first):
            for c in (0, 1):
                votes = {v: seen_before * start[c][v] + sum(
                    n * (1 - sure[s] if c else sure[s]) for s, n in counts.items() if s[i] == v) for v in "012"}
                chance[i][c].update({v: x / sum(votes.values()) for v, x in votes.items()})
    return sure


def train(counts: dict[str, int], sure: dict[str, float], rounds: int = 500) -> set[str]:
    """The signatures that a logistic classifier of all their characters accepts; it is trained on
    the estimated probabilities, weighted by counts."""
    names = sorted({(i, v) for s in counts for i, v in enumerate(s)})
    weight = dict.fromkeys(names, 0.0)
    bias, total = 0.0, max(1, sum(counts.values()))

    def score(s: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(weight[x] for x in enumerate(s))))))

    for _ in range(rounds):
        error = {s: n * (score(s) - sure[s]) / total for s, n in counts.items()}
        bias -= 2 * sum(error.values())
        for i, v in names:
            weight[i, v] -= 2 * (sum(e for s, e in error.items() if s[i] == v) + 1e-4 * weight[i, v])
    return {s for s in counts if score(s) >= 0.5}


def personal_numbers(counts: dict[str, int]) -> set[str]:
    """The signatures of numbers to accept. Each counts once for the classifier: the many harmless numbers
    would drown the others."""
    sure = estimate(counts, NUMBER_VOTES, seen_before=max(100, sum(counts.values())), share=0.2, silent="1")
    return train(dict.fromkeys(counts, 1), sure)


def _readable(text: Column) -> Column:
    """The text without NULL and without the character that marks matches."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.contains(_MARK), F.translate(text, _MARK, "\x02")).otherwise(text)


def learn_identifiers(docs: DataFrame, text: str = "text") -> set[str]:
    """Count all candidates of the corpus by signature and return the signatures to accept."""
    rows = docs.select(_readable(F.col(text)).alias("_t")).select(F.concat(
        F.transform(_candidates(F.col("_t")), _signature),
        F.transform(_candidates(F.col("_t"), NUMBER), _number_signature)).alias("found"))
    counts = {r[0]: r[1] for r in rows.select(F.explode("found").alias("s")).groupBy("s").count().collect()}
    words = {s: n for s, n in counts.items() if s[0] != "#"}  # at most 27 x 6 signatures
    numbers = {s[1:]: n for s, n in counts.items() if s[0] == "#"}  # at most 27
    return train(words, estimate(words)) | {f"#{s}" for s in personal_numbers(numbers)}


def find_personal_data(docs: DataFrame, accepted: Iterable[str], text: str = "text",
                       out: str = "spans") -> DataFrame:
    """Add all spans (start, end, kind) of every text, by start and then in the order of KINDS.

    ``accepted`` are the signatures from ``learn_identifiers``; without any, only the exact patterns are
    found. Positions are in code points, the end exclusive. Spans of one kind don't overlap; identifiers
    overlap no other span. NULL and empty texts have no spans.
    """
    accepted = list(accepted)
    rows = docs.withColumn("_t", _readable(F.col(text)))
    rows = rows.withColumn("_base", F.concat(*[pattern_spans(F.col("_t"), k) for k in KINDS[:4]]))

    def apart(m: Column) -> Column:
        return ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))

    def spans(pattern: str, signature: Callable[[Column], Column]) -> Column:
        kept = F.filter(_candidates(F.col("_t"), pattern), lambda m: signature(m).isin(*accepted) & apart(m))
        return F.transform(kept, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(KINDS[4]).alias("kind"))).cast(f"array<{SPAN}>")

    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    learned = [spans(CANDIDATE, _signature), spans(NUMBER, _number_signature)] if accepted else []
    every = F.concat("_base", *learned)
    keyed = F.transform(every, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.withColumn(out, F.transform(F.sort_array(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).drop("_t", "_base")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans leave
    one mark, that of the first."""
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        clear = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["out"], clear, F.lit("["), s["kind"], F.lit("]")))
            .otherwise(state["out"]).alias("out"))

    masked = F.aggregate(spans, zero, step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
