"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

All work is done by SQL functions. ``regexp_extract_all`` gives the matches and
``split`` by the same pattern the stretches between them, so the lengths give
the places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import text_or_empty

CONTEXT_CHARS = 40
BLOCK = 200  # matches in a block


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` starts only where a run of its first characters starts (or the
    last match ended), which finds the same leftmost matches without trying
    every character of a long run.
    """

    name: str
    pattern: str
    context: str  # words that make a match more likely when they stand before it
    base_score: float
    ahead: bool = False  # the pattern only looks ahead at its first group, so that a match that fails its check hides no other


_LOCAL = "A-Za-z0-9._%+-"
# Characters of an IBAN in each country that has them.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "(?:" + "|".join(rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()) + r")\b"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"mail|contact|write", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", r"card|visa|credit|pay", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|call|tel|mobile|fax", 0.6),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9])(?=({_IBAN}))", r"iban|account|bank|transfer", 0.8, ahead=True),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN without spaces passes its mod-97 check (first four characters last, A = 10 to Z = 35)."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), add) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed value passes its kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        account = F.replace(value, F.lit(" "), F.lit(""))
        return mod97_valid(account)
    return F.lit(True)


def spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind, in order: start and end in code points (end exclusive), value, score."""
    # A match of no length at the very start would not split the text, so a space goes before it.
    searched = F.concat(F.lit(" "), text) if kind.ahead else text
    matches, gaps = F.regexp_extract_all(searched, F.lit(kind.pattern), F.lit(int(kind.ahead))), F.split(searched, kind.pattern, -1)
    # The stretch before each match: its length and its last characters.
    steps = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(gaps) - 1), matches,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("context"), value.alias("value")),
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,score:double>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        near = F.when(F.lower(x["context"]).rlike(kind.context), F.lit(0.1)).otherwise(0.0)
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), (near + kind.base_score).alias("score"))
        right = confirmed(kind.name, x["value"])
        if kind.ahead:
            right &= state["last"] <= start
        found = F.when(right, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        last = F.when(right, end).otherwise(state["last"])
        return F.struct((start if kind.ahead else end).alias("at"), last.alias("last"), found.alias("found"))

    first = F.array(F.struct(F.lit(-int(kind.ahead)).alias("at"), F.lit(0).alias("last"), none.alias("found")))

    # Adding a span copies the list, so the matches go block by block, and each block starts where the one before ended.
    def joined(steps: Column) -> Column:
        def block(done: Column, number: Column) -> Column:
            before = F.element_at(done, -1)
            start = F.struct(before["at"].alias("at"), before["last"].alias("last"), none.alias("found"))
            return F.concat(done, F.array(F.aggregate(F.slice(steps, number * BLOCK + 1, F.lit(BLOCK)), start, step)))

        numbers = F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int"))
        return F.flatten(F.transform(F.aggregate(numbers, first, block), lambda b: b["found"]))

    # In an array of one, the steps are worked out once and not for each block.
    return F.when(text.rlike(kind.pattern), F.get(F.transform(F.array(steps), joined), F.lit(0))).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and one array of spans (start, end, value, score) per kind, for each row of ``docs`` (doc_id, text).

    NULL and empty texts have no spans. Repeated rows and NULL doc_ids give a row
    each; other columns are ignored.
    """
    whole = docs.select("doc_id", text_or_empty("text").alias("text"))
    return whole.select("doc_id", *(spans_of(k, F.col("text")).alias(k.name) for k in KINDS))


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans of ``kinds``, joined by commas."""

    def text(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(text, kinds)), ",")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the spans of the four base kinds, all spans as text and the highest score."""
    found = find_personal_data(docs)
    scores = F.concat(*(F.transform(k.name, lambda s: s["score"]) for k in KINDS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"),
        _listed(tuple(k.name for k in KINDS)).alias("spans"),
        F.array_max(scores).alias("top_score"),
    )
