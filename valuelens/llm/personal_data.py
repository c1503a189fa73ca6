"""Finding personal data: patterns propose, checksums confirm, context words weigh.

Each kind has a pattern.  Card numbers must pass the Luhn check and bank
accounts (IBAN) the mod-97 check.  Words near a span raise its score; kinds
whose pattern alone proves little count only when such a word is near.
Positions are code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.text import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` must occur in a text for the pattern to be tried.

    With ``head``, a match takes only so many characters and group 1, in a
    look-ahead, is the span: the next candidate may start within this one.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    head: int = 0


# Characters of an account number (IBAN) by country code, spaces not counted.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Candidates end at their country's length, whatever follows; those of other codes go on as far as they can."""
    sized = [f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()]
    other = f"(?!{'|'.join(IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*sized, other])})(?![A-Za-z0-9])))[A-Z0-9]{{4}}"


# Possessive quantifiers and look-behinds keep the patterns linear on very long runs
# of one character class; they match what the plain greedy patterns match.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, "mail|write to|contact|kontakt|correo|courriel",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, "ip|host|server|address|adresse|dirección"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax|anruf"),
    Kind("iban", _iban_pattern(), "", 0.8, "iban|account|bank|konto|compte|cuenta", head=4),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,128}+(?![A-Za-z0-9])", "", 0.3, "token|key|secret|password|api"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """True when a string of digits passes the Luhn check."""

    def term(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    return F.aggregate(terms, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """True when an account number without spaces leaves 1 modulo 97 (letters count 10 to 35)."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.char_length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(kind: Kind, order: int, gaps: Column, found: Column) -> Column:
    """Confirmed spans of one kind from its matches and the text between them."""
    taken = lambda value: F.lit(kind.head) if kind.head else F.char_length(value)
    near = lambda value, i: F.concat_ws(
        " ",
        F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)),
        F.substr(F.get(gaps, i + 1), F.char_length(value) - taken(value) + 1, F.lit(CONTEXT_CHARS)),
    )
    measured = F.transform(
        found,
        lambda value, i: F.struct(
            value.alias("value"), F.char_length(F.get(gaps, i)).alias("gap"), near(value, i).alias("near")
        ),
    )
    empty = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,near:string>>").alias("spans")
    )

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.char_length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), x["near"].alias("near"))
        return F.struct((start + taken(x["value"])).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(measured, empty, place, lambda done: done["spans"])
    scored = F.transform(
        F.filter(placed, lambda x: _confirmed(kind.name, x["value"])),
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(order).alias("kind_order"),
            x["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(x["near"].rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    return F.filter(scored, lambda x: x["score"] >= MIN_SCORE)


SPAN_TYPE = "array<struct<start:int,kind_order:int,end:int,kind:string,score:double>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``: an array of (start, kind_order, end, kind, score), in order.

    Spans of different kinds may overlap; those of one kind never do, unless
    two account numbers that both pass the check share characters.  Null
    or empty text has no spans.  Each input row gives one row, whatever its
    ``doc_id``; an empty table gives an empty result.
    """
    text = F.col("text")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    for kind in KINDS:
        # Most texts hold no match; they skip the split and everything after it.
        tried = F.contains(text, F.lit(kind.hint)) & text.rlike(kind.pattern) if kind.hint else text.rlike(kind.pattern)
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
        texts = texts.withColumn(f"found_{kind.name}", F.when(tried, found))
    for kind in KINDS:
        texts = texts.withColumn(
            f"gaps_{kind.name}", F.when(F.col(f"found_{kind.name}").isNotNull(), F.split(text, kind.pattern, -1))
        )
    texts = texts.drop("text")
    for order, kind in enumerate(KINDS):
        spans = _spans(kind, order, F.col(f"gaps_{kind.name}"), F.col(f"found_{kind.name}"))
        texts = texts.withColumn(f"spans_{kind.name}", F.coalesce(spans, F.array().cast(SPAN_TYPE)))
    every = F.sort_array(F.concat(*[F.col(f"spans_{k.name}") for k in KINDS]))
    return texts.select("doc_id", every.alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
