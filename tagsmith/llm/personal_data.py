"""Spans of personal data: patterns propose, checksums confirm, nearby words adjust the score.

Every kind has a pattern, an optional validator and words that make it
likelier when they stand close by.  Card numbers pass the Luhn check and bank
accounts the mod-97 check.  Kinds in ``ALWAYS`` are kept whenever they are
valid; the others need a score of ``KEEP``, which some only reach next to a
context word.

All work is done by Spark's own functions.  A pattern's matches and the text
between them (the split by the same pattern) give the positions, so no text is
searched a second time.  Repetitions that cannot give back characters are
possessive and start only where a run of characters starts, which keeps the
time linear on very long runs and finds the same matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm.common import read_table

KEEP = 0.5
ALWAYS = ("email", "ip", "card", "phone")
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40


#: Characters of an account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers as long as their country has them, so that no word after one is taken in; any length for other countries."""
    def rest(length: int) -> str:
        groups, more = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{more}}}" if more else "")

    known = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, codes in IBAN_LENGTHS.items())
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|write|contact|schreib|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address|adresse"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|anruf|llama|appel"),
    Kind("iban", _iban_pattern(), 0.8,
         "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "ssn|social security|tax id"),
)


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, item: Column) -> Column:
        doubled = item["d"] * 2
        return total + F.when(item["i"] % 2 == 0, item["d"]).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(
        F.coalesce(c.try_cast("int"), F.lit(0)).alias("d"), i.alias("i")))
    return F.aggregate(figures, F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 when read as the mod-97 check says."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda c: F.coalesce(F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c), F.lit(0)) - 1)
    rest = F.aggregate(values, F.lit(0), lambda r, v: F.when(v < 0, r).when(v > 9, (r * 100 + v) % 97).otherwise((r * 10 + v) % 97))
    return rest == 1


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _starts(matches: Column, between: Column) -> Column:
    """Position of every match, counted in characters from 0."""
    steps = F.zip_with(between, matches, lambda gap, found: F.struct(
        F.length(gap).alias("gap"), F.length(found).alias("found")))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(
        steps, zero,
        lambda seen, s: F.struct((seen["at"] + s["gap"] + s["found"]).alias("at"),
                                 F.concat(seen["starts"], F.array(seen["at"] + s["gap"])).alias("starts")),
        lambda seen: seen["starts"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``found``, an array of spans (kind, start, end, score).

    Spans stand in the order of ``KINDS``, then by start; ``end`` is exclusive
    and both count characters.  Matches of one kind never overlap.  A null or
    empty text has no spans.  Other columns stay; one called ``found`` is replaced.
    """
    docs = docs.drop("found") if text != "found" else docs
    names = [k.name for k in KINDS]
    rest = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    matched = docs.select(*rest, whole.alias("__text"),
                          *(F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0)).alias(f"__m_{k.name}") for k in KINDS))
    parts = matched.select(*rest, *(f"__m_{n}" for n in names),
                           *(F.when(F.size(f"__m_{k.name}") > 0, F.split("__text", k.pattern, -1)).alias(f"__g_{k.name}")
                             for k in KINDS))

    def spans(kind: Kind) -> Column:
        matches, gaps = F.col(f"__m_{kind.name}"), F.col(f"__g_{kind.name}")
        n = F.size(matches)
        before, after = F.slice(gaps, F.lit(1), n), F.slice(gaps, F.lit(2), n)
        items = F.arrays_zip(matches.alias("value"), _starts(matches, before).alias("start"),
                             before.alias("before"), after.alias("after"))
        valid = F.filter(items, lambda x: _valid(kind.name, x["value"]))

        def scored(x: Column) -> Column:
            near = F.concat_ws(" ", F.right(x["before"], F.lit(CONTEXT_CHARS)), F.left(x["after"], F.lit(CONTEXT_CHARS)))
            bonus = F.when(F.lower(near).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"),
                            (x["start"] + F.length(x["value"])).alias("end"),
                            F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"))

        out = F.transform(valid, scored)
        if kind.name not in ALWAYS:
            out = F.filter(out, lambda s: s["score"] >= KEEP)
        none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
        return F.when(n > 0, out).otherwise(none)

    return parts.select(*rest, F.concat(*(spans(k) for k in KINDS)).alias("found"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone; base_sha256, a digest of
    the spans of these four kinds written as kind:start:end; spans, all spans
    written likewise; top_score, the highest score.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    base = F.filter("found", lambda s: s["kind"].isin(*ALWAYS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ALWAYS),
        F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"))
