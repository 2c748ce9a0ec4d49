"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is built-in column functions. Patterns use possessive repetition and start a match only where a run of
their characters starts, so that long runs of digits or letters cost no more than their length.

A null text has no spans. Places are counted in characters from 0; ends are exclusive. Spans of one kind never
overlap, those of different kinds can.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEARBY = 40  # characters on each side that are searched for context words
CONTEXT_BONUS = 0.35
MIN_SCORE = 0.5  # spans of the kinds that need evidence; others stay whatever their score


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text end in the right check digit: from the right, every second one counts double."""

    def worth(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return total(F.transform(F.split(F.reverse(digits_of(value)), ""), worth)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four signs moved to the end and A read as 10."""
    signs = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(signs, F.lit(5)), F.left(signs, F.lit(4))), "")

    def read_on(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + F.ascii(sign) - 48) % 97

    return F.aggregate(moved, F.lit(0), read_on) == 1


def has_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits_of(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str  # words that make a span likelier when they stand near it
    needs_evidence: bool = False


SMALL_NUMBER = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"

KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.8,
        "e-?mail|mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$"),
        0.5,
        "ip|address|host|server|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.when(has_digits(12, 19)(value), passes_luhn(value)).otherwise(False),
        0.6,
        "card|credit|debit|visa|mastercard|amex|payment",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), 0.6, "phone|tel|telephone|call|mobile|cell|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod97,
        0.6,
        "iban|account|bank|transfer",
        needs_evidence=True,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9]|\+[0-9]{1,3}[\x20.-]?\(?)\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[.-][0-9]{4}(?![0-9])",
        lambda value: F.lit(True),
        0.3,
        "phone|tel|telephone|call|mobile|cell|fax",
        needs_evidence=True,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|national id|tax id",
        needs_evidence=True,
    ),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def sums_before(numbers: Column) -> Column:
    """For each number the sum of those before it.

    Whole blocks are summed first, so that a text with very many matches doesn't cost the square of their number.
    """
    side = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def with_blocks(blocks: Column) -> Column:
        def before(_: Column, i: Column) -> Column:
            block = F.floor(i / side).cast("int")
            return total(F.slice(blocks, F.lit(1), block)) + total(F.slice(numbers, block * side + 1, i - block * side))

        return F.transform(numbers, before)

    return bind(F.transform(F.sequence(F.lit(0), side - 1), lambda b: total(F.slice(numbers, b * side + 1, side))), with_blocks)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind as array<struct<start, rank, end, kind, score>>."""

    def locate(matches: Column) -> Column:
        # What stands between the matches gives both their places and the words near them.
        between = F.split(text, kind.pattern, -1)
        return F.when(F.size(matches) > 0, bind(between, lambda parts: place(matches, parts)))

    def place(matches: Column, parts: Column) -> Column:
        steps = F.zip_with(matches, F.slice(parts, F.lit(1), F.size(matches)), lambda m, p: F.length(m) + F.length(p))

        def span(match: Column, i: Column, before: Column) -> Column:
            near = F.concat_ws(" ", F.right(parts[i], F.lit(NEARBY)), F.left(parts[i + 1], F.lit(NEARBY)))
            bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.context})\b"), CONTEXT_BONUS).otherwise(0.0)
            start = before[i] + F.length(parts[i])
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                (start + F.length(match)).alias("end"),
                F.lit(kind.name).alias("kind"),
                F.when(kind.confirms(match), F.lit(kind.score) + bonus).alias("score"),
            )

        spans = bind(bind(steps, sums_before), lambda before: F.transform(matches, lambda m, i: span(m, i, before)))
        return F.filter(spans, lambda s: s["score"] >= (MIN_SCORE if kind.needs_evidence else 0.0))

    return bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), locate)


def personal_data(text: Column) -> Column:
    """All spans of a text by start, then in the order of KINDS: array<struct<start, rank, end, kind, score>>."""
    found = F.array(*(spans_of(text, kind, rank) for rank, kind in enumerate(KINDS)))
    return F.coalesce(F.sort_array(F.flatten(F.filter(found, lambda x: x.isNotNull()))), F.array())


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and `spans`. Rows with equal or null ids are kept apart."""
    # A generator keeps later uses of the spans from searching the text anew.
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.array(personal_data(F.col(text)))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: a number for each common kind, and all spans."""
    found = find_personal_data(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number_of, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
