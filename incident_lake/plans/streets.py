"""Street names brought to their usual spelling."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_lake.plans.places import STREETS, street_name

USUAL_TIMES = 10  # a spelling is usual beside one that it outnumbers so many times


def shortened(name: Column) -> Column:
    """A name whole and with each character left out: array<struct<rest, at, sign>>, at and sign null for the whole."""
    at = F.sequence(F.lit(1), F.length(name))
    less = F.transform(
        at,
        lambda i: F.struct(
            F.concat(F.left(name, i - 1), F.substr(name, i + 1)).alias("rest"), i.alias("at"), F.substr(name, i, F.lit(1)).alias("sign")
        ),
    )
    return F.concat(F.array(F.struct(name.alias("rest"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("sign"))), less)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names (street_name, occurrences) one slip apart, the second at least USUAL_TIMES as frequent.

    A slip adds, removes or replaces a character or swaps two neighbours; digits stay as they are. Names one slip
    apart are equal once a character is left out of either or both, so they meet in a join on what is left.
    """
    digits = F.regexp_replace("street_name", "[^0-9]", "").alias("digits")
    keys = names.select("street_name", "occurrences", digits, F.explode(shortened(F.col("street_name"))).alias("s"))
    rare, usual = (
        keys.select("digits", "s.rest", *(F.col(c).alias(f"{side}_{n}") for c, n in zip(("street_name", "occurrences", "s.at", "s.sign"), ("name", "n", "at", "sign"))))
        for side in ("rare", "usual")
    )
    moved = F.abs(F.col("rare_at") - F.col("usual_at"))
    slip = (
        (F.col("rare_at").isNull() != F.col("usual_at").isNull())
        | (moved == 0)
        | ((moved == 1) & (F.col("rare_sign") == F.col("usual_sign")))
    )
    pairs = rare.join(usual, ["digits", "rest"]).where(slip & (F.col("usual_n") >= USUAL_TIMES * F.col("rare_n")))
    return pairs.select("rare_name", "usual_name", "usual_n")


def merge_street_names(raw: DataFrame) -> DataFrame:
    """Each street name with its number of cells and its usual spelling.

    A misspelling leads to the most frequent similar name, the first by code point if tied, and on from there.
    Only distinct names are joined, so a street that holds a third of all crashes counts as one row.
    """
    cells = raw.select(F.explode(F.array(*(street_name(F.col(c)) for c in STREETS))).alias("street_name"))
    names = cells.where("street_name is not null").groupBy("street_name").agg(F.count("*").alias("occurrences"))
    best = F.min(F.struct((-F.col("usual_n")).alias("rank"), "usual_name"))["usual_name"].alias("next")
    onward = similar_names(names).groupBy(F.col("rare_name").alias("merged_name")).agg(best)
    merged = names.withColumn("merged_name", F.col("street_name"))
    # Every step leads to a name USUAL_TIMES as frequent, so a few steps reach the last.
    most = names.agg(F.max("occurrences")).first()[0] or 1
    for _ in range(int(log(most) / log(USUAL_TIMES) + 1e-9)):
        merged = merged.join(onward, "merged_name", "left").withColumn("merged_name", F.coalesce("next", "merged_name")).drop("next")
    return merged.select("street_name", "occurrences", "merged_name")
