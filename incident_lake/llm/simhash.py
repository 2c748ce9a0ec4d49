"""Document fingerprints by SimHash, and the search for close ones, in built-in functions only.

A term is a word with the two that follow it. Each occurrence votes with the bits of the term's hash, one for a
set bit and one against for a clear one, so a term weighs as much as it occurs; the sign of each sum is a bit of
the fingerprint. The votes are summed as rows stream by, two counts to a 64-bit number, and one row a text is
shuffled however long the text is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
TWO_COUNTS = 0x0000000100000001
LOW_COUNT = 0xFFFFFFFF


def fingerprints(texts: DataFrame, key: str, text: str) -> DataFrame:
    """One row per distinct `key`: (key, high, low), the two halves of a 128-bit fingerprint.

    Equal texts get equal fingerprints. Rows that share a key vote together. A null text, an empty one and one
    of white space alone have no term and share one fingerprint.
    """
    words = texts.select(F.col(key).alias("key"), F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "").alias("w"))
    later = [F.slice("w", start, F.greatest(F.size("w"), F.lit(1))).alias(name) for start, name in ((2, "b"), (3, "c"))]
    terms = words.select("key", F.inline_outer(F.arrays_zip(F.col("w").alias("a"), *later)))
    hashes = terms.select("key", F.xxhash64("a", "b", "c").alias("high"), F.xxhash64("c", "a", "b").alias("low"))
    votes = [
        F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(TWO_COUNTS))).alias(f"{half}{i}")
        for half in ("high", "low")
        for i in range(32)
    ]
    sums = hashes.groupBy("key").agg(F.count("*").alias("n"), *votes)

    def signs(half: str) -> Column:
        bits = []
        for i in range(32):
            low = F.col(f"{half}{i}").bitwiseAND(F.lit(LOW_COUNT))
            high = F.shiftrightunsigned(f"{half}{i}", 32)
            bits += [F.when(2 * count > F.col("n"), F.lit(1 << at)).otherwise(F.lit(0)) for count, at in ((low, i), (high, i + 32)) if at < 63]
        bits.append(F.when(2 * F.shiftrightunsigned(f"{half}31", 32) > F.col("n"), F.lit(-(1 << 63))).otherwise(F.lit(0)))
        return reduce(Column.bitwiseOR, bits)

    return sums.select(F.col("key").alias(key), signs("high").alias("high"), signs("low").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (high, low))))


def differing_bits(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for those of unrelated texts."""
    return 1 - differing_bits(high, low, other_high, other_low) / 128


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of a query's and a stored fingerprint that differ in at most `radius` bits, and by how many.

    Both tables have columns high and low; the result has query_high, query_low, high, low and n_bits, once for
    each pair of distinct fingerprints. The bits are cut into radius + 1 blocks, of which close fingerprints share
    at least one: table i holds the fingerprints with block i in front, and is looked up by that block. A pair
    comes from the first table that has it.
    """
    blocks = min(radius + 1, 128)
    cuts = [128 * i // blocks for i in range(blocks + 1)]
    whole = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    halves = [[half - (1 << 64) if half >> 63 else half for half in (mask >> 64, mask & (1 << 64) - 1)] for mask in whole]

    def block(i: int, high: Column, low: Column) -> Column:
        return F.struct(*(x.bitwiseAND(F.lit(mask)) for x, mask in zip((high, low), halves[i])))

    def tables(frame: DataFrame) -> DataFrame:
        fronts = F.array(*(F.xxhash64(block(i, F.col("high"), F.col("low"))) for i in range(blocks)))
        return frame.select("high", "low").distinct().select("high", "low", F.posexplode(fronts).alias("table", "front"))

    asked = tables(queries).toDF("query_high", "query_low", "query_table", "query_front")
    n_bits = differing_bits(F.col("query_high"), F.col("query_low"), F.col("high"), F.col("low"))
    found = (F.col("query_table") == F.col("table")) & (F.col("query_front") == F.col("front")) & (n_bits <= radius)
    for i in range(blocks - 1):
        met = block(i, F.col("query_high"), F.col("query_low")) == block(i, F.col("high"), F.col("low"))
        found &= (F.col("table") <= i) | ~met
    return asked.join(tables(prints), found).select("query_high", "query_low", "high", "low", n_bits.alias("n_bits"))
