"""Quality rules for web text: boilerplate lines that many documents of a host share.

Lines are normalised and hashed, and the distinct texts that hold a line are counted per host. A line
that more than a share of the host's texts hold is boilerplate, unless those texts are near copies of one
another: it is removed, and a document that loses most of its words that way is rejected. Beside it stand the usual rules on one text alone: too few words, or mostly repeated phrases.

Everything is built-in column functions. A verdict depends only on a host and a text, so results meet
the documents on those two values: repeated rows and repeated or null ids need no care. A null text
counts as empty and is rejected for having too few words; a null host is a host of its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lake.workspace import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MAX_TEXTS_PER_LINE = 10  # for hosts with few texts; for others it is the share
MAX_SHARE_PER_LINE = 0.05
MIN_KEPT_SHARE = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def split_words(text: Column) -> Column:
    """The words of a text as an array; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def normal_lines(text: Column) -> Column:
    """The lines of a text without regard to case and spacing; a line without a word is empty."""
    return F.split(without(F.lower(text), " \t\x0b\f\r"), "\n")


def measure_texts(docs: DataFrame) -> DataFrame:
    """Replace the column `_text` by the measures of that text alone.

    n_words; word_chars: characters in words; n_symbols: markup-like characters; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words in a three-word phrase that the text
    has twice or more, its first place included.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Words come out of a generator, as Spark moves filters on the measures past a plain column and would
    # then split the text anew for each word.
    words = F.explode(F.array(F.transform(split_words(F.col("_text")), lambda x: F.xxhash64(x))))
    docs = docs.withColumn("_words", words).withColumn("_lines", lines)
    n = F.size("_words")

    def mix(a: Column, b: Column) -> Column:
        return F.shiftleft(a, 1).bitwiseXOR(b)

    second, third = (F.slice("_words", k, F.greatest(n, F.lit(1))) for k in (2, 3))
    phrases = F.slice(F.zip_with(F.zip_with("_words", second, mix), third, mix), 1, F.greatest(n - 2, F.lit(0)))
    docs = docs.withColumns({"_phrases": phrases, "_bits": F.length(F.bin(n))})
    # Hash and place share one number, so that equal phrases are neighbours after a plain sort. The
    # place takes only the bits that this text needs: 50 are left for the hash at 16,000 words.
    placed = F.transform(
        "_phrases", lambda x, i: F.call_function("shiftleft", x, F.col("_bits")).bitwiseOR(i.cast("long"))
    )
    docs = docs.withColumn(
        "_placed", F.when(F.size(F.array_distinct("_phrases")) < F.size("_phrases"), F.sort_array(placed))
    )

    def twins(a: Column, b: Column) -> Column:
        same = F.call_function("shiftright", a.bitwiseXOR(b), F.col("_bits")) == 0
        place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
        first, other = a.bitwiseAND(place), b.bitwiseAND(place)
        return F.when(same, F.array(*(p + k for p in (first, other) for k in range(3))))

    pairs = F.zip_with("_placed", F.slice("_placed", 2, F.size("_placed")), twins)
    repeated = F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))
    return docs.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": F.length(without(F.col("_text"), " \t\n\x0b\f\r")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.col("_placed").isNotNull(), repeated).otherwise(0).cast("long"),
        }
    ).drop("_text", "_words", "_lines", "_phrases", "_bits", "_placed")


def boilerplate_lines(
    docs: DataFrame, text: str = "text", host: str = "source", max_texts: int = MAX_TEXTS_PER_LINE
) -> DataFrame:
    """Lines held by too many distinct texts of one host: (host, line, n_texts).

    Too many are more than `max_texts` and more than MAX_SHARE_PER_LINE of the host's distinct texts. Copies of
    one text count once. The first grouping is by host, line and text, so a line that every document holds is
    spread over all tasks.

    Near copies share lines because they share everything. To tell them from pages with a common menu, each
    text stands for one of its other lines, drawn by a hash with a chance that grows with its length: near
    copies draw the same one, unless it is an edited one. So the share of different draws is about the share of
    the texts that is their own, and below MIN_KEPT_SHARE, where removal would reject them all, the line stays.
    """
    lines = F.array_distinct(F.filter(normal_lines(F.col(text)), lambda x: x != ""))

    def draw(x: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(x), 11) + 1) / float(1 << 53)
        return F.struct((-F.ln(chance) / F.length(x)).alias("turn"), F.xxhash64(x).alias("line"))

    texts = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("copy"), F.sort_array(F.transform(lines, draw)).alias("drawn"))
    first, second = (F.get("drawn", F.lit(i))["line"] for i in (0, 1))
    held = texts.select("host", "copy", first.alias("first"), second.alias("second"), F.explode("drawn.line").alias("line"))
    other = F.when(F.col("line") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("other")
    drawn = held.select("host", "copy", "line", other).distinct().groupBy("host", "line", "other").agg(F.count("*").alias("n"))
    counts = drawn.groupBy("host", "line").agg(F.sum("n").alias("n_texts"), F.count("*").alias("n_others"))
    counts = counts.where((F.col("n_texts") > max_texts) & (F.col("n_others") >= MIN_KEPT_SHARE * F.col("n_texts")))
    sizes = docs.select(F.col(host).alias("h"), F.xxhash64(text).alias("copy")).distinct().groupBy("h").agg(F.count("*").alias("size"))
    common = F.col("host").eqNullSafe(F.col("h")) & (F.col("n_texts") > MAX_SHARE_PER_LINE * F.col("size"))
    return counts.join(sizes, common).select("host", "line", "n_texts")


def depleted_texts(docs: DataFrame, lines: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Texts that hold any of `lines`: (host, copy, lines, n_lost).

    n_lost: characters of words in those lines.
    """
    held = docs.select(
        F.col(host).alias("host"), F.md5(text).alias("copy"), F.posexplode(normal_lines(F.col(text))).alias("at", "l")
    )
    held = held.select("host", "copy", "at", F.xxhash64("l").alias("line"), F.length("l").alias("n"))
    found = held.join(lines.select(F.col("host").alias("h"), "line"), ["line"]).where(F.col("host").eqNullSafe(F.col("h")))
    once = found.groupBy("host", "copy", "at").agg(F.first("line").alias("line"), F.first("n").alias("n"))
    return once.groupBy("host", "copy").agg(F.collect_set("line").alias("lines"), F.sum("n").alias("n_lost"))


def base_failed() -> Column:
    """Whether a text fails the rules on itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def kept(min_kept_share: float) -> Column:
    """Whether a document is kept: one expression over both sides of a join, so a filter on it stays above it."""
    left = F.col("word_chars") - F.coalesce("n_lost", F.lit(0))
    return F.when(base_failed(), F.lit(False)).otherwise(left >= min_kept_share * F.col("word_chars"))


def judge_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_texts: int = MAX_TEXTS_PER_LINE,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """One row per document: its id, the measures of its text, its word
    characters in boilerplate lines `n_lost`, `base_failed` by the rules on one text, and `kept`.

    A document is kept when it passes those rules and at least `min_kept_share` of its word
    characters stand outside boilerplate lines.
    """
    depleted = depleted_texts(docs, boilerplate_lines(docs, text, host, max_texts), text, host).drop("lines")
    measured = measure_texts(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(host).alias("_host"),
            F.md5(text).alias("_copy"),
            F.coalesce(text, F.lit("")).alias("_text"),
        )
    )
    same = F.col("_copy").eqNullSafe(F.col("copy")) & F.col("_host").eqNullSafe(F.col("host"))
    return (
        measured.join(depleted, same, "left")
        .withColumns({"base_failed": base_failed(), "kept": kept(min_kept_share), "n_lost": F.coalesce("n_lost", F.lit(0))})
        .drop("_host", "_copy", "host", "copy")
    )


def clean_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    n_chars: str = "n_chars",
    max_texts: int = MAX_TEXTS_PER_LINE,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines; all columns stay.

    `n_chars` is counted anew where the text changed. The texts that hold boilerplate are stored in the shared
    folder first. They grow with the corpus, so whole documents are always moved to them by a merge join: a trial on
    a small corpus then shows what a large one needs.
    """
    path = os.path.join(shared_dir(docs.sparkSession), "quality_rules", uuid.uuid4().hex)
    depleted_texts(docs, boilerplate_lines(docs, text, host, max_texts), text, host).write.parquet(path)
    depleted = docs.sparkSession.read.parquet(path)
    rows = docs.select(
        F.struct(*docs.columns).alias("_row"), F.md5(text).alias("_copy"), F.coalesce(text, F.lit("")).alias("_text")
    )
    same = F.col("_copy").eqNullSafe(F.col("copy")) & F.col("_row")[host].eqNullSafe(F.col("host"))
    rows = measure_texts(rows).join(depleted.hint("merge"), same, "left").where(kept(min_kept_share))
    whole = F.col("_row")[text]
    lines = F.arrays_zip(F.split(whole, "\n").alias("l"), normal_lines(whole).alias("normal"))
    left = F.filter(lines, lambda x: ~F.array_contains("lines", F.xxhash64(x["normal"])))["l"]
    rows = rows.withColumn("_clean", F.when(F.col("lines").isNotNull(), F.array_join(left, "\n")).otherwise(whole))
    new = {text: F.col("_clean"), n_chars: F.length("_clean").cast("long")}
    return rows.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    return judge_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
