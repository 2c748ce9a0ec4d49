"""Spelling variants: words one letter apart, and the usual spelling that each leads to.

Two words one edit apart have nearly the same letters. As a vector with one place for each letter and turn (first
a, second a, ...), the letters of such words differ in two places at most. So when the letters are dealt to four
groups, at least two groups are the same in both words. Beside that, an edit leaves the first or the last half of a
word alone. Each word gets a signature for every pair of groups and either half; words that share one are compared.

Only distinct words are joined, never their occurrences. A signature is shared by few words, as it holds half of
the word letter by letter; should one be shared by many, Spark splits its join partition like any skewed one.
"""

from __future__ import annotations

from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_lake.llm.letters import lower_ascii
from incident_lake.workspace import shared_dir

NO_LETTER = "[^A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
USUAL_TIMES = 5  # a spelling is usual beside one that it outnumbers so many times
LETTER_GROUPS = 4
EDITED_GROUPS = 2  # groups that an edit can change


def document_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each occurrence of a word in whole texts: (doc_id, word), A-Z in lower case. A null text has none."""
    words = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.split(text, NO_LETTER)).alias("word"))
    return words.where("word <> ''").withColumn("word", lower_ascii(F.col("word")))


def signatures(word: Column, shorter: Column) -> Column:
    """Signatures of a word for comparison with words where the shorter of both has `shorter` letters."""
    letters = F.array_sort(F.split(word, ""))

    def group(g: int) -> Column:
        return F.array_join(F.filter(letters, lambda x: F.ascii(x) % LETTER_GROUPS == g), "")

    groups = [group(g) for g in range(LETTER_GROUPS)]
    half = F.floor(shorter / 2).cast("int")
    halves = [F.left(word, half), F.right(word, shorter - half)]
    same = list(combinations(range(LETTER_GROUPS), LETTER_GROUPS - EDITED_GROUPS))
    return F.array(
        *(
            F.xxhash64(shorter, F.lit(side), text, F.lit(i), *(groups[g] for g in kept))
            for side, text in enumerate(halves)
            for i, kept in enumerate(same)
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word, n) one inserted, deleted or replaced letter apart: (a, a_n, b, b_n)."""
    size = F.length("word")
    own = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(signatures(F.col("word"), size)).alias("s"))
    either = F.concat(signatures(F.col("word"), size), signatures(F.col("word"), size - 1))
    other = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(either).alias("t"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    near = (F.col("s") == F.col("t")) & once & (F.levenshtein("a", "b", 1) == 1)
    return own.join(other, near).select("a", "a_n", "b", "b_n").distinct()


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """Follow (word, form) from form to form to the last: (word, root). No chain has more than `longest` steps."""
    roots, steps = forms.select("word", F.col("form").alias("root")), 1
    while steps < longest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return roots


def group_spellings(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, usual_times: int = USUAL_TIMES
) -> DataFrame:
    """One row per distinct word (column `word`, one row for each occurrence): word, form, root, n, n_near, form_n.

    n: occurrences; shorter and rarer words than asked for are left out, nulls too. n_near: words one edit away.
    form: the most frequent of those, the first by code point if tied, when it occurs `usual_times` as often;
    form_n: its occurrences. root: the last form that forms lead to, or the word itself.
    """
    shared_dir(occurrences.sparkSession)
    counts = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = counts.where(F.col("n") >= min_count).checkpoint()
    most = words.agg(F.max("n")).first()[0] or min_count
    pairs = near_words(words)
    both = pairs.unionAll(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "other", "other_n")
    found = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    usual = -F.col("best.rank") >= usual_times * F.col("n")
    found = found.select(
        "word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")
    ).checkpoint()
    # Each step leads to a word that is `usual_times` as frequent, so chains are short however many words there are.
    longest = int(log(max(most / max(min_count, 1), 1)) / log(usual_times) + 1e-9) + 1
    roots = last_forms(found.where("form is not null"), longest)
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
