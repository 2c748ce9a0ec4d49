import random

import numpy as np
from pyspark.sql import functions as F

from incident_lake.llm import language_id

# Made-up languages: words joined from a few syllables each.
SYLLABLES = {"aa": ["the", "ing", "wh", "er", "and"], "bb": ["ción", "el", "ñe", "que", "as"], "cc": ["sch", "ung", "ich", "ü", "en"]}


def made_up(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_gradients_equal_finite_differences():
    network = language_id.LanguageNetwork(["a", "b", "c"], units=3)
    parts = [network.ahead.weights, network.back.weights, network.top]
    for part in parts:
        for k in part:
            part[k] = part[k].astype(float)
    codes, labels = np.array([[1, 2, 3, 2], [3, 3, 1, 0]], np.uint8), np.array([0, 2])

    def loss():
        return -network.label(codes)[:, [0, 1], labels].mean(0).sum() / 2

    for part, slopes in zip(parts, network.gradients(codes, labels)):
        for k, slope in slopes.items():
            for at in [(0,), (-1,)] if part[k].ndim == 1 else [(1, 0), (1, -1), (2, 4 % part[k].shape[1])]:
                value = part[k][at]
                part[k][at] = value + 1e-3
                above = loss()
                part[k][at] = value - 1e-3
                below = loss()
                part[k][at] = value
                assert abs((above - below) / 2e-3 - slope[at]) < 1e-3


def test_held_out_accuracy_and_odd_rows(documents):
    rng = random.Random(4)
    rows = [(made_up(lang, rng, rng.randrange(3, 60)), lang, "s") for lang in SYLLABLES for _ in range(150)]
    odd = [(None, "aa", None), ("", "bb", None), ("123 !!", "cc", None), ("x" * 100_000, None, None), ("日本語", None, None)]
    docs = documents(rows + odd).withColumn("score", F.lit("own"))
    held = language_id.held_out(F.col("doc_id"))
    network = language_id.train(docs.where(~held), steps=300)
    found = docs.select("doc_id", "lang", held.alias("held"), language_id.identify(F.col("text"), network).alias("f")).collect()
    test = [r for r in found if r.held and r.doc_id < len(rows)]
    assert len(test) > 50 and sum(r.f.lang == r.lang for r in test) >= 0.98 * len(test)
    last = {r.doc_id - len(rows): r.f for r in found}
    assert all((last[i].lang, last[i].score) == ("und", 0) for i in range(3))
    assert all(last[i].lang in SYLLABLES and 0 < last[i].score <= 1 for i in (3, 4))


def test_tables_without_labels_or_rows(documents):
    docs = documents([("abc", None, None)])
    network = language_id.train(docs)
    assert docs.select(language_id.identify(F.col("text"), network).alias("f")).first().f.lang == "und"
    assert docs.limit(0).select(language_id.identify(F.col("text"), network).alias("f")).count() == 0
