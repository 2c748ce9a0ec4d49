import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents, tmp):
    rng = random.Random(9)
    words = ["the", "cat", "dog", "house", "river", "green", "walks", "sings", "under", "over", "bright", "stone", "cloud"]
    words = [a + b for a in words for b in words]
    clean = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    copies = [clean[0], clean[0] + " end", clean[1].upper()]
    rejected = ["too short", "one two three " * 60, None, "12 34 !! " + " ".join(map(str, range(100)))]
    documents(clean + copies + rejected).write.parquet(os.path.join(tmp, "documents.parquet"))
    packed = corpus_pipeline.run(spark, tmp).collect()
    assert sorted({r.doc_id for r in packed}) == list(range(30))


def test_extra_columns_and_repeated_rows(spark, documents, tmp):
    letters = str.maketrans("0123456789", "abcdefghij")
    docs = documents([" ".join(f"river{i}" for i in range(a, b)).translate(letters) for a, b in ((0, 90), (100, 60_000))])
    for name in ("_found", "found", "doc", "row", "lines", "key"):
        docs = docs.withColumn(name, F.lit(name))
    docs = docs.unionAll(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp)
        assert all(r["_found"] == "_found" and r["doc"] == "doc" for r in docs.collect())
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1]


def test_documents_stay_when_none_has_a_label(spark, documents, tmp):
    docs = documents([("some words", None, "a"), ("日本語", None, "a"), ("12 !!", None, "a"), (None, None, "a")])
    found = corpus_pipeline.identify_languages(spark, docs, tmp).collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(0, "und"), (1, "und")]


def test_empty_table(spark, documents, tmp):
    documents([]).write.parquet(os.path.join(tmp, "documents.parquet"))
    assert corpus_pipeline.run(spark, tmp).count() == 0
