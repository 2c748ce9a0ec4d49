import random

from pyspark.sql import functions as F

from incident_lake.llm import simhash


def test_equal_texts_agree_and_likeness_follows_the_shared_part(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=1200)
    texts = [" ".join(base), "\n".join(base)]
    texts += [" ".join(base[: 1200 - cut] + rng.choices(words, k=cut)) for cut in (12, 300, 600, 1200)]
    texts += [None, "", " \n", "one", "one two", "x " * 70_000]
    prints = simhash.fingerprints(documents(texts), "doc_id", "text")
    rows = {r.doc_id: (r.high % 2**64 << 64) + r.low % 2**64 for r in prints.collect()}
    assert len(rows) == len(texts) and rows[0] == rows[1] and rows[6] == rows[7] == rows[8] != rows[9] != rows[10]
    near = [1 - (rows[0] ^ rows[i]).bit_count() / 128 for i in range(2, 6)]
    assert near[0] > 0.9 and near == sorted(near, reverse=True) and 0.35 < near[3] < 0.65


def test_search_finds_every_print_within_the_radius(spark):
    rng = random.Random(8)
    prints = [rng.getrandbits(128) for _ in range(200)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), k)) for p in prints[:60] for k in (1, 5, 6, 7)]
    signed = lambda x: x - 2**64 if x >> 63 else x
    table = spark.createDataFrame([(signed(p >> 64), signed(p % 2**64)) for p in prints + prints[:5]], "high bigint, low bigint")
    asked = table.limit(80)
    found = simhash.within_radius(asked, table, 6)
    assert all(r.n_bits <= 6 for r in found.collect())
    queries = {(r.high % 2**64 << 64) + r.low % 2**64 for r in asked.collect()}
    expected = sum((p ^ q).bit_count() <= 6 for p in queries for q in set(prints))
    assert found.count() == found.distinct().count() == expected
    assert simhash.within_radius(asked.limit(0), table, 6).count() == 0


def test_empty_table(documents):
    assert simhash.fingerprints(documents([]).withColumn("w", F.lit(1)), "doc_id", "text").count() == 0
