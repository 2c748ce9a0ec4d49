import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incident_lake.llm import near_dedup


def brute_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(prints, ids, radius):
    """Smallest id of each print's component."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    values = np.array(list(root), np.uint64)
    for p in values:
        for q in values[np.bitwise_count(values ^ p) <= radius]:
            root[find(int(p))] = find(int(q))
    first = {}
    for p, i in zip(prints, ids):
        first[find(p)] = min(i, first.get(find(p), i))
    return [first[find(p)] for p in prints]


def test_groups_equal_brute_force(documents):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t", "A b", "a B", "a b c d", "É\x1c é x\xa0y z"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randrange(5, 400))
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = documents(texts).withColumns({"row": F.lit("own"), "fingerprint": F.lit("own")})
    rows = sorted(near_dedup.group_documents(docs).collect(), key=lambda r: r.doc_id)
    prints = [brute_fingerprint(x) for x in texts]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    roots = brute_roots(prints, range(len(texts)), 4)
    assert [r.component_id for r in rows] == roots
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_links_of_a_shard_keep_every_group(spark, radius):
    """Loose points, tight crowds and chains of points, in shards above and below the leaf size."""
    rng = np.random.default_rng(radius)
    flip = lambda p, n: int(p) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
    prints = [int(x) for x in rng.integers(0, 2**63, 700)]
    for centre in prints[:3]:
        prints += [flip(centre, rng.integers(0, 4)) for _ in range(300)]
    for p in prints[3:10]:
        for _ in range(30):
            p = flip(p, radius)
            prints.append(p)
    values = np.array(sorted(set(prints)), np.uint64).view(np.int64)
    same_shard = near_dedup.shard_links(values, np.zeros(len(values), np.int64), radius)
    assert len(same_shard) < len(values)
    expected = brute_roots(values.view(np.uint64).tolist(), values.tolist(), radius)
    table = spark.createDataFrame([(v,) for v in values.tolist()], "fingerprint bigint")
    for links in (spark.createDataFrame(same_shard), near_dedup.close_links(table, radius)):
        root = dict(near_dedup.components(links).collect())
        assert [root.get(v, v) for v in values.tolist()] == expected


def test_links_across_a_split_closer_than_the_radius():
    """Half of the shard lies within 3 bits of the vantage point, and one of them is close to a point beyond."""
    inner = [0, *(1 << i for i in range(38)), 0b111 << 40]
    outer = [0b11111 << 40, *((1 << 64) - 1 - (1 << i) for i in range(39))]
    prints = np.array([*inner[1:], *outer[1:], outer[0]], np.uint64)
    prints = np.insert(prints, len(inner + outer) // 2, 0)
    links = near_dedup.Links(prints, 4)
    links.search(np.arange(len(prints)))
    one, other = links.group(np.array([len(prints) - 1, len(prints) // 2]))
    assert one == other


def test_near_copies_of_one_page_that_share_a_shard_are_one_group():
    rng = np.random.default_rng(0)
    page = rng.integers(0, 2**63)
    copies = {int(page), *(int(page) ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(20_000))}
    copies = np.array(sorted(copies), np.uint64).view(np.int64)
    links = near_dedup.shard_links(copies, np.zeros(len(copies), np.int64), 4)
    assert set(links["b"]) == {copies.min()}
    assert set(links["a"]) | set(links["b"]) == set(copies.tolist())


def test_repeated_ids_null_ids_and_empty_tables(documents):
    docs = documents(["a b c d e", "a b c d e", "other words are here now", None])
    docs = docs.withColumn("doc_id", F.when(F.col("text").isNotNull(), F.lit(7)))
    assert near_dedup.drop_near_duplicates(docs).count() == 3
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_documents_stay_themselves_when_a_later_scan_is_split_differently(spark, documents, tmp):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(40)]
    path = os.path.join(tmp, "documents.parquet")
    documents(texts + texts[:10]).repartition(8).write.parquet(path)
    kept = near_dedup.drop_near_duplicates(spark.read.parquet(path))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == list(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
