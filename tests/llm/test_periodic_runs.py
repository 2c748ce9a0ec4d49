"""Periodic runs against a plain search of all periods, and their digests on odd texts."""

import hashlib
import random

import numpy as np
import pytest

from incident_lake.llm import periodic_runs as pr


def plain_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng):
    n = rng.randrange(100)
    words = rng.choices("abcd"[: rng.randrange(1, 5)], k=n)
    for _ in range(3 if n > 10 else 0):
        p = rng.randrange(1, n // 2)
        start = rng.randrange(n - p)
        for i in range(start + p, min(n, start + p * rng.randrange(2, 6))):
            words[i] = words[i - p]
    return words


def test_equals_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        words, least = made_up_words(rng), rng.choice([5, 8, 12])
        found = pr.find_runs(np.array([ord(w) for w in words], np.int64), least)
        assert sorted(map(tuple, found.tolist())) == sorted(plain_runs(words, least)), words


def test_wavelet_tree_finds_the_next_number():
    rng = np.random.default_rng(0)
    values = rng.permutation(300)
    tree = pr.WaveletTree(values, 9)
    low, high = np.sort(rng.integers(0, 301, (2, 500)), axis=0)
    least = rng.integers(0, 300, 500)
    expected = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert tree.successor(low, high, least, -1).tolist() == expected


def test_a_run_that_is_too_short_to_find_is_refused():
    with pytest.raises(ValueError):
        pr.find_runs(np.zeros(9, np.int64), 4)


def test_documents(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \n", "a b " * 20, "x\ty\n" * 3000, "Ä ä " * 9, texts[0]]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pr.describe_runs(docs.repartition(3)).collect()
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = sorted(plain_runs(words) if len(words) < 200 else [(0, len(words), 2)], key=lambda r: (r[0], r[2]))
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        digests = [hashlib.sha256(x).hexdigest() for x in (lines, collapsed)]
        expected.append((i // 2, len(runs), start, length, period, 1000 * length // period if runs else None, *digests))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert pr.describe_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
