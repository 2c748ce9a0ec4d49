"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from incident_lake.llm import spellings


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_groups(words, min_letters=6, min_count=5, times=5):
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    near = {w: [x for x in count if one_edit_apart(w, x)] for w in count}
    form = {}
    for w, n in count.items():
        best = min(near[w], key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= times * n else None
    rows = []
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), count.get(form[w])))
    return sorted(rows)


def occurrences(spark, words):
    return spark.createDataFrame([(w, "extra") for w in words], "word string, n string")


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    # Made-up words of few letters, so that many are near; some letters are outside ASCII.
    vocabulary = ["".join(rng.choices("aabnté", k=rng.choice([5, 6, 6, 7, 7, 8]))) for _ in range(1400)]
    words = [w for w in vocabulary for _ in range(int(4 * rng.paretovariate(0.6)) % 4000)]
    words += ["abcdefg"] * 5 + ["abcdef"] * 25 + ["abcdez"] * 125 + ["abcdzz"] * 625 + ["abczzz"] * 3125 + [None, ""] * 9
    expected = plain_groups(words)
    assert sum(r[1] is not None for r in expected) > 50
    assert {r[2] for r in expected if r[0] == "abcdefg"} == {"abczzz"}
    assert sorted(map(tuple, spellings.group_spellings(occurrences(spark, words)).collect())) == expected


def test_words_of_texts(spark, documents):
    texts = ["Straße, ÉTÉ! don't\nÀ×la x2y", None, "", "123", "A" * 100_000]
    found = sorted((r.doc_id, r.word) for r in spellings.document_words(documents(texts)).collect())
    assert found == sorted([(0, w) for w in ["straße", "ÉtÉ", "don", "t", "À×la", "x", "y"]] + [(4, "a" * 100_000)])


def test_empty_table(spark):
    assert spellings.group_spellings(occurrences(spark, [])).collect() == []
