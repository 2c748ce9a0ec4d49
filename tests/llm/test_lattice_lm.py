import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from incident_lake.llm import lattice_lm
from incident_lake.llm.pretokens import tokenizer_file


def spellings(word, weights):
    if not word:
        return [[]]
    return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in weights for rest in spellings(word[k:], weights)]


def test_lattice_sums_all_spellings():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.2, "b": 0.2, "ab": 0.2, "ba": 0.1}
    lattice = lattice_lm.Lattice({k: math.log(v) for k, v in pieces.items()})
    words = ["a", "abba", "aaabab", "b", "bababa"]
    scores, counts = lattice.spell(words), Counter()
    for word, score, times in zip(words, scores, range(5)):
        ways = spellings("▁" + word, pieces)
        chance = [math.prod(pieces[x] for x in way) * 0.7 ** (len(way) - 1) * 0.3 for way in ways]
        assert math.isclose(math.exp(score), sum(chance))
        counts.update({x: times * sum(p * way.count(x) for p, way in zip(chance, ways)) / sum(chance) for x in pieces})
    for piece, expected in zip(pieces, lattice.spell(words, np.arange(5))):
        assert math.isclose(counts[piece], expected, abs_tol=1e-12)


def test_unknown_characters_go_by_their_bytes():
    lattice = lattice_lm.Lattice({"▁": math.log(0.5), "a": math.log(0.5)})
    words = ["", "a", "é", "日", "𝄞", "é" * 20_000]
    a, n_bytes = [0, 1, 0, 0, 0, 0], [0, 0, 2, 3, 4, 40_000]
    for word, score, known, unknown in zip(words, lattice.spell(words), a, n_bytes):
        expected = (1 + known) * math.log(0.5) + unknown * math.log(0.5 / 256) + len(word) * math.log(0.7) + math.log(0.3)
        assert math.isclose(score, expected)


def test_scores_equal_brute_force(spark, documents, tmp, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 50)
    texts = [None, "", " \x0b ", "The the THE cat", "É é cat\nsat", "qzx\x1cy 日本", "mat " * 5000]
    texts += [f"the cat sat on word{i % 7} mat{i}" for i in range(40)]
    documents(texts).write.parquet(os.path.join(tmp, "documents.parquet"))
    rows = {r.doc_id: r for r in lattice_lm.document_scores(spark, tmp).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = [[*re.findall("[^\x20\x09-\x0d]+", lower(t)), None] for t in texts]
    held = [crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for words, out in zip(split, held) if not out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, words in enumerate(split):
        r = rows[i]
        known = sum(counts[w] > 0 for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), known, total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score <= 0
    assert rows[7].score > rows[5].score - 5


def test_score_is_the_sum_over_all_spellings(documents, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 4)
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.2, "b": 0.2, "ab": 0.2, "ba": 0.1}
    monkeypatch.setattr(lattice_lm, "vocabulary_weights", lambda path: {k: math.log(v) for k, v in pieces.items()})
    texts = ["abba ab ab a", "ab ab ba", "A bb", None, "aab abab"]

    def ways(word, weights):
        return [(way, math.prod(weights[x] for x in way) * 0.7 ** (len(way) - 1) * 0.3) for way in spellings("▁" + word, weights)]

    counts = Counter({k: lattice_lm.PRIOR_WORDS * v for k, v in pieces.items()})
    for word in 2 * " ".join(texts[:2]).split():  # each text is there twice
        found = ways(word, pieces)
        for way, chance in found:
            counts.update({x: way.count(x) * chance / sum(c for _, c in found) for x in set(way)})
    docs = documents(texts).withColumn("row", F.lit("an extra column"))
    scored = lattice_lm.score_texts(docs.unionAll(docs), F.col("doc_id") < 2, "")
    assert "monotonically_increasing_id" not in scored._jdf.queryExecution().toString()
    rows = scored.collect()
    assert len(rows) == 2 * len(texts)
    end = (4 + 0.5) / (18 + 1)  # 14 words and 4 ends
    learned = {k: n / sum(counts.values()) for k, n in counts.items()}
    for r in rows:
        words = (texts[r.doc_id] or "").lower().split()
        chance = math.prod((1 - end) * sum(c for _, c in ways(w, learned)) for w in words) * end
        assert math.isclose(r.score, math.log10(chance), rel_tol=1e-9)


def test_long_new_words_score_by_their_length(documents):
    docs = documents(["the cat sat", "日本語" * 100, "日本語" * 10_000])
    vocabulary = tokenizer_file(lattice_lm.PIECES_FILE)
    for learn in (F.col("doc_id") == 0, F.lit(False)):
        score = {r.doc_id: r.score for r in lattice_lm.score_texts(docs, learn, vocabulary).collect()}
        assert score[1] < -300 and 90 < score[2] / score[1] < 110


def test_learned_pieces_fit_new_words_better(spark):
    syllables = ["tion", "whe", "rea", "ndo", "sti"]
    words = [a + b + c for a in syllables for b in syllables for c in syllables]
    table = spark.createDataFrame([(w, 1) for w in words[::2]], "word string, c long")
    before = lattice_lm.vocabulary_weights(tokenizer_file(lattice_lm.PIECES_FILE))
    after = lattice_lm.learn_weights(table, before)
    assert math.isclose(sum(map(math.exp, after.values())), 1, rel_tol=1e-6)
    gain = lattice_lm.Lattice(after).spell(words[1::2]) - lattice_lm.Lattice(before).spell(words[1::2])
    assert gain.min() > 0


def test_empty_table(spark, documents, tmp):
    documents([]).write.parquet(os.path.join(tmp, "documents.parquet"))
    assert lattice_lm.document_scores(spark, tmp).count() == 0
