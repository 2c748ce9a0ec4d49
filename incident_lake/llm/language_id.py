"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every position a probability for each
language; a document's probabilities are pooled from all its positions. It is trained here, in numpy, by
backpropagation through time on words from a bounded sample of labelled documents.

Context ends at white space. So a word's labels are the same wherever it stands, and a worker runs the
network once for each distinct word it meets.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from incident_lake.llm.memory import held
from incident_lake.llm.pretokens import text_pieces

UNKNOWN = "und"
UNITS = 16
WINDOW = 16  # characters; longer words are read in parts
SAMPLE_DOCUMENTS = 1500  # labelled documents for each language, on average
SAMPLE_WORDS = 40  # from each of them
MAX_LANGUAGES = 200
STEPS = 1500
BATCH = 384
KNOWN_WORDS = 500_000
GROUP_CHARS = 1 << 21


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Reader:
    """One direction of the network: a gated recurrent layer over rows of equally many bytes."""

    def __init__(self, rng: np.random.Generator, units: int) -> None:
        self.weights = {
            "byte": rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
            "state": rng.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32),
        }

    def forward(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, as (position, row, unit); `trace` keeps what backward() needs."""
        units = len(self.weights["state"])
        state = np.zeros((len(codes), units), np.float32)
        states = np.empty((codes.shape[1], len(codes), units), np.float32)
        for t in range(codes.shape[1]):
            given, own = self.weights["byte"][codes[:, t]], state @ self.weights["state"]
            gates = sigmoid(given[:, : 2 * units] + own[:, : 2 * units])
            hold, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(given[:, 2 * units :] + reset * own[:, 2 * units :])
            if trace is not None:
                trace.append((state, own[:, 2 * units :], hold, reset, new))
            state = states[t] = new + hold * (state - new)
        return states

    def backward(self, codes: np.ndarray, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the loss's slope in each state."""
        weights = self.weights["state"]
        by_step = np.empty((codes.shape[1], len(codes), weights.shape[1]), np.float32)
        of_state, later = np.zeros_like(weights), np.zeros_like(slope[0])
        for t in reversed(range(codes.shape[1])):
            state, own, hold, reset, new = trace[t]
            total = slope[t] + later
            inner = total * (1 - hold) * (1 - new * new)
            gates = total * (state - new) * hold * (1 - hold), inner * own * reset * (1 - reset)
            to_own = np.hstack([*gates, inner * reset])
            of_state += state.T @ to_own
            later = total * hold + to_own @ weights.T
            by_step[t] = np.hstack([*gates, inner])
        flat, order = codes.T.ravel(), np.argsort(codes.T.ravel(), kind="stable")
        values, starts = np.unique(flat[order], return_index=True)
        of_byte = np.zeros_like(self.weights["byte"])
        of_byte[values] = np.add.reduceat(by_step.reshape(len(flat), -1)[order], starts)
        return {"byte": of_byte, "state": of_state}


class LanguageNetwork:
    """Two readers and a softmax over languages at every position."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.key = uuid.uuid4().hex  # names this network in the workers
        self.ahead, self.back = Reader(rng, units), Reader(rng, units)
        self.top = {
            "units": rng.normal(0, 0.1, (2 * units, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages as (position, row, language)."""
        states = np.concatenate([self.ahead.forward(codes), self.back.forward(codes[:, ::-1])[::-1]], axis=2)
        return log_softmax(states @ self.top["units"] + self.top["bias"])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[dict[str, np.ndarray]]:
        """Gradients of the mean cross-entropy over all positions, for each of the three parts."""
        traces: tuple[list, list] = ([], [])
        ahead, back = self.ahead.forward(codes, traces[0]), self.back.forward(codes[:, ::-1], traces[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        error = np.exp(log_softmax(states @ self.top["units"] + self.top["bias"]))
        error[:, np.arange(len(labels)), labels] -= 1
        error /= codes.size
        slope = error @ self.top["units"].T
        half = slope.shape[2] // 2
        top = {"units": np.einsum("tnu,tnk->uk", states, error, optimize=True), "bias": error.sum((0, 1))}
        return [
            self.ahead.backward(codes, traces[0], slope[:, :, :half]),
            self.back.backward(codes[:, ::-1], traces[1], slope[::-1, :, half:]),
            top,
        ]

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam on batches of words of one length."""
        rng = np.random.default_rng(seed)
        sizes = np.array([len(x) for x in words])
        by_size = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        share = np.array([len(x) * n for n, x in by_size.items()], float)
        picks = rng.choice(list(by_size), steps, p=share / share.sum())
        parts = [self.ahead.weights, self.back.weights, self.top]
        moments = [{k: np.zeros((2, *w.shape), np.float32) for k, w in part.items()} for part in parts]
        for step, size in enumerate(picks, 1):
            rows = rng.choice(by_size[size], BATCH)
            codes = as_codes([words[i] for i in rows], size)
            rate = 0.01 * (1 - 0.9 * step / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for part, moment, slopes in zip(parts, moments, self.gradients(codes, labels[rows])):
                for k, slope in slopes.items():
                    m = moment[k]
                    m[0] += 0.1 * (slope - m[0])
                    m[1] += 0.001 * (slope * slope - m[1])
                    part[k] -= rate * m[0] / (np.sqrt(m[1]) + 1e-7)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def as_codes(words: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(-1, size)


def read_words(text: str) -> list[str]:
    """Words in lower case without the signs around them, long ones in parts."""
    words = [w for w in (w.strip(punctuation) for w in text.lower().split()) if w]
    if max(map(len, words), default=0) > WINDOW:
        return [w[i : i + WINDOW] for w in words for i in range(0, len(w), WINDOW)]
    return words


class WordLabels:
    """Labels of the words that a worker has met, summed over their positions."""

    def __init__(self, network: LanguageNetwork) -> None:
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sums = np.empty((0, len(self.network.languages) + 1), np.float32)

    def learn(self, words: list[str]) -> None:
        coded = [x.encode() for x in words]
        sizes = np.array([len(x) for x in coded])
        sums = np.empty((len(words), self.sums.shape[1]), np.float32)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, len(rows) // 8192 + 1):
                sums[part, :-1] = self.network.label(as_codes([coded[i] for i in part], size)).sum(0)
        sums[:, -1] = sizes
        self.known.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def pool(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its pooled probability."""
        totals = np.zeros((len(texts), self.sums.shape[1]))
        group: list[tuple[int, list[str]]] = []
        size = 0
        for row, text in enumerate(texts):
            for piece in text_pieces(text or ""):
                group.append((row, read_words(piece)))
                size += len(piece)
                if size > GROUP_CHARS:
                    self.add_sums(group, totals)
                    group, size = [], 0
        self.add_sums(group, totals)
        pooled = np.exp(log_softmax(totals[:, :-1] / np.maximum(totals[:, -1:], 1)))
        best = pooled.argmax(1)
        return [
            (self.network.languages[k], float(p[k])) if any(map(str.isalpha, text or "")) else (UNKNOWN, 0.0)
            for text, k, p in zip(texts, best, pooled)
        ]

    def add_sums(self, group: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if new := set().union(*(words for _, words in group)).difference(self.known):
            self.learn(sorted(new))
        for row, words in group:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            totals[row] += self.sums[at].sum(0, dtype=float)


def identify(text: Column, network: LanguageNetwork) -> Column:
    """struct<lang, score> of whole texts: `und` with score 0 for a null text or one without a letter."""

    @arrow_udf("lang string, score double")
    def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = held(network.key, lambda: WordLabels(network))
        for batch in batches:
            found = labels.pool(batch.to_pylist())
            lang, score = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return pool(text)


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
    steps: int = STEPS,
) -> LanguageNetwork:
    """Fit a network to labelled documents; rows without text or label are left out.

    It learns from about `sample_documents` documents of each language, `sample_words` words of each, for
    the MAX_LANGUAGES most frequent labels. Without any labelled text it knows no language but `und`.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()
    )
    counts = dict(labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect())
    if not counts:
        return LanguageNetwork([UNKNOWN])
    sample = labelled.sampleBy("lang", {k: min(1.0, sample_documents / n) for k, n in counts.items()}, seed=0)
    words = F.slice(F.shuffle(F.split("text", r"\s+"), seed=0), 1, sample_words)
    rows = sample.select("lang", F.transform(words, lambda x: F.substring(x, 1, WINDOW)).alias("words")).collect()
    languages = sorted(counts)
    number = {k: i for i, k in enumerate(languages)}
    pairs = sorted((w.encode(), number[r.lang]) for r in rows for w in read_words(" ".join(r.words)))
    # Each language counts alike, however many of its documents there are.
    labels = np.array([x for _, x in pairs])
    rng = np.random.default_rng(0)
    most = np.bincount(labels, minlength=len(languages)).max()
    even = np.concatenate([rng.choice(np.flatnonzero(labels == k), most) for k in np.unique(labels)])
    network = LanguageNetwork(languages)
    network.fit([pairs[i][0] for i in even], labels[even], steps)
    return network


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from, a quarter of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a network that learned from those not held out."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text", "lang")
    network = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
