"""Toxic spans by a linear-chain conditional random field over words, and document scores from them.

Labels say which documents are toxic, not where. So words are labelled first: in a toxic document, those whose
spelling (the word or how it begins) is many times as frequent in toxic documents as in clean ones. The field learns
to tag them from their spelling and their neighbours. Forward-backward marginals then give the probability of each
word to be toxic; a document's score follows from how many such words it is expected to have, and among how many.

Everything is fitted in numpy on a bounded sample of labelled documents, the field on one half, the score on the other.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from incident_lake.llm.pretokens import text_pieces

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7, 8)
CHAIN = 64  # words that are tagged together
SAMPLE_DOCUMENTS = 2500  # labelled documents of each class, on average
MIN_DOCUMENTS = 8
MIN_RATIO = 6.0
STEPS = 60
KNOWN_WORDS = 500_000
GROUP_CHARS = 1 << 20
THRESHOLD = 0.3
CLEAN = -20.0


def spellings(word: str) -> list[str]:
    """What the field knows of a word: itself, marked by a blank, and its beginnings."""
    word = word.lower()
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class Chains:
    """Marginals of two-state chains, as log odds of `toxic` against `clean`; one chain to a row."""

    def __init__(self, links: np.ndarray) -> None:
        self.links = np.exp(links)

    def pass_on(self, odds: np.ndarray, links: np.ndarray) -> np.ndarray:
        weight = np.exp(np.clip(odds, -30, 30))
        return np.log((links[0, 1] + links[1, 1] * weight) / (links[0, 0] + links[1, 0] * weight))

    def run(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds from the words up to each place, and from those after it."""
        ahead, back = own.copy(), np.zeros_like(own)
        for t in range(1, own.shape[1]):
            ahead[:, t] += self.pass_on(ahead[:, t - 1], self.links)
        for t in range(own.shape[1] - 2, -1, -1):
            back[:, t] = self.pass_on(own[:, t + 1] + back[:, t + 1], self.links.T)
        return ahead, back

    def marginals(self, own: np.ndarray) -> np.ndarray:
        ahead, back = self.run(own)
        return 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))

    def pairs(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals, and the expected number of neighbours in each pair of states."""
        ahead, back = self.run(own)
        left = np.exp(np.clip(ahead[:, :-1], -30, 30))
        right = np.exp(np.clip(own[:, 1:] + back[:, 1:], -30, 30))
        each = np.array([[np.ones_like(left), right], [left, left * right]]) * self.links[:, :, None, None]
        return 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30))), (each / each.sum((0, 1))).sum((2, 3))


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = CLEAN
    links: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([-5.0, 0.0, 0.0]))
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def odds(self, word: str) -> float:
        return self.bias + sum(self.weights.get(x, 0.0) for x in spellings(word))


def in_chains(values: Sequence[np.ndarray], fill: float) -> np.ndarray:
    """Rows of CHAIN values, each sequence on rows of its own."""
    padded = [np.append(x, np.full(-len(x) % CHAIN, fill)) for x in values]
    return np.concatenate([np.empty(0), *padded]).reshape(-1, CHAIN)


def associated(documents: list[tuple[list[str], int]]) -> set[str]:
    """Spellings that are MIN_RATIO times as frequent in toxic documents; a document counts one up to three times."""
    counts, holders, sizes = (Counter(), Counter()), Counter(), [0, 0]
    for words, toxic in documents:
        found = Counter(x for w in words for x in spellings(w))
        counts[toxic].update({x: min(n, 3) for x, n in found.items()})
        sizes[toxic] += len(words)
        if toxic:
            holders.update(found.keys())
    ratio = (sizes[0] + 1) / (sizes[1] + 1)
    return {x for x, n in holders.items() if n >= MIN_DOCUMENTS and counts[1][x] * ratio >= MIN_RATIO * (counts[0][x] + 1)}


def fit_field(documents: list[tuple[list[str], int]], steps: int = STEPS) -> ToxicityModel:
    """Label words by the spellings that go with toxic documents, and fit the field to them with Adam."""
    marked = associated(documents)
    if not marked:
        return ToxicityModel()
    number = {x: i for i, x in enumerate(sorted(marked))}
    labels, features = [], []
    for words, toxic in documents:
        known = [[number[x] for x in spellings(w) if x in number] for w in words]
        if toxic or any(known):
            labels.append(np.array([float(bool(x) and toxic) for x in known]))
            features.append(known)
    target = in_chains(labels, 0.0)
    starts = np.cumsum([0, *(len(x) + -len(x) % CHAIN for x in labels)])
    place = np.array([starts[d] + i for d, words in enumerate(features) for i, x in enumerate(words) for _ in x], np.int64)
    which = np.array([k for words in features for x in words for k in x], np.int64)
    observed = np.array([[((target[:, :-1] == a) & (target[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    values = np.zeros(len(number) + 1 + 4)
    values[len(number)] = -4.0
    moment, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, bias, links = values[: len(number)], values[len(number)], values[len(number) + 1 :].reshape(2, 2)
        own = bias + np.bincount(place, weights[which], target.size).reshape(target.shape)
        found, pairs = Chains(links).pairs(own)
        error = (target - found).ravel()
        slope = np.concatenate([np.bincount(which, error[place], len(number)) - 0.1 * weights, [error.sum()], (observed - pairs).ravel()])
        moment += 0.1 * (slope - moment)
        spread += 0.01 * (slope * slope - spread)
        values += 0.2 * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = dict(zip(sorted(marked), values[: len(number)].tolist()))
    return ToxicityModel(weights, float(values[len(number)]), values[len(number) + 1 :].reshape(2, 2))


def summary(expected: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score looks at: a constant, its toxic words and their share, on log scales."""
    return np.stack([np.ones(len(words)), np.log(expected + 0.1), np.log((expected + 0.1) / (words + 20))], 1)


def fit_scores(model: ToxicityModel, documents: list[tuple[list[str], int]]) -> None:
    """Logistic regression of the documents' labels on their summaries, by Newton's method."""
    if not documents or not model.weights:
        return
    tagger = Tagger(model)
    x = summary(*tagger.expected([words for words, _ in documents]))
    y = np.array([toxic for _, toxic in documents], float)
    scale = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * scale
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.scale = scale


class Tagger:
    """Applies a model in one worker and remembers the words it has met."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.chains = model, Chains(model.links)
        self.known: dict[str, float] = {}

    def own_odds(self, words: list[str]) -> np.ndarray:
        for word in set(words).difference(self.known):
            self.known[word] = self.model.odds(word)
        found = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return found

    def expected(self, documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected toxic words and all words of each document."""
        return np.array([x.sum() for x in self.marginals(documents)]), np.array([len(x) for x in documents])

    def marginals(self, documents: list[list[str]]) -> list[np.ndarray]:
        """Probability of each word to be toxic. Chains without any telling word are not run."""
        own = in_chains([self.own_odds(words) for words in documents], CLEAN)
        found = np.zeros(own.shape)
        some = own.max(1, initial=CLEAN) > self.model.bias + 1e-9
        found[some] = self.chains.marginals(own[some])
        starts = np.cumsum([0, *(len(words) + -len(words) % CHAIN for words in documents)]).tolist()
        return [found.ravel()[start : start + len(words)] for start, words in zip(starts, documents)]

    def tag(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """The score and the toxic spans of each text."""
        expected, sizes = np.zeros(len(texts)), np.zeros(len(texts), int)
        spans: list[list[dict]] = [[] for _ in texts]
        group: list[tuple[int, int, str]] = []
        size = 0
        for row, text in enumerate(texts):
            offset = 0
            for piece in text_pieces(text or ""):
                group.append((row, offset, piece))
                offset += len(piece)
                size += len(piece)
                if size > GROUP_CHARS:
                    self.add_spans(group, expected, sizes, spans)
                    group, size = [], 0
        self.add_spans(group, expected, sizes, spans)
        values = np.clip(summary(expected, sizes) @ self.model.scale, -30, 30)
        return list(zip((1 / (1 + np.exp(-values))).tolist(), spans))

    def add_spans(self, group: list[tuple[int, int, str]], expected: np.ndarray, sizes: np.ndarray, spans: list[list[dict]]) -> None:
        for (row, offset, piece), found in zip(group, self.marginals([WORD.findall(piece) for _, _, piece in group])):
            expected[row] += found.sum()
            sizes[row] += len(found)
            if (found > 0.5).any():
                for match, p in zip(WORD.finditer(piece), found.tolist()):
                    if p > 0.5:
                        spans[row].append({"start": offset + match.start(), "end": offset + match.end(), "probability": p})


_taggers: dict[str, Tagger] = {}


def tagger_of(model: ToxicityModel) -> Tagger:
    """This worker's tagger by `model`; that of an earlier model is dropped."""
    if model.key not in _taggers:
        _taggers.clear()
        _taggers[model.key] = Tagger(model)
    return _taggers[model.key]


def find_toxic(text: Column, model: ToxicityModel) -> Column:
    """struct<score, spans> of whole texts; spans: start, end (in characters) and probability of toxic words.

    A null text counts as an empty one, which has the score of a document without toxic words.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    @arrow_udf("score double, spans array<struct<start: bigint, end: bigint, probability: double>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = tagger_of(model)
        for batch in batches:
            score, spans = zip(*tagger.tag(batch.to_pylist())) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(spans, span)], ["score", "spans"])

    return tag(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model to `sample_documents` documents of each class at most; other labels than 0 and 1 are left out.

    The sample is drawn from the labels, by the order of a hash, and only its documents are fetched. Clean documents
    are weighted back to their number, so that scores are probabilities in the whole table.
    """
    marks = labels.select(F.col(doc_id).alias("labelled"), F.col(toxic).cast("int").alias("label")).dropna()
    classes = [marks.where(F.col("label") == k) for k in (0, 1)]
    drawn = [x.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_documents) for x in classes]
    texts = docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(drawn[0].unionAll(drawn[1])), "labelled").select("text", "label")
    words = [(WORD.findall(r.text), r.label) for r in sample.toLocalIterator()]
    model = fit_field(words[::2])
    fit_scores(model, words[1::2])
    counts = dict(marks.groupBy("label").count().collect())
    if counts.get(0) and counts.get(1):
        shares = [min(1.0, sample_documents / counts[k]) for k in (0, 1)]
        model.scale[0] += np.log(shares[0] / shares[1])
    return model


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), find_toxic(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("found.spans").alias("n_spans"),
    )
