"""Language-model scores from a lattice of subword pieces.

A word's probability is its marginal probability under a subword vocabulary: the sum over all ways to spell it in
pieces, by a forward recursion in log space. The vocabulary's own scores weight the pieces at first; then they learn
from the words of the training documents, each counted as often as it occurs.

The word table grows with the corpus and is never gathered in one place. Only words above a fixed share of all
tokens are broadcast, which bounds how many they can be; they cover most tokens, and the rare rest is joined.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from incident_lake.llm.letters import lower_ascii
from incident_lake.llm.pretokens import tokenizer_file
from incident_lake.workspace import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
FREQUENT = 1_000_000  # a word is frequent above a share of 1 / FREQUENT, so fewer than FREQUENT words are
PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
LAST_PIECE = 0.3  # probability that a word ends after a piece
PRIOR_WORDS = 1000
CALL_CHARS = 1 << 18


@lru_cache(maxsize=2)
def vocabulary_weights(path: str) -> dict[str, float]:
    """Log probability of each piece by the vocabulary's scores, which rank pieces from 0 down."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weights = {model.id_to_piece(i): 1 / (10 - model.get_score(i)) for i in pieces}
    total = sum(weights.values())
    return {piece: log(w / total) for piece, w in weights.items()}


class Lattice:
    """All spellings of words in weighted pieces, for many words at a time.

    Characters and places are kept in flat arrays over all words. A word has one place more than characters.
    """

    def __init__(self, weights: dict[str, float]) -> None:
        nodes = {"": 0}  # of the tree of all beginnings of pieces
        for piece in weights:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = sorted((nodes[x[:-1]] << 21 | ord(x[-1]), i) for x, i in nodes.items() if x)
        self.steps, self.reached = np.array([*steps, (1 << 62, 0)], np.int64).T.copy()
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[x] for x in weights]] = np.arange(len(weights))
        self.go_on, self.stop = log(1 - LAST_PIECE), log(LAST_PIECE)
        self.weight = np.array([*weights.values()]) + self.go_on
        self.byte = min(weights.values()) - log(256)

    def pieces_at(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, size, number and weight of each piece in the text, none of them beyond the end of its word.

        A character that no piece spells goes by its bytes, numbered one above the last piece.
        """
        start, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        size, spelt = 0, np.zeros(len(text), bool)
        while len(start):
            step = node << 21 | text[start + size]
            i = np.searchsorted(self.steps, step)
            begun = self.steps[i] == step
            start, node, size = start[begun], self.reached[i[begun]], size + 1
            whole = self.piece[node] >= 0
            number = self.piece[node[whole]]
            found.append((start[whole], np.full(len(number), size), number, self.weight[number]))
            if size == 1:
                spelt[start[whole]] = True
            more = start + size < ends[start]
            start, node = start[more], node[more]
        other = np.flatnonzero(~spelt)
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], text[other], side="right")
        found.append((other, np.ones_like(other), np.full(len(other), len(self.weight)), self.byte * n_bytes + self.go_on))
        return tuple(np.concatenate(x) for x in zip(*found))

    def spell(self, words: list[str], times: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word over all its spellings.

        Given how often each word occurs, how often each piece is expected in them instead.
        """
        text = np.frombuffer("".join(WORD_START + x for x in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(x) + 1 for x in words])
        word, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        start, size, number, weight = self.pieces_at(text, ends[word])
        stop = start + size + word[start]
        depth = start + size - (ends - sizes)[word[start]]
        order = np.lexsort((stop, depth))  # whatever leads to a place comes before what leads on from it
        stop, size, weight = stop[order], size[order], weight[order]
        first = np.flatnonzero(np.diff(stop, prepend=-1))  # of the pieces that stop at the same place
        bounds = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        heads = np.searchsorted(first, bounds)

        last = ends + np.arange(len(words))
        total = np.zeros(len(text) + len(words))  # log probability of all spellings up to a place
        for low, high, head, after in zip(bounds, bounds[1:], heads, heads[1:]):
            ways = total[stop[low:high] - size[low:high]] + weight[low:high]
            total[stop[first[head:after]]] = np.logaddexp.reduceat(ways, first[head:after] - low)
        if times is None:
            return total[last] - self.go_on + self.stop

        part = np.exp(total[stop - size] + weight - total[stop])
        share = np.zeros(len(total))  # of the occurrences, those that pass a place
        share[last] = times
        for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
            part[low:high] *= share[stop[low:high]]
            share[stop[low:high] - size[low:high]] += part[low:high]  # one stop a word here, so no start comes twice
        return np.bincount(number[order], part, len(self.weight) + 1)[:-1]


def by_size(words: pa.Array) -> Iterator[slice]:
    """Slices of a batch with about CALL_CHARS characters each, and at least one word."""
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // CALL_CHARS, prepend=-1))
    return map(slice, cuts, [*cuts[1:], len(words)])


def lattice_log10(word: Column, weights: dict[str, float]) -> Column:
    """Log10 marginal probability of each word over its spellings."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(weights)
        for batch in batches:
            words = batch.to_pylist()
            parts = [lattice.spell(words[part]) / log(10) for part in by_size(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(word)


def learn_weights(words: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """One step of expectation maximisation over words (word, c), c times each; the old weights count as PRIOR_WORDS."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(weights), np.zeros(len(weights))
        for batch in batches:
            found, times = batch["word"].to_pylist(), batch["c"].to_numpy()
            for part in by_size(batch["word"]):
                counts += lattice.spell(found[part], times[part])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"piece": np.array([*weights], object)[some], "n": counts[some]})

    sums = words.select("word", "c").mapInArrow(expected, "piece string, n double").groupBy("piece").agg(F.sum("n"))
    counts = dict(sums.collect())  # no more rows than the vocabulary has pieces
    total = sum(counts.values()) + PRIOR_WORDS
    return {piece: log((counts.get(piece, 0.0) + PRIOR_WORDS * exp(w)) / total) for piece, w in weights.items()}


def tokens(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    words = docs.select(*keep, F.explode(F.split(text, SPACE)).alias("word")).where(F.col("word") != "")
    return words.select(*keep, lower_ascii(F.col("word")).alias("word"))


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Texts are words and a closing token; a null text has only that one. The model learns from the documents where
    `learn` is true. base_score sums log10 of each token's count plus one half, over the sum of that; score is the
    model's log10 probability of the text: after each word it ends with the chance that training tokens are closing
    ones, or goes on with a word of the lattice. n_known: tokens that the training documents hold.

    The documents are numbered once and stored with their numbers in the shared folder, as another scan may split
    its input differently and then number the rows in another way.
    """
    path = os.path.join(shared_dir(docs.sparkSession), "lattice_lm", uuid.uuid4().hex)
    given = [F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")]
    docs.select(*given, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    docs = docs.sparkSession.read.parquet(path)
    counted = tokens(docs, "text", "learn").groupBy("word").agg(F.count_if("learn").alias("c"), F.count("*").alias("n")).checkpoint()
    ends = docs.agg(F.count_if("learn"), F.count("*")).first()
    in_words = counted.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.sum("n")).first()
    train, distinct, total = (in_words[0] or 0) + ends[0], in_words[1] + (ends[0] > 0), (in_words[2] or 0) + ends[1]
    end = (ends[0] + 0.5) / (train + 1)

    weights = learn_weights(counted.where("c > 0"), vocabulary_weights(vocabulary))
    known = (F.col("c") > 0).cast("long").alias("known")
    base = F.log10((F.col("c") + 0.5) / (train + 0.5 * (distinct + 1))).alias("base")
    score = (lattice_log10(F.col("word"), weights) + log10(1 - end)).alias("score")
    words = counted.select("word", "n", known, base, score).checkpoint()

    frequent = F.broadcast(words.where(F.col("n") > total / FREQUENT).drop("n"))
    sums = [F.count("*").alias("n"), *(F.sum(x).alias(x) for x in ("known", "base", "score"))]
    common = tokens(docs, "text", "row").join(frequent, "word").groupBy("row").agg(*sums)
    rare = tokens(docs, "text", "row").join(frequent, "word", "left_anti").join(words.drop("n"), "word").groupBy("row").agg(*sums)
    by_row = common.unionAll(rare).groupBy("row").agg(*(F.sum(x).alias(x) for x in ("n", "known", "base", "score")))

    end_base = log10((ends[0] + 0.5) / (train + 0.5 * (distinct + 1)))
    with_end = {"n": 1, "known": int(ends[0] > 0), "base": end_base, "score": log10(end)}
    full = {k: F.coalesce(k, F.lit(0)) + F.lit(v) for k, v in with_end.items()}
    return docs.select("row", "doc_id", "learn").join(by_row, "row", "left").select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        full["n"].cast("long").alias("n_tokens"),
        full["known"].cast("long").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        full["base"].alias("base_score"),
        full["score"].alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(docs, learn, tokenizer_file(PIECES_FILE, tokenizer_dir))
