"""Token counts by rank-synchronous merging of many pre-tokens at once.

A batch of pre-tokens lies end to end in one array of symbols. In each step every pre-token applies its
own lowest-ranked pair, all in the same few array operations, until none has a pair left; the symbols that
remain are its tokens. A part of a text met before in the same worker is not merged again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from incident_lake.llm.pretokens import split_pretokens, text_parts, tokenizer_file

NO_PAIR = np.iinfo(np.int32).max
KNOWN_PARTS = 600_000
GROUP_PARTS = 300_000
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def byte_symbols() -> list[str]:
    """The character that stands for each byte: its own if that is visible, else one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE tokenizer file as sorted arrays.

    Every merge joins symbols that earlier merges made, so all places of a pair may merge in one step.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocab = content["model"]["vocab"]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in content["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        self.of_byte = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]
        self.special = [x["content"] for x in content["added_tokens"]]
        self.known = {"": 0}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NO_PAIR)

    def count(self, tokens: list[bytes]) -> np.ndarray:
        """How many symbols remain of each of these non-empty pre-tokens."""
        sizes = np.array([len(x) for x in tokens])
        counts = np.zeros(len(tokens), np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), sizes)
        ranks = np.append(self.pair_ranks(symbols[:-1], symbols[1:]), NO_PAIR)
        ranks[np.cumsum(sizes) - 1] = NO_PAIR
        while len(symbols):
            first = np.append(True, owner[1:] != owner[:-1])
            starts = np.flatnonzero(first)
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            if (done := lowest == NO_PAIR).any():
                counts[owner[starts[done]]] = sizes[done]
                rest = np.repeat(~done, sizes)
                symbols, owner, ranks, lowest, sizes = symbols[rest], owner[rest], ranks[rest], lowest[~done], sizes[~done]
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            if (close := np.diff(at) == 1).any():  # a run such as a a a merges from the left
                order = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(True, ~close), order, 0))
                at = at[(order - run) % 2 == 0]
            if not len(at):
                continue
            symbols[at] = self.merged[ranks[at]]
            last = owner[at + 1] != owner[np.minimum(at + 2, len(owner) - 1)]
            last |= at + 2 >= len(owner)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            at -= np.arange(len(at))
            ranks[at] = NO_PAIR
            inner = at[~last]
            ranks[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
            left = at[at > 0] - 1
            left = left[owner[left] == owner[left + 1]]
            ranks[left] = self.pair_ranks(symbols[left], symbols[left + 1])
        return counts

    def count_texts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; the string of a special token counts as that one token."""
        totals = np.zeros(len(texts), np.int64)
        group: list[tuple[int, list[str]]] = []
        size = 0
        special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        for row, text in enumerate(texts):
            segments = special.split(text or "")
            totals[row] = len(segments) - 1
            for segment in segments:
                for parts in text_parts(segment):
                    group.append((row, parts))
                    size += len(parts)
                    if size >= GROUP_PARTS:
                        self.add_counts(group, totals)
                        group, size = [], 0
        self.add_counts(group, totals)
        return totals

    def add_counts(self, group: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        if len(self.known) > KNOWN_PARTS:
            self.known = {"": 0}
        new = set().union(*(parts for _, parts in group)).difference(self.known)
        split = {part: split_pretokens(part) for part in new}
        if tokens := list(set().union(*split.values()).difference(self.known)):
            self.known.update(zip(tokens, self.count([x.encode() for x in tokens]).tolist()))
        self.known.update((part, sum(map(self.known.__getitem__, tokens))) for part, tokens in split.items())
        for row, parts in group:
            totals[row] += sum(map(self.known.__getitem__, parts))


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of whole texts, 0 for a null or empty one."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(merge_table(path).count_texts(batch.to_pylist()))

    return count(text)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than `limit` tokens."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    docs = docs.withColumn("n_tokens", count_tokens(F.col("text"), tokenizer_file(TOKENIZER_FILE, tokenizer_dir)))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
