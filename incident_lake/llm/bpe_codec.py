"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

The pairs of a pre-token wait in one bucket per merge rank. A two-level bitmap marks the buckets in use,
so the next rank is found by two find-first-set steps however many pairs wait, and a pre-token of n bytes
takes n merges at nearly constant cost each. Entries made stale by an earlier merge are skipped when met.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from incident_lake.llm.pretokens import split_pretokens, text_parts, tokenizer_file

KNOWN_PARTS = 800_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BIT = [1 << i for i in range(256)]


def merge_pretoken(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the pair of lowest rank merges first, of equal ones the leftmost.

    Each bitmap word covers 256 ranks; `used` has a bit for each word that isn't empty. A bucket is a heap
    of the positions where pairs of its rank start.
    """
    rank_of = ranks.get
    whole = rank_of(token)
    if whole is not None:
        return [whole]
    n = len(token)
    after = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n))  # where the part that ends here starts
    pair_rank = [-1] * n
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    used = 0
    for i in range(n - 1):
        rank = pair_rank[i] = rank_of(token[i : i + 2], -1)
        if rank in buckets:
            buckets[rank].append(i)
        elif rank >= 0:
            buckets[rank] = [i]
            word = rank >> 8
            words[word] = words.get(word, 0) | BIT[rank & 255]
            used |= BIT[word]
    while used:
        word = (used & -used).bit_length() - 1
        bits = words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & bits - 1
            if not bits:
                used &= used - 1
        if pair_rank[i] != rank:
            continue  # an earlier merge took part of this pair
        middle = after[i]
        end = after[i] = after[middle]
        before[end] = i
        pair_rank[middle] = -1
        for start, stop in ((before[i], i), (i, end)):
            if start >= 0 and stop < n:
                rank = pair_rank[start] = rank_of(token[start : after[stop]], -1)
                if rank in buckets:
                    heappush(buckets[rank], start)
                elif rank >= 0:
                    buckets[rank] = [start]
                    word = rank >> 8
                    words[word] = words.get(word, 0) | BIT[rank & 255]
                    used |= BIT[word]
            elif start >= 0:
                pair_rank[start] = -1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[token[i : after[i]]])
        i = after[i]
    return ids


class PartIds(dict):
    """Ids of parts of texts as little-endian 32-bit bytes, worked out when first asked for.

    Holds up to KNOWN_PARTS, and as many of the generation before, from which those still in use return.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_PARTS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            tokens = split_pretokens(part)
            if len(tokens) == 1:
                merged = merge_pretoken(part.encode(), self.ranks)
                ids = pack(f"<{len(merged)}i", *merged)
            else:
                ids = b"".join(map(self.__getitem__, tokens))
        self[part] = ids
        return ids


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def read_tokens(path: str) -> list[bytes]:
    """The bytes of each id."""
    ranks = read_ranks(path)
    return sorted(ranks, key=ranks.__getitem__)


@lru_cache(maxsize=2)
def known_ids(path: str) -> PartIds:
    return PartIds(read_ranks(path))


def encode_text(text: str | None, path: str) -> np.ndarray:
    known = known_ids(path)
    return np.frombuffer(b"".join(b"".join(map(known.__getitem__, x)) for x in text_parts(text or "")), "<i4")


def decode_ids(ids: list[int] | None, path: str) -> bytes:
    return b"".join(map(read_tokens(path).__getitem__, ids or ()))


def encode(text: Column, path: str) -> Column:
    """Token ids of whole texts as array<int>; a null or empty text has none."""

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [encode_text(x.as_py(), path) for x in batch]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""

    @arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decode_ids(x.as_py(), path) for x in batch], pa.binary())

    return text(ids)


def round_trip(text: Column, path: str) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: digests of the ids, in decimal and joined by commas, and
    of what they decode to. Encoding and decoding in one worker, it sends no ids through Spark."""

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decimal = list(map(str, range(len(read_tokens(path)))))
        for batch in batches:
            rows = []
            for x in batch:
                ids = encode_text(x.as_py(), path).tolist()
                joined = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), sha256(joined).hexdigest(), sha256(decode_ids(ids, path)).hexdigest()))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digests(text)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    path = tokenizer_file(RANKS_FILE, tokenizer_dir)
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("coded")).select("doc_id", "coded.*")
