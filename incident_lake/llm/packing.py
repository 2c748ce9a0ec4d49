"""Packing of tokenised documents into training sequences of a fixed size, by sum of squares.

Each piece of a document goes where the sum of the squared numbers of open sequences per residual gap
becomes smallest. That keeps gaps of every size at hand, so hardly a sequence ends up with space unused.

Documents are packed in groups of bounded size, each by one task; the few open ends of a group don't grow
with the corpus. Only ids, lengths and checksums are shuffled, never texts or tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from incident_lake.llm.memory import held
from incident_lake.llm.pretokens import text_pieces, tokenizer_file

CAPACITY = 2048
DOCUMENT_END = 0
GROUP_DOCUMENTS = 100_000
SMALLEST_SHARE = 0.1
KNOWN_BYTES = 92 << 20  # of remembered words, twice
WORD_BYTES = 200  # that a remembered word takes beside its letters and ids
GROUP_CHARS = 1 << 21
CALL_WORDS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"


class WordIds:
    """Token ids of texts by a tokenizer that never joins tokens across white space.

    A text is cut at blanks and line ends, and each distinct part is tokenised once while it is remembered:
    the last KNOWN_BYTES of parts, and those of the generation before that still occur.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def learn(self, words: list[str]) -> None:
        for i in range(0, len(words), CALL_WORDS):
            part = words[i : i + CALL_WORDS]
            coded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(part)), side="right")
            start = 0
            for word, end in zip(part, ends.tolist()):
                self.known[word] = ids[start:end]
                start = end
            self.size += len(part) * WORD_BYTES + sum(map(len, part)) + len(ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn. New words of many texts are tokenised in one call."""
        begun: list[bytes] = []
        group: list[list[str] | None] = []  # words of a piece, or None where a text ends
        size = 0
        for text in texts:
            for piece in text_pieces(text or ""):
                group.append(piece.replace("\n", " ").split(" "))
                size += len(piece)
                if size > GROUP_CHARS:
                    yield from self.finish_texts(group, begun)
                    group, size = [], 0
            group.append(None)
        yield from self.finish_texts(group, begun)

    def finish_texts(self, group: list[list[str] | None], begun: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of the texts that end in a group; those of an unfinished one are kept in `begun`."""
        if self.size > KNOWN_BYTES:
            self.older = self.known
            self.forget()
        new = set().union(*filter(None, group)).difference(self.known)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known.update(again)
        self.size += len(again) * WORD_BYTES + sum(map(len, again)) + sum(map(len, again.values()))
        self.learn([word for word in new if word not in again])
        for words in group:
            if words is None:
                yield np.frombuffer(b"".join(begun), "<u4")
                begun.clear()
            else:
                begun.append(b"".join(map(self.known.__getitem__, words)))


def token_pieces(text: Column, path: str, capacity: int = CAPACITY) -> Column:
    """A text's tokens and a closing id 0, cut every `capacity` ids: array of (start, length, ids_crc32).

    A null text is an empty one: a single piece with the closing id.
    """

    @arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = held(("word ids", path), lambda: WordIds(path))
        for batch in batches:
            found, ends = [], [0]
            for ids in words.encode(x.as_py() for x in batch):
                ids = np.append(ids, np.uint32(DOCUMENT_END)).astype("<u4")
                parts = [(i, ids[i : i + capacity]) for i in range(0, len(ids), capacity)]
                found += [(start, len(part), zlib.crc32(part.tobytes())) for start, part in parts]
                ends.append(len(found))
            columns = [pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), (), ()))]
            rows = pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(np.array(ends, np.int32), rows)

    return pieces(text)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, placed one after the other by sum of squares.

    `count[h]` is the number of open sequences filled up to h. Moving one of them to h + n changes the
    sum by twice count[h + n] - count[h], and a constant that is lower where the sequence becomes full.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    filled_to: list[list[int]] = [[] for _ in range(capacity)]
    opened = 0
    for i, n in enumerate(lengths.tolist()):
        change = np.where(count[: capacity + 1 - n] > 0, count[n:] - count[: capacity + 1 - n], capacity * len(lengths))
        change = 2 * change
        change[-1] -= 1
        level = int(change.argmin())
        if count[level] and change[level] <= 2 * count[n] - 1:
            sequence[i] = filled_to[level].pop()
            count[level] -= 1
        else:
            sequence[i], level = opened, 0
            opened += 1
        offset[i] = level
        if level + n < capacity:
            filled_to[level + n].append(sequence[i])
            count[level + n] += 1
    return sequence, offset


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length.

    Lengths over half the capacity can't share a sequence, so they open theirs first; then come the others
    in mixed order, and last the smallest of them, which close the remaining gaps.
    """
    order = np.argsort(-lengths, kind="stable")
    half = int((lengths > capacity // 2).sum())
    late = len(order) - int((len(order) - half) * SMALLEST_SHARE)
    order[half:late] = np.random.default_rng(0).permutation(order[half:late])
    sequence, offset = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    sequence[order], offset[order] = place(lengths[order], capacity)
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence.

    doc_id; piece: number from 0; start: ids of the document before it; length; ids_crc32: checksum of its
    ids as little-endian 32-bit numbers; sequence_id; offset: ids of the sequence before it. Other columns
    are not carried. Documents may share an id or have none: each row is packed by itself.
    """
    groups = docs.count() // group_documents + 1
    cut = token_pieces(F.col(text), tokenizer_file(TOKENIZER_FILE, tokenizer_dir), capacity)
    rows = docs.select(F.col(doc_id).alias("doc_id"), cut.alias("pieces"), F.monotonically_increasing_id().alias("row"))
    pieces = rows.select("doc_id", F.posexplode("pieces").alias("piece", "at"), "row").select(
        "doc_id", "piece", "at.*", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("pack")
    )
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = T.StructType([*pieces.select(*kept).schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group[kept].assign(sequence_id=(int(group["pack"].iloc[0]) << 40) + sequence, offset=offset)

    return pieces.groupBy("pack").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), tokenizer_dir)
