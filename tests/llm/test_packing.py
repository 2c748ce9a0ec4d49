import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_lake.llm import packing, pretokens


def expected_ids(texts):
    library = Tokenizer.from_file(pretokens.tokenizer_file(packing.TOKENIZER_FILE))
    return [library.encode(x or "", add_special_tokens=False).ids + [0] for x in texts]


def check(rows, texts, capacity):
    """Pieces restore their documents, and sequences have neither gaps nor overlaps."""
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len(documents) == len(texts)
    for i, ids in enumerate(expected_ids(texts)):
        pieces = sorted(documents[i], key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), capacity))
        assert [r.length for r in pieces] == [len(ids[s : s + capacity]) for s in range(0, len(ids), capacity)]
        crcs = [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in pieces]
        assert [r.ids_crc32 for r in pieces] == crcs
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= capacity
    return len(sequences)


def test_packs_whole_documents(spark, documents):
    rng = random.Random(1)
    words = ["Thé", "don't", "x\x1cy", "A.B,c", "12345", "İstanbul", "ΟΔΟΣ", "é", "<|endoftext|>", "日本語", "\t", "ok"]
    texts = [" ".join(rng.choices(words, k=int(rng.expovariate(1 / 40)))) + rng.choice(["", "\n", "\r\n z"]) for _ in range(400)]
    texts += [None, "", "word " * 5000, "y" * 3000, texts[0]]
    docs = documents(texts).withColumns({"sequence_id": F.lit("own"), "row": F.lit(0)})
    rows = packing.pack_documents(docs, capacity=100).collect()
    used = check(rows, texts, 100)
    assert used <= 1.01 * sum(r.length for r in rows) / 100 + 1


def test_several_groups_repeated_ids_and_empty_tables(documents):
    docs = documents(["a b c", None] * 50).withColumn("doc_id", F.lit(None).cast("long"))
    rows = packing.pack_documents(docs, capacity=8, group_documents=20).collect()
    assert len(rows) == 100 and len({(r.sequence_id, r.offset) for r in rows}) == 100
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_hardly_more_sequences_than_tokens_need():
    lengths = np.random.default_rng(2).lognormal(6.2, 1.2, 20_000).astype(int) % 2048 + 1
    sequence, offset = packing.pack_lengths(lengths)
    loads = np.bincount(sequence, lengths)
    assert loads.max() <= 2048 and len(loads) <= 1.002 * lengths.sum() / 2048
