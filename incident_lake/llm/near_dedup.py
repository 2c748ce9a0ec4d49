"""Near-duplicate removal: 64-bit SimHash fingerprints joined within a few bits, exactly.

Fingerprints are compared in shards. Two that differ in at most r bits agree on all but r of any k blocks of
bits, so each is dealt to one shard for every choice of k - r blocks, by their value. A shard is searched as a
vantage-point tree: it splits by Hamming distance to one of its members, and across the split only the two
shells that the triangle inequality leaves within reach are compared. (A tree over all fingerprints at once
would hardly prune: unrelated ones lie 32 bits apart, give or take the radius.)

A shard passes on one link for each fingerprint at most, to the lowest one that it hangs together with. Groups
of copies therefore cost no pairs, and what is already linked isn't compared again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from incident_lake.llm.memory import held
from incident_lake.workspace import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SHARD = 256  # fingerprints that share a shard by chance, at most
LEAF = 64
GROUP = 50_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority's among the hashes of all word shingles, repeats included; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    flat = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(found))
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(flat[a:b], SEED) for a, b in spans], ">u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts as a signed 64-bit number. A-Z count as a-z; a null text has no words."""

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held("fingerprints", lambda: None)  # lets go of what other operators remember
        for batch in batches:
            yield pa.array([text_fingerprint(x.as_py(), words) for x in batch], pa.int64())

    return simhash(text)


class Links:
    """Groups of the members of a shard, joined as the vantage-point tree meets close ones.

    Each member points at a lower one of its group, or at itself if it is the lowest.
    """

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        self.lower = np.arange(len(prints))

    def group(self, members: np.ndarray) -> np.ndarray:
        """The lowest member of each one's group."""
        found = self.lower[members]
        while (self.lower[found] != found).any():
            found = self.lower[found]
        self.lower[members] = found
        return found

    def join(self, members: np.ndarray) -> None:
        """Make one group of those of all these members."""
        found = self.group(members)
        self.lower[found] = found.min()

    def distance(self, members: np.ndarray, one: int) -> np.ndarray:
        return np.bitwise_count(self.prints[members] ^ self.prints[one])

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the close ones of two sets, those apart so far."""
        for part in np.array_split(a, len(a) * len(b) // 1_000_000 + 1):
            close = self.group(part)[:, None] != self.group(b)
            if close.any():
                close &= np.bitwise_count(self.prints[part][:, None] ^ self.prints[b]) <= self.radius
                for row in np.flatnonzero(close.any(1)):
                    self.join(np.append(b[close[row]], part[row]))

    def search(self, members: np.ndarray) -> None:
        """Join all close members of one branch."""
        while len(members) > LEAF:
            vantage = members[len(members) // 2]
            away = self.distance(members, vantage)
            self.join(members[away <= self.radius])
            found = self.group(members)
            groups, sizes = np.unique(found, return_counts=True)
            if 2 * sizes.max() > len(members):  # a crowd that is linked needs no search within itself
                crowd = found == groups[sizes.argmax()]
                self.across(members[crowd], members[~crowd])
                members = members[~crowd]
                continue
            middle = np.median(away)
            inner = away <= middle
            if inner.all():
                inner = away < middle
            edge = int(away[inner].max())
            self.across(members[inner & (away > edge - self.radius)], members[~inner & (away <= edge + self.radius)])
            self.search(members[inner])
            members = members[~inner]
        self.compare(members, members)

    def across(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the close ones of two branches, following only what lies within the radius of a split."""
        if len(a) == 0 or len(b) == 0 or len(np.unique(self.group(np.append(a, b)))) == 1:
            return
        if len(a) * len(b) <= LEAF * LEAF * 16:
            self.compare(a, b)
            return
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        vantage = large[len(large) // 2]
        of_large, of_small = self.distance(large, vantage), self.distance(small, vantage)
        middle = np.median(of_large)
        inner = of_large <= middle
        if inner.all():
            self.compare(large, small[of_small <= middle + self.radius])
            return
        self.across(large[inner], small[of_small <= middle + self.radius])
        self.across(large[~inner], small[of_small > middle - self.radius])


def shard_links(prints: np.ndarray, shards: np.ndarray, radius: int) -> pd.DataFrame:
    """Links from fingerprints to the lowest one of their group, shard by shard.

    Small shards are compared all at once, each fingerprint with those one, two, ... places further on.
    """
    order = np.lexsort((prints, shards))
    prints, shards = prints[order].view(np.uint64), shards[order]  # bits are counted right on unsigned numbers
    starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
    sizes = np.diff(np.append(starts, len(shards)))
    found = []
    small = np.repeat(sizes <= LEAF, sizes)
    few, of = prints[small], shards[small]
    for step in range(1, int(sizes[sizes <= LEAF].max(initial=1))):
        close = (of[step:] == of[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= radius)
        found.append((few[step:][close], few[:-step][close]))
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
        links = Links(prints[start : start + size], radius)
        links.search(np.arange(size))
        group = links.group(np.arange(size))
        linked = group != np.arange(size)
        found.append((links.prints[linked], links.prints[group[linked]]))
    a, b = (np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in (zip(*found) if found else ((), ())))
    return pd.DataFrame({"a": a, "b": b})


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `fingerprint`) within `max_bits` bits."""
    n = prints.count()
    blocks = next(k for k in range(max_bits + 1, 65) if n >> (64 * (k - max_bits) // k) <= SHARD or k == 2 * max_bits)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept) for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    dealt = prints.select("fingerprint", F.explode(keys).alias("shard"))
    groups = n * len(masks) // GROUP + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return shard_links(rows["fingerprint"].to_numpy(), rows["shard"].to_numpy(), max_bits)

    return dealt.groupBy(F.pmod("shard", F.lit(groups)).alias("g")).applyInPandas(link, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """Lowest member of each connected component: (node, root) for every node of `links` (a, b) but the roots.

    Every node is tied to its lowest neighbour again and again, from above and from below in turn, until
    nothing moves. Each round is stored in the checkpoint folder.
    """
    shared_dir(links.sparkSession)
    state, edges = None, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root")
    while True:
        edges = edges.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        above = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(lowest, "node")
        edges = below.select(F.col("root").alias("node"), F.col("low").alias("root")).unionAll(lowest.toDF("node", "root"))
        edges = edges.where("node <> root")


def group_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Documents hang together when a chain of fingerprints, each within `max_bits` bits of the next, leads from
    one to the other; component_id is the smallest id among them. Texts without a word share fingerprint 0.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")).checkpoint()
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_links(owners.select("fingerprint"), max_bits))
    tied = owners.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    tied = tied.withColumn("root", F.coalesce("root", "fingerprint"))
    first = tied.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(tied.join(first, "root").select("fingerprint", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document, by id, of each group; all columns stay.

    The documents are numbered once and stored with their numbers in the shared folder, as a second scan may
    split its input differently and then number the rows in another way.
    """
    path = os.path.join(shared_dir(docs.sparkSession), "near_dedup", uuid.uuid4().hex)
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col("doc")[doc_id].alias("id"), "row")
    grouped = group_documents(rows.select(key.alias("key"), F.col("doc")[text].alias("text")), "key", "text")
    kept = grouped.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
