"""Passages that repeat themselves over and over: stretches of a text's words with a period.

A run is a stretch of words, at least twice as long as its smallest period, that can't be extended keeping that
period. Runs are found by matching the text within itself. Any run holds a block of 2, 4, 8, ... words that stands
at a multiple of its own length and comes again one period later. The places where a block occurs lie together in
the suffix array; a wavelet tree over it tells the next one from a given place on. Places that follow one another
closely form a progression, which is taken as a whole. Each distance found is a candidate period, and is confirmed
by extending the match to both sides.

Many documents are searched in one array. A word of one document never equals one of another there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MIN_WORDS = 12
GROUP_WORDS = 200_000  # documents are searched together up to this size; a longer one is searched alone


class WaveletTree:
    """Numbers in a given order, split by their bits from the highest on."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.size = len(values)
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            zero = (values >> bit) & 1 == 0
            packed = np.packbits(zero, bitorder="little")
            words = np.append(np.pad(packed, (0, -len(packed) % 8)).view("<u8"), np.uint64(0))
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((bit, words, before, int(zero.sum())))
            values = np.concatenate([values[zero], values[~zero]])

    @staticmethod
    def zeros(words: np.ndarray, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the first `place` numbers have a zero bit."""
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[place >> 6] + np.bitwise_count(words[place >> 6] & below)

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at the places low to high are smaller than `value`."""
        found = np.zeros(len(low), np.int64)
        for bit, words, before, split in self.levels:
            a, b = self.zeros(words, before, low), self.zeros(words, before, high)
            one = (value >> bit) & 1 == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, split + low - a, a), np.where(one, split + high - b, b)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number at the places low to high that has `rank` smaller ones there."""
        found = np.zeros(len(low), np.int64)
        for bit, words, before, split in self.levels:
            a, b = self.zeros(words, before, low), self.zeros(words, before, high)
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found += one.astype(np.int64) << bit
            low, high = np.where(one, split + low - a, a), np.where(one, split + high - b, b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray, none: int) -> np.ndarray:
        """The smallest number from `value` on at the places low to high, or `none`."""
        rank = self.smaller(low, high, value)
        found = np.full(len(low), none, np.int64)
        some = rank < high - low
        found[some] = self.ranked(low[some], high[some], rank[some])
        return found


class SelfMatches:
    """Suffix array of a sequence with the ranks of its blocks of 1, 2, 4, ... places, from which it is built."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        self.order = np.argsort(codes, kind="stable")
        self.ranks: list[np.ndarray] = []
        #: For each block length from 2 on: where repeated blocks stand, and their places in the suffix array.
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.repeated = np.empty(0, np.int64)
        places, keys, rank = np.arange(self.size), codes[self.order], np.empty(self.size, np.int32)
        while len(places):
            first = np.append(True, keys[1:] != keys[:-1])
            start = places[first]
            sizes = np.diff(np.append(np.flatnonzero(first), len(places)))
            rank[self.order[places]] = np.repeat(start, sizes)
            self.ranks.append(rank.copy())
            again = np.repeat(sizes > 1, sizes)
            low, sizes = np.repeat(start, sizes)[again], np.repeat(sizes, sizes)[again]
            places = places[again]
            at, step = self.order[places], 1 << len(self.ranks) - 1
            if step == 2:
                self.repeated = places
            if step >= 2:
                own = at % step == 0
                self.blocks.append((at[own], low[own], low[own] + sizes[own]))
            following = np.where(at + step < self.size, rank[np.minimum(at + step, self.size - 1)], -1)
            keys = rank[at].astype(np.int64) * (self.size + 1) + following + 1
            by_key = np.argsort(keys, kind="stable")
            self.order[places], keys = at[by_key], keys[by_key]

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places from a and b on are equal; a < b."""
        at = b.copy()
        for k in reversed(range(len(self.ranks))):
            inside = np.minimum(at, self.size - 1)
            equal = (at < self.size) & (self.ranks[k][inside - b + a] == self.ranks[k][inside])
            at += equal.astype(np.int64) << k
        return at - b

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places before a and b are equal; a < b."""
        at = a.copy()
        for k in reversed(range(len(self.ranks))):
            start = np.maximum(at - (1 << k), 0)
            equal = (at >= 1 << k) & (self.ranks[k][start] == self.ranks[k][start + b - a])
            at -= equal.astype(np.int64) << k
        return a - at


def progression_periods(
    text: SelfMatches, block: np.ndarray, first: np.ndarray, gap: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Candidates (place, period) from blocks that come again at first, first + gap, ... up to last.

    The block and its copies each lie in a stretch of period `gap`. If both lie in the same one, there is no other
    period. Otherwise the two stretches begin or end one period apart, unless they touch: then each place counts.
    """
    start, end = (block - text.behind(block, block + gap), block + gap + text.ahead(block, block + gap))
    other, other_end = first - text.behind(first, first + gap), first + gap + text.ahead(first, first + gap)
    apart = other != start
    touching = np.flatnonzero(apart & (end >= other))
    number = (last[touching] - first[touching]) // gap[touching] + 1
    each = np.repeat(touching, number)
    turn = np.arange(len(each)) - np.repeat(np.cumsum(number) - number, number)
    aligned = [(block[apart], period[apart]) for period in (other - start, other_end - end)]
    places, periods = zip(*aligned, (block[each], first[each] + turn * gap[each] - block[each]))
    return np.concatenate(places), np.concatenate(periods)


def candidate_periods(text: SelfMatches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which a block comes again, for each block length."""
    if not len(text.repeated):
        return
    tree = WaveletTree(text.order[text.repeated], text.size.bit_length())
    for k, (block, low, high) in enumerate(text.blocks, 1):
        size = 1 << k
        low, high = (np.searchsorted(text.repeated, x) for x in (low, high))
        until = block + 4 * size - 2
        start = block + (1 if size == 2 else 2 * size - 1)
        while len(block):
            found = tree.successor(low, high, start, text.size)
            live = found <= np.minimum(until, text.size - 1)
            block, low, high, until, found = (x[live] for x in (block, low, high, until, found))
            following = tree.successor(low, high, found + 1, text.size)
            dense = (following - found <= size // 2) & (following < text.size) & (size > 2)
            yield block[~dense], (found - block)[~dense]
            start = following
            if dense.any():
                first, gap = found[dense], (following - found)[dense]
                end = first + gap + text.ahead(first, first + gap)
                last = first + (end - size - first) // gap * gap
                yield progression_periods(text, block[dense], first, gap, np.minimum(last, until[dense]))
                start[dense] = last + 1


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), by start and period.

    A run has at least `min_words` places, which must be 5 or more: shorter ones may hold no block of two.
    """
    if min_words < 5:
        raise ValueError("min_words must be at least 5")
    text = SelfMatches(codes)
    runs = [np.empty((0, 3), np.int64)]
    for place, period in candidate_periods(text):
        good = (period > 0) & (place + period < text.size)
        place, period = np.unique(np.stack([place[good], period[good]]), axis=1) if good.any() else (place[:0], period[:0])
        before = text.behind(place, place + period)
        length = before + period + text.ahead(place, place + period)
        long = length >= np.maximum(min_words, 2 * period)
        runs.append(np.unique(np.stack([place - before, length, period], axis=1)[long], axis=0))
    found = np.concatenate(runs)
    # A stretch has all multiples of its period as periods too; the smallest counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def search_texts(texts: list[bytes], min_words: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and the text without the repetitions."""
    words = [x.split() for x in texts]
    starts = np.cumsum([0, *map(len, words)])
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter((number[w] for x in words for w in x), np.int64, starts[-1])
    codes = codes * len(texts) + np.repeat(np.arange(len(texts)), np.diff(starts))
    runs = find_runs(codes, min_words)
    edges = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    cuts = np.searchsorted(runs[:, 0], starts)
    for i, own in enumerate(words):
        found = runs[cuts[i] : cuts[i + 1]] - [starts[i], 0, 0]
        yield found, b" ".join(compress(own, kept[starts[i] : starts[i + 1]].tolist()) if len(found) else own)


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """struct<runs: array<struct<start, length, period>>, collapsed> of whole texts.

    Words are what stands between ASCII white space, numbered from 0. `collapsed` has one blank between words and
    leaves out all of a run but its first period. A null text has no words.
    """

    @arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[tuple[np.ndarray, bytes]] = []
            group, size = [], 0
            for text in batch:
                group.append((text.as_py() or "").encode())
                size += len(group[-1]) // 6
                if size > GROUP_WORDS:
                    found += search_texts(group, min_words)
                    group, size = [], 0
            found += search_texts(group, min_words) if group else []
            rows = np.concatenate([np.empty((0, 3), np.int64), *(runs for runs, _ in found)])
            ends = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["start", "length", "period"])
            texts = pa.array([x for _, x in found], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, runs), texts], ["runs", "collapsed"])

    return search(text)


def describe_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts. exponent_milli: how often its period fits into it, in thousandths.
    Without a run the columns about it are null. Rows with equal or null ids are kept apart.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(F.col(text), min_words).alias("f")).select("doc_id", "f.*")
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.p")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
