"""Licence scan: a positional index of rare words finds known notices inside texts.

Every notice is indexed by its two rarest words, those with the highest inverse frequency over all notices, and
where they stand in it. A text's places of those words, shifted back to where the notice would begin, are
intersected; a start that both agree on is compared word by word. It counts if the notice's key phrase stands
there in full, and is scored by the weight of the notice's words that do.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# ASCII letters in lower case, digits and all bytes beyond ASCII make words; the rest parts them.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Notice:
    """Words of a notice as they are scanned, and the phrase in it that must be there."""

    label: str
    text: str
    key: str


# Phrases that name a licence by themselves.
PHRASES = [
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
]
# Customary notices of particular versions and of further licences.
NOTICES = [
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute"),
]


@dataclass(frozen=True)
class NoticeIndex:
    notices: Sequence[Notice]

    @cached_property
    def words(self) -> list[list[bytes]]:
        return [split_words(x.text) for x in self.notices]

    @cached_property
    def weight(self) -> dict[bytes, float]:
        """Inverse frequency of each word over the notices."""
        held = Counter(w for words in self.words for w in set(words))
        return {w: log(1 + len(self.notices) / n) for w, n in held.items()}

    @cached_property
    def postings(self) -> list[list[tuple[bytes, int]]]:
        """The two rarest words of each notice and their places; those of its key phrase, which must be there."""
        found = []
        for notice, words in zip(self.notices, self.words):
            once = [w for w in split_words(notice.key) if words.count(w) == 1]
            found.append([(w, words.index(w)) for w in sorted(once, key=lambda w: (-self.weight[w], w))[:2]])
        return found

    @cached_property
    def rare(self) -> frozenset[bytes]:
        return frozenset(w for posting in self.postings for w, _ in posting)

    def scan(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(notice, start, score) of each place; a notice may start before the text does."""
        if self.rare.isdisjoint(words):
            return []
        places = defaultdict(set)
        for i, word in enumerate(words):
            if word in self.rare:
                places[word].add(i)
        found = []
        for k, posting in enumerate(self.postings):
            starts = set.intersection(*({i - at for i in places.get(word, ())} for word, at in posting))
            if not starts:
                continue
            notice, key = self.words[k], split_words(self.notices[k].key)
            at = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            total = sum(map(self.weight.__getitem__, notice))
            for start in sorted(starts):
                if words[start + at : start + at + len(key)] == key:
                    same = (w for i, w in enumerate(notice, start) if 0 <= i < len(words) and words[i] == w)
                    found.append((k, start + at, sum(map(self.weight.__getitem__, same)) / total))
        return found


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def find_licenses(text: Column, notices: Sequence[Notice] = (*PHRASES, *NOTICES)) -> Column:
    """struct<n_words, places> of whole texts; places: where a notice's key phrase starts, from word 0.

    Each place has the number of its notice in `notices`, its label and its score from 0 to 1. A null text has
    no words. Notices may overlap: a version's notice also holds the phrase that names its licence.
    """
    index = NoticeIndex(tuple(notices))
    place = pa.struct([("notice", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())])

    @arrow_udf("n_words bigint, places array<struct<notice: int, label: string, start: bigint, score: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, found = [], []
            for x in batch:
                words = split_words(x.as_py() or "")
                counts.append(len(words))
                found.append([(k, index.notices[k].label, start, min(score, 1.0)) for k, start, score in index.scan(words)])
            rows = [[dict(zip(("notice", "label", "start", "score"), x)) for x in places] for places in found]
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, pa.list_(place))], ["n_words", "places"])

    return scan(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: where phrases name one, and the labels of all notices found."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = docs.select("doc_id", find_licenses(F.col("text")).alias("f")).select("doc_id", "f.*")
    found = found.withColumn("named", F.filter("places", lambda x: x["notice"] < len(PHRASES)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["start"]).alias("first_word"),
        F.array_max(F.col("named")["start"]).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places")["score"]), F.lit(0.0)).alias("score"),
    )
