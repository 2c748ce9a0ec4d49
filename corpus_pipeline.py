"""Preparation of a training corpus: four stages, each stored before the next begins.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import logging
import os
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lake.llm import language_id, near_dedup, packing, quality_rules
from incident_lake.workspace import shared_dir

MIN_LANGUAGE_SCORE = 0.3

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes boilerplate lines, and documents that are too short, repetitive or made of such lines."""
    return quality_rules.clean_documents(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents without a letter or with a low score in every labelled language; fills in missing labels.

    With few labelled languages, text in another one mostly passes as the labelled one that is most like it: the
    best of n scores is 1 / n at least.

    Without any labelled text there is nothing to tell languages by: documents with a letter stay, as `und`.
    """
    network = language_id.train(docs)
    # Behind a generator the network reads each text once; a filter on a plain column would have it read them twice.
    found = F.explode(F.array(language_id.identify(F.col("text"), network))).alias("found")
    found = docs.select(F.struct(*docs.columns).alias("doc"), found)
    known = F.col("found.score") >= MIN_LANGUAGE_SCORE  # 0 without a letter
    if network.languages != [language_id.UNKNOWN]:
        known &= F.col("found.lang") != language_id.UNKNOWN
    new = {"lang": F.coalesce("doc.lang", "found.lang")}
    return found.where(known).select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every document its place in the training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", apply_quality_rules),
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored under the shared folder and read again."""
    out = os.path.join(shared_dir(spark), "corpus_pipeline", uuid.uuid4().hex)
    log.info("results of the stages are stored in %s", out)
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(out, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).groupBy().agg(F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
