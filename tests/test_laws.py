"""Properties that must hold whatever the input: input forms, reruns, row order."""

from __future__ import annotations

import itertools
import logging
import os

from pyspark.sql import functions as F

import compare
from incident_lake import jobs
from incident_lake.plans import bronze, gold, silver
from incident_lake.workspace import LakePaths


def _rows(df):
    return compare.normalize([tuple(r) for r in df.collect()])


def _listing(root):
    out = []
    for d, _, files in os.walk(root):
        for f in files:
            if not f.startswith(".") and not f.startswith("_"):
                out.append(os.path.relpath(os.path.join(d, f), root).split("/part-")[0])
    return sorted(set(out))


def test_every_mix_of_frames_and_folders_gives_the_same_gold(spark, small_dir, tmp):
    logging.disable(logging.WARNING)
    lake = LakePaths(tmp)
    frames = (
        jobs.silver_collisions(spark, small_dir),
        jobs.silver_holidays(spark, small_dir),
        jobs.silver_weather(spark, small_dir),
    )
    silver.write_silver_collisions(frames[0], lake.silver_collisions)
    silver.write_silver_holidays(frames[1], lake.silver_holidays)
    silver.write_silver_weather(frames[2], lake.silver_weather)
    folders = (lake.silver_collisions, lake.silver_holidays, lake.silver_weather)
    results = set()
    for i, mix in enumerate(itertools.product((0, 1), repeat=3)):
        inputs = [frames[k] if pick == 0 else folders[k] for k, pick in enumerate(mix)]
        out = gold.build_gold(spark, *inputs, os.path.join(tmp, f"gold{i}"))
        results.add(tuple(_rows(out)))
    assert len(results) == 1


def test_gold_view_can_be_defined_again(spark, small_dir, tmp):
    logging.disable(logging.WARNING)
    lake = LakePaths(tmp)
    stored = gold.build_gold(
        spark,
        jobs.silver_collisions(spark, small_dir),
        jobs.silver_holidays(spark, small_dir),
        jobs.silver_weather(spark, small_dir),
        lake.gold.root,
    )
    gold.register_gold_view(spark, lake.gold)
    gold.register_gold_view(spark, lake.gold)
    view = spark.sql("SELECT * FROM gold_data")
    assert view.schema == stored.schema and _rows(view) == _rows(stored)


def test_gold_counts_equal_enriched_rows(spark, small_dir):
    logging.disable(logging.WARNING)
    g = jobs.gold_cells(spark, small_dir).agg(F.sum("total_accidents")).first()[0]
    assert g == jobs.enrich_collisions(spark, small_dir).count()
    assert bronze.holiday_records(jobs.holiday_replies(spark, small_dir)).count() > 0
