"""Streaming ingest with restarts, on small files written by the test."""

from __future__ import annotations

import datetime as dt
import os
import re

from frames import holidays, weather
from incident_lake.plans import gold, silver
from incident_lake.schemas import RAW_COLLISIONS, SILVER_COLLISIONS
from incident_lake.sources.parquet import read_partitioned
from incident_lake.streaming import (
    compact_updates,
    latest_versions,
    read_latest_gold,
    read_streamed_gold,
    start_daily_stats_stream,
    start_latest_lines_stream,
    start_silver_collisions_stream,
)

D = dt.date


def _lines(spark, rows):
    """rows: (id, crash_date, borough, injured); other text columns null."""
    full = []
    for i, d, b, inj in rows:
        r = {f.name: None for f in RAW_COLLISIONS.fields}
        r.update(collision_id=i, crash_date=d, crash_time="1:00", borough=b, zip_code="1",
                 number_of_persons_injured=inj)
        full.append(r)
    return spark.createDataFrame(full, RAW_COLLISIONS)


BATCHES = [
    [(1, "01/01/2024", "BRONX", "1"), (1, "01/01/2024", "BRONX", "1"), (2, None, "BRONX", "0")],
    [(3, "01/02/2024", "BRONX", "x"), (4, "7/4/2021", None, "2")],
    [(5, "01/01/2024", "BRONX", "3")],
]


def test_silver_stream_survives_restarts(spark, tmp):
    landing, out, ckpt = (os.path.join(tmp, p) for p in ("landing", "silver", "ckpt"))
    for batch in BATCHES:
        _lines(spark, batch).write.mode("append").parquet(landing)
        start_silver_collisions_stream(spark, landing, out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    start_silver_collisions_stream(spark, landing, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_partitioned(spark, out, SILVER_COLLISIONS).collect())
    want = sorted(
        tuple(r)
        for r in silver.standardize_collisions(_lines(spark, [r for b in BATCHES for r in b])).collect()
    )
    assert got == want and len(got) == 5


def test_gold_stream_follows_late_lines_and_late_weather(spark, tmp):
    """The weather of 1 January arrives between two restarts and moves that day's crashes."""
    landing, updates, ckpt = (os.path.join(tmp, p) for p in ("landing", "updates", "ckpt"))
    h = holidays(spark, [(D(2024, 1, 1), "New Year", ["Public"])])
    w = weather(spark, [])
    for i, batch in enumerate(BATCHES):
        _lines(spark, batch).write.mode("append").parquet(landing)
        start_daily_stats_stream(spark, landing, updates, ckpt).awaitTermination()
        if i == 1:
            w = weather(spark, [(D(2024, 1, 1), 1.0, 0.0, True, False, False)])
        so_far = silver.standardize_collisions(_lines(spark, [r for b in BATCHES[: i + 1] for r in b]))
        got = sorted(map(repr, read_streamed_gold(spark, updates, h, w).collect()))
        assert got == sorted(map(repr, gold.daily_stats(so_far, h, w).collect()))
    jan1 = [r for r in read_streamed_gold(spark, updates, h, w).collect() if r["date"] == D(2024, 1, 1)]
    assert [(r["total_accidents"], r["has_rain"]) for r in jan1] == [(3, True)]


def test_reads_after_compaction_skip_older_batches(spark, tmp):
    landing, updates, ckpt, first, second = (os.path.join(tmp, p) for p in ("landing", "updates", "ckpt", "c1", "c2"))
    h, w, keys = holidays(spark, []), weather(spark, []), gold.CELL_PLACE
    for i, batch in enumerate(BATCHES):
        _lines(spark, batch).write.mode("append").parquet(landing)
        start_daily_stats_stream(spark, landing, updates, ckpt).awaitTermination()
        if i == 1:
            compact_updates(spark, updates, keys, first)
    full = sorted(map(repr, read_streamed_gold(spark, updates, h, w).collect()))
    merged = read_streamed_gold(spark, updates, h, w, compacted=first)
    assert sorted(map(repr, merged.collect())) == full
    plan = latest_versions(spark, updates, keys, first)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+L?\), \(batch_id#\d+L? > 1\)\]", plan)
    compact_updates(spark, updates, keys, second, first)
    assert sorted(map(repr, read_streamed_gold(spark, updates, h, w, compacted=second).collect())) == full


def test_corrections_replace_earlier_lines(spark, tmp):
    landing, updates, ckpt = (os.path.join(tmp, p) for p in ("landing", "updates", "ckpt"))
    h, w = holidays(spark, []), weather(spark, [])
    # (arrival, id, date, borough, injured): 1 moves to another borough, 2 loses its date, 3's older line comes last.
    arrivals = [
        [(1, 1, "1/1/2024", "BRONX", "1"), (2, 2, "1/1/2024", "BRONX", "1"), (9, 3, "1/2/2024", "QUEENS", "5")],
        [(4, 1, "1/1/2024", "QUEENS", "2"), (5, 2, None, "BRONX", "1"), (3, 3, "1/2/2024", "BRONX", "1")],
    ]
    for batch in arrivals:
        lines = _lines(spark, [(i, d, b, n) for _, i, d, b, n in batch])
        order = spark.createDataFrame([(i, a) for a, i, *_ in batch], "collision_id bigint, arrival_id bigint")
        df = lines.join(order, "collision_id")
        df.write.mode("append").parquet(landing)
        start_latest_lines_stream(spark, landing, updates, ckpt, df.schema).awaitTermination()
    got = {(r.date, r.borough, r.total_accidents, r.number_of_persons_injured) for r in read_latest_gold(spark, updates, h, w).collect()}
    assert got == {(D(2024, 1, 1), "QUEENS", 1, 2), (D(2024, 1, 2), "QUEENS", 1, 5)}
