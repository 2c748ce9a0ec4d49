"""Places, deliveries and the quarantine on small hand-made lines with their expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import holidays, weather
from incident_lake import jobs
from incident_lake.plans import deliveries, quarantine
from incident_lake.schemas import RAW_COLLISIONS
from incident_lake.settings import METRICS

D = dt.date


def lines(spark, rows, **extra):
    """Made-up lines from dicts; what they leave out is null, or "0" for a count."""
    empty = {f.name: "0" if f.name in METRICS else None for f in RAW_COLLISIONS.fields}
    return spark.createDataFrame([empty | {"collision_id": i} | r for i, r in enumerate(rows)], RAW_COLLISIONS)


def delivered(spark, rows):
    """rows: (collision_id, crash_date, day received, injured); each arrives after the one before."""
    df = lines(spark, [dict(collision_id=i, crash_date=d, number_of_persons_injured=n) for i, d, _, n in rows])
    days = spark.createDataFrame([(k, dt.datetime(2024, 1, day, 6)) for k, (_, _, day, _) in enumerate(rows)], "k int, received_at timestamp_ntz")
    numbered = df.coalesce(1).withColumn("arrival_id", F.monotonically_increasing_id())
    return numbered.join(days, F.col("k") == F.col("arrival_id")).drop("k")


def test_delay_counts_the_first_dated_line(spark):
    rows = [(1, None, 1, "0"), (1, "1/1/2024", 3, "0"), (1, "1/1/2024", 9, "0"), (2, "01/02/2024", 3, "0"), (3, "1/3/2024", 4, "0")]
    found = [tuple(r) for r in deliveries.reporting_delay(delivered(spark, rows)).orderBy("delay_days").collect()]
    assert found == [(1, 2, pytest.approx(2 / 3)), (2, 1, 1.0)]


def test_corrections_and_their_effect_on_gold(spark):
    rows = [
        (1, "1/1/2024", 2, "1"),
        (1, "1/1/2024", 3, "2"),
        (2, "1/2/2024", 3, "1"),
        (2, "1/2/2024", 4, "1.0"),
        (3, "1/2/2019", 3, "1"),
        (3, None, 4, "3"),
        (4, "1/2/2024", 5, "5"),
        (4, None, 6, "0"),
    ]
    h = holidays(spark, [(D(2024, 1, 1), "New Year", ["Public"]), (D(2024, 1, 1), "Other", None)])
    w = weather(spark, [(D(2024, 1, 2), 1.0, 0.0, True, False, False)])
    out = deliveries.corrected_resends(delivered(spark, rows), h, w).collect()
    found = {r.collision_id: (r.arrival_id, r.gold_crashes_change, r.gold_injured_change) for r in out}
    assert found == {1: (1, -2, -2), 3: (5, 0, 0), 4: (7, -1, -5)}


def test_unreadable_cells_are_set_aside(spark):
    df = lines(
        spark,
        [
            {"crash_date": "2/30/2024", "number_of_persons_injured": "x"},
            {"crash_date": " ", "number_of_persons_killed": " "},
            {"crash_date": "7/4/2024", "number_of_cyclist_killed": " 1.0"},
            {"number_of_motorist_injured": "N/A"},
        ],
    )
    cells = {tuple(r) for r in quarantine.unreadable_cells(df).collect()}
    assert cells == {
        (0, "crash_date", "2/30/2024"),
        (0, "number_of_persons_injured", "x"),
        (1, "crash_date", " "),
        (3, "number_of_motorist_injured", "N/A"),
    }
    assert {r.collision_id for r in quarantine.datable_lines(df).collect()} == {2, 3}


def test_reports_from_stored_gold_equal_the_single_jobs(spark, small_dir):
    found = jobs.refresh_with_reports(spark, small_dir)
    values = {(r.report, r.label, r.measure): r.value for r in found.collect()}
    assert len({k[0] for k in values}) == 6
    for r in jobs.borough_severity(spark, small_dir).collect():
        assert values["borough_severity", r.borough, "severity_rate"] == pytest.approx(r.severity_rate)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "crash_reports" not in plan
