"""Reports, audits and collision questions with their expected rows written out by hand."""

import datetime as dt
import json

import pytest

from frames import collisions, holidays, weather
from incident_lake.plans import audits, bronze, collisions as questions, reports
from incident_lake.schemas import GOLD_DAILY_STATS, RAW_COLLISIONS
from incident_lake.settings import METRICS
from test_examples import replies

D = dt.date
NEW_YEAR, SATURDAY, TUESDAY = D(2024, 1, 1), D(2024, 1, 6), D(2023, 5, 2)


@pytest.fixture(scope="module")
def gold(spark):
    """(date, borough, weekend, holiday, crashes, injured, killed) of five cells."""
    cells = [
        (NEW_YEAR, "BRONX", False, "New Year", 4, 2, 1),
        (NEW_YEAR, "QUEENS", False, "New Year", 2, 0, 0),
        (SATURDAY, "BRONX", True, "Non-Holiday", 1, 1, 0),
        (SATURDAY, "UNKNOWN", True, "Non-Holiday", 3, 0, 0),
        (TUESDAY, "BRONX", False, "Non-Holiday", 10, 5, 0),
    ]
    names = ("date", "borough", "is_weekend", "holiday_name", "total_accidents", *METRICS[:2])
    blank = dict.fromkeys(GOLD_DAILY_STATS.fieldNames())
    return spark.createDataFrame([blank | dict(zip(names, c)) for c in cells], GOLD_DAILY_STATS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports(gold):
    weekend = reports.weekend_vs_weekday(gold)
    expected = {
        reports.holiday_vs_regular: [("Holiday", 3.0, 1.0), ("Regular Day", 14 / 3, 2.0)],
        reports.weekend_vs_weekday: [("Weekday", 16 / 3, 7 / 3, 8 / 16), ("Weekend", 2.0, 0.5, 1 / 4)],
        reports.group_avg: [("New Year", 3.0, 1.0), ("Non-Holiday", 14 / 3, 2.0)],
        reports.group_sum: [("BRONX", 15, 9), ("QUEENS", 2, 0), ("UNKNOWN", 3, 0)],
        reports.ratio_of_sums: [(2023, 0.5), (2024, 4 / 10)],
        reports.group_by_expression: [(1, 2, 6), (2, 1, 10), (6, 2, 4)],
        reports.having_count: [("New Year", 2)],
        reports.borough_month_severity: [
            ("BRONX", D(2023, 5, 1), 10, 0.5),
            ("BRONX", D(2024, 1, 1), 5, 4 / 5),
            ("QUEENS", D(2024, 1, 1), 2, 0.0),
        ],
    }
    for report, wanted in expected.items():
        assert rows(report(gold)) == sorted(wanted, key=repr), report.__name__
    assert rows(reports.unpivot_metrics(weekend)) == [
        ("Weekday", "avg_accidents", 16 / 3),
        ("Weekday", "avg_injuries", 7 / 3),
        ("Weekend", "avg_accidents", 2.0),
        ("Weekend", "avg_injuries", 0.5),
    ]


def test_zip_codes_in_order_with_ties_and_nulls(spark):
    zips = ["3", "3", None, None, "2", "2", "1"]
    df = collisions(spark, [(NEW_YEAR, "BRONX", z, False, 0) for z in zips])
    assert [tuple(r) for r in questions.sort_by_aggregate(df).collect()] == [("2", 2), ("3", 2), (None, 2), ("1", 1)]
    assert [tuple(r) for r in questions.top_zip_codes(df, 1).collect()] == [("2", 2)]


def test_factors_and_hours(spark):
    lines = [("Glare", "8:05", 1, 0), ("glare", "08:59", 2, 1), (None, "0:00", 0, 0), (None, "25:10", 3, 0)]
    df = spark.createDataFrame(lines, f"contributing_factor_vehicle_1 string, crash_time string, {METRICS[0]} int, {METRICS[1]} int")
    assert rows(questions.factor_breakdown(df)) == [("Glare", 1, 1, 0), ("glare", 1, 2, 1), (None, 2, 3, 0)]
    assert rows(questions.hourly_profile(df)) == [(8, 2, 3, 1, 2.0), (None, 2, 3, 0, 1.5)]


def test_copies_and_versions_of_an_id(spark):
    """A null equals a null, but not an empty text."""
    lines = [(1, None), (1, None), (2, None), (2, ""), (2, ""), (3, "BRONX")]
    blank = dict.fromkeys(RAW_COLLISIONS.fieldNames())
    df = spark.createDataFrame([blank | {"collision_id": i, "borough": b} for i, b in lines], RAW_COLLISIONS)
    assert rows(audits.collision_duplicates(df)) == [(1, 2, 1), (2, 3, 2)]


def test_days_counted_more_than_once_and_days_without_weather(spark):
    crashes = collisions(spark, [(d, "BRONX", "1", False, 0) for d in (NEW_YEAR, NEW_YEAR, SATURDAY, D(2019, 1, 1))])
    days = holidays(spark, [(NEW_YEAR, "B", None), (NEW_YEAR, "A", None), (TUESDAY, "C", []), (TUESDAY, "C", ["Bank"]), (SATURDAY, "D", None)])
    assert rows(audits.holiday_fanout(days, crashes)) == [(TUESDAY, 2, ["C"], 0), (NEW_YEAR, 2, ["A", "B"], 2)]
    stations = weather(spark, [(SATURDAY, 1.0, 0.0, False, False, False)] * 2)
    assert rows(audits.weather_coverage_gaps(crashes, stations)) == [(NEW_YEAR, 2)]


def test_records_of_all_replies(spark):
    body = json.dumps([{"name": "A", "date": "2021-02-03"}, {"name": "B"}])
    found = bronze.all_reply_records(replies(spark, (1999, 200, body), (2021, 200, body), (2021, 404, body)))
    assert rows(found.select("request_year", "date", "name")) == [
        (1999, "2021-02-03", "A"),
        (1999, None, "B"),
        (2021, "2021-02-03", "A"),
        (2021, None, "B"),
    ]
