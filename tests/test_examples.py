"""The pipeline's steps on a made-up harbour weekend: a ferry holiday, a storm and a handful of crashes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from frames import collisions, holidays, weather
from incident_lake import jobs
from incident_lake.plans import bronze, gold, silver
from incident_lake.schemas import HOLIDAY_RESPONSES, RAW_COLLISIONS, RAW_WEATHER

SATURDAY, SUNDAY = dt.date(2022, 9, 17), dt.date(2022, 9, 18)
FERRY_DAY = {"date": "2022-09-17", "name": "Ferry Day", "types": ["Public", "Observance"]}


def replies(spark, *answers):
    """Answers are (year, status, body)."""
    now = dt.datetime(2023, 5, 6, 7)
    return spark.createDataFrame([(k, "US", y, s, now, b) for k, (y, s, b) in enumerate(answers)], HOLIDAY_RESPONSES)


def raw_rows(spark, schema, rows):
    blank = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([blank | r for r in rows], schema)


def test_a_failed_year_leaves_the_others(spark):
    feed = replies(spark, (2021, 500, "try later"), (2022, 200, json.dumps([FERRY_DAY])), (2022, 200, json.dumps([FERRY_DAY])))
    found = bronze.land_holiday_feed(feed).collect()
    assert [(r.request_year, r.name, r.types) for r in found] == [(2022, "Ferry Day", ["Public", "Observance"])] * 2
    assert silver.standardize_holidays(bronze.land_holiday_feed(feed)).count() == 1


def test_no_usable_reply_stops_the_run(spark):
    with pytest.raises(bronze.NoHolidayRecordsError):
        bronze.land_holiday_feed(replies(spark, (2021, 500, "try later"), (2022, 200, "[")))


def test_crash_lines_are_typed_and_undated_ones_dropped(spark):
    lines = [
        {"crash_date": "9/17/2022", "borough": "STATEN ISLAND", "number_of_cyclist_injured": "3.0"},
        {"crash_date": "09/19/2022", "number_of_cyclist_injured": "unclear"},
        {"borough": "BRONX"},
    ]
    found = silver.standardize_collisions(raw_rows(spark, RAW_COLLISIONS, lines)).orderBy("date").collect()
    assert [(r.date, r.borough, r.is_weekend, r.number_of_cyclist_injured) for r in found] == [
        (SATURDAY, "STATEN ISLAND", True, 3),
        (dt.date(2022, 9, 19), "UNKNOWN", False, 0),
    ]


def test_station_days_are_metric_and_flagged(spark):
    days = [
        {"DATE": "2022-09-17", "TMAX": "  187", "TMIN": "96", "PRCP": "432", "SNOW": "0", "WT02": "1"},
        {"DATE": "2018-02-03", "TMAX": "11"},
    ]
    (day,) = silver.standardize_weather(raw_rows(spark, RAW_WEATHER, days)).collect()
    assert (day.date, day.temp_max_c, day.temp_min_c, day.precipitation_mm) == (SATURDAY, 18.7, 9.6, 43.2)
    assert (day.has_rain, day.has_snow, day.is_foggy) == (True, False, True)


def weekend(spark):
    crashes = [(SATURDAY, "QUEENS", "11693", True, 4), (SATURDAY, "QUEENS", "11693", True, 0), (SUNDAY, "QUEENS", None, True, 1)]
    storm = (SATURDAY, 18.7, 9.6, True, False, True)
    return collisions(spark, crashes), holidays(spark, [(SATURDAY, "Ferry Day", ["Observance"])]), weather(spark, [storm])


def test_crashes_meet_their_day(spark):
    cells = {r.date: r for r in gold.daily_stats(*weekend(spark)).collect()}
    stormy, calm = cells[SATURDAY], cells[SUNDAY]
    assert (stormy.holiday_name, stormy.low_impact_holiday, stormy.has_rain, stormy.max_temp) == ("Ferry Day", True, True, 18.7)
    assert (stormy.total_accidents, stormy.number_of_persons_injured) == (2, 4)
    assert (calm.holiday_name, calm.has_rain, calm.max_temp, calm.total_accidents) == ("Non-Holiday", False, None, 1)
    same = gold.aggregate_cells(gold.enrich_collisions(*weekend(spark))).collect()
    assert sorted(map(repr, same)) == sorted(map(repr, cells.values()))


def test_dates_are_stored_beside_their_text(spark, tmp):
    days = [{"DATE": "2022-09-17"}, {"DATE": "2022-9-18"}, {"DATE": None}]
    raw_rows(spark, RAW_WEATHER, days).write.parquet(os.path.join(tmp, "weather_daily.parquet"))
    found, stored = jobs.parse_date_iso(spark, tmp), os.path.join(tmp, "dates")
    found.write.parquet(stored)
    back = found.sparkSession.read.parquet(stored)
    assert back.columns == ["DATE", "date"]
    assert sorted(map(tuple, back.collect())) == [("2022-09-17", SATURDAY), ("2022-9-18", SUNDAY)]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
