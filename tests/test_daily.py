"""Day-level views on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import collisions, holidays, weather
from incident_lake.plans import daily

D = dt.date


def _lines(spark, per_day):
    rows = []
    for day, n in per_day.items():
        rows += [(day, "BRONX", "1", day.isoweekday() >= 6, 1)] * n
    return collisions(spark, rows)


def test_holiday_lift_uses_same_weekday_baseline(spark):
    # Mondays 2024-01-01 (holiday, 6 crashes), 01-08 (2), 01-15 (4); Tuesday 01-02 (10).
    per_day = {D(2024, 1, 1): 6, D(2024, 1, 8): 2, D(2024, 1, 15): 4, D(2024, 1, 2): 10}
    c = _lines(spark, per_day)
    h = holidays(spark, [(D(2024, 1, 1), "New Year", ["Public"]), (D(2024, 1, 1), "New Year", ["Bank"])])
    rows = daily.holiday_lift(c, h).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["holiday_name"] == "New Year" and r["days"] == 1
    assert r["avg_crashes"] == 6.0 and r["expected_crashes"] == 3.0 and r["lift"] == pytest.approx(2.0)


def test_daily_citywide_stats_counts_each_line_once(spark):
    per_day = {D(2024, 10, 12): 3, D(2024, 10, 13): 1}
    c = _lines(spark, per_day)
    h = holidays(spark, [(D(2024, 10, 12), "Autumn Day", ["Public"]), (D(2024, 10, 12), "Heritage Day", ["Observance"])])
    w = weather(
        spark,
        [(D(2024, 10, 12), 10.0, 2.0, True, False, False), (D(2024, 10, 12), 12.0, 1.0, False, True, False)],
    )
    rows = {r["date"]: r for r in daily.daily_citywide_stats(c, h, w).collect()}
    first, second = rows[D(2024, 10, 12)], rows[D(2024, 10, 13)]
    assert first["crashes"] == 3 and first["holiday_names"] == ["Autumn Day", "Heritage Day"]
    assert first["high_impact_holiday"] and first["has_rain"] and first["has_snow"]
    assert (first["max_temp"], first["min_temp"], first["weather_condition"]) == (12.0, 1.0, "Snow")
    assert second["holiday_names"] == [] and second["weather_condition"] == "Clear" and second["max_temp"] is None
