"""Edge cases of the cleaning, joining, aggregation and storage rules."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frames import collisions, holidays, weather
from incident_lake.functions import casualty_count, lenient_int, parse_us_date, strict_number, strip_whitespace
from incident_lake.functions.dates import is_weekend
from incident_lake.plans import bronze, gold, reports, silver
from incident_lake.schemas import GOLD_DAILY_STATS, HOLIDAY_RESPONSES, RAW_WEATHER
from incident_lake.settings import Settings
from incident_lake.sinks import write_partitioned
from incident_lake.sources.parquet import read_partitioned

D = dt.date


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _replies(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, "US", y, s, ts, b) for i, y, s, b in rows], HOLIDAY_RESPONSES)


def test_bad_reply_years_are_reported(spark, caplog):
    good = json.dumps([{"date": "2020-01-01", "name": "A", "types": ["Public"]}])
    r = _replies(spark, [(1, 2020, 200, good), (2, 2021, 200, good[:-5]), (3, 2022, 500, "<html/>")])
    settings = Settings(holiday_years=(2020, 2021, 2022))
    with caplog.at_level(logging.WARNING):
        rows = bronze.land_holiday_feed(r, settings).collect()
    assert len(rows) == 1
    missing = sorted(x["year"] for x in bronze.missing_holiday_years(r, settings).collect())
    assert missing == [2021, 2022]
    assert "2021" in caplog.text and "2022" in caplog.text


def test_object_or_trailing_text_is_not_an_array(spark):
    r = _replies(spark, [(1, 2020, 200, '{"date": "2020-01-01"}'), (2, 2020, 200, '[{"date": "2020-01-02"}] tail')])
    assert bronze.holiday_records(r, Settings(holiday_years=(2020,))).count() == 0


def test_escaped_and_raw_non_ascii_decode_alike(spark):
    # Made-up holiday names, one escaped and one raw.
    r = _replies(spark, [(1, 2020, 200, '[{"name": "F\\u00eate"}]'), (2, 2021, 200, '[{"name": "Fête"}]')])
    names = {x["name"] for x in bronze.holiday_records(r, Settings(holiday_years=(2020, 2021))).collect()}
    assert names == {"Fête"}


def test_weather_date_column_and_missing_borough(spark):
    raw = spark.createDataFrame([{c: "0" for c in RAW_WEATHER.fieldNames()} | {"DATE": "2024-01-01"}], RAW_WEATHER)
    out = silver.standardize_weather(raw)
    assert [c for c in out.columns if c.lower() == "date"] == ["date"]
    no_borough = spark.createDataFrame([("01/01/2024",)], "crash_date string")
    with pytest.raises(ValueError):
        silver.standardize_collisions(no_borough)


def test_us_dates_with_and_without_zeros(spark):
    df = _one_col(spark, ["1/2/2024", "01/02/2024"])
    value, check = parse_us_date(F.col("v"))
    assert {r[0] for r in df.where(check).select(value).collect()} == {D(2024, 1, 2)}


def test_bad_us_date_fails_even_for_a_count(spark):
    df = _one_col(spark, ["13/45/2024"])
    value, check = parse_us_date(F.col("v"))
    with pytest.raises(PySparkException):
        df.where(check).select(value).count()


def test_weekend_flag(spark):
    df = spark.createDataFrame([(D(2023, 12, 29),), (D(2023, 12, 30),), (D(2023, 12, 31),), (D(2024, 1, 1),)], "d date")
    assert [r[0] for r in df.orderBy("d").select(is_weekend(F.col("d"))).collect()] == [False, True, True, False]


def test_casualty_and_measurement_rules(spark):
    df = _one_col(spark, ["1.0", "x", None, " 1", "N/A", "", "-2.7", " 3", "NaN", "1d"])
    got = [r[0] for r in df.select(casualty_count(F.col("v"))).collect()]
    assert got == [1, 0, 0, 1, 0, 0, -2, 3, 0, 0]
    t = _one_col(spark, ["  250", "", None, "-55"])
    value, check = strict_number(F.col("v"))
    assert [r[0] for r in t.where(check).select(value).collect()] == [250.0, None, None, -55.0]
    with pytest.raises(PySparkException):
        _one_col(spark, ["x"]).where(check).count()
    m = _one_col(spark, ["x", "T", " 1", "1.0", "2"])
    assert [r[0] for r in m.select(lenient_int(F.col("v"))).collect()] == [None, None, 1, None, 2]


def test_strip_whitespace_unicode(spark):
    df = _one_col(spark, ["\t a b  ", "", None, "  "])
    assert [r[0] for r in df.select(strip_whitespace(F.col("v"))).collect()] == ["a b", "", None, ""]


def test_two_holidays_on_a_date_fan_out(spark):
    c = collisions(spark, [(D(2024, 10, 12), "BRONX", "10451", True, 0)])
    h = holidays(spark, [(D(2024, 10, 12), "Autumn Day", ["Public"]), (D(2024, 10, 12), "Heritage Day", ["Observance"])])
    w = weather(spark, [])
    rows = gold.daily_stats(c, h, w).collect()
    assert sorted((r["holiday_name"], r["total_accidents"]) for r in rows) == [("Autumn Day", 1), ("Heritage Day", 1)]
    enriched = gold.enrich_collisions(c.withColumn("year", F.lit(2024)), h, w)
    assert [c for c in enriched.columns if c == "year"] == ["year"]


def test_same_name_two_type_lists_merge_into_one_cell(spark):
    c = collisions(spark, [(D(2024, 1, 1), "BRONX", "10451", False, 1)])
    h = holidays(spark, [(D(2024, 1, 1), "New Year", ["Public"]), (D(2024, 1, 1), "New Year", ["Bank"])])
    rows = gold.daily_stats(c, h, weather(spark, [])).collect()
    assert len(rows) == 1 and rows[0]["total_accidents"] == 2 and rows[0]["number_of_persons_injured"] == 2


def _gold_frame(spark, rows):
    """rows: dicts overriding a default gold cell."""
    base = {f.name: None for f in GOLD_DAILY_STATS.fields}
    base.update(
        date=D(2024, 1, 1), borough="BRONX", zip_code="1", is_weekend=False, holiday_name="Non-Holiday",
        high_impact_holiday=False, partial_impact_holiday=False, low_impact_holiday=False,
        has_rain=False, has_snow=False, is_foggy=False, total_accidents=1,
        **{m: 0 for m in GOLD_DAILY_STATS.fieldNames()[14:]},
    )
    return spark.createDataFrame([base | r for r in rows], GOLD_DAILY_STATS)


def test_means_are_per_cell(spark):
    g = _gold_frame(spark, [{"zip_code": "1", "total_accidents": 1}, {"zip_code": "2", "total_accidents": 3}])
    rows = reports.weather_impact(g).collect()
    assert rows[0]["avg_accidents"] == 2.0 and rows[0]["days_observed"] == 2


def test_top_holidays_need_two_cells_and_break_ties_by_name(spark):
    cells = [{"holiday_name": "Solo", "total_accidents": 50}]
    for name in ["F", "E", "D", "C", "B", "A"]:
        cells += [{"holiday_name": name, "zip_code": "1"}, {"holiday_name": name, "zip_code": "2"}]
    rows = reports.top_dangerous_holidays(_gold_frame(spark, cells)).collect()
    assert [r["holiday_name"] for r in rows] == ["A", "B", "C", "D", "E"]


def test_impact_flags_from_type_lists(spark):
    h = holidays(
        spark,
        [
            (D(2024, 1, 1), "a", None),
            (D(2024, 1, 2), "b", []),
            (D(2024, 1, 3), "c", ["National"]),
            (D(2024, 1, 4), "d", ["School"]),
            (D(2024, 1, 5), "e", ["Bank", "Optional"]),
            (D(2024, 1, 6), "f", ["public"]),
        ],
    )
    c = collisions(spark, [(D(2024, 1, i), "X", "1", False, 0) for i in range(1, 7)])
    rows = {r["holiday_name"]: r for r in gold.daily_stats(c, h, weather(spark, [])).collect()}
    flags = {k: (r["high_impact_holiday"], r["partial_impact_holiday"], r["low_impact_holiday"]) for k, r in rows.items()}
    assert flags == {
        "a": (False, False, False), "b": (False, False, False), "c": (False, False, False),
        "d": (False, True, False), "e": (True, False, True), "f": (False, False, False),
    }


def test_weather_precedence_and_missing_weather(spark):
    g = _gold_frame(
        spark,
        [
            {"zip_code": "1", "has_snow": True, "has_rain": True},
            {"zip_code": "2", "has_rain": True, "is_foggy": True},
            {"zip_code": "3"},
        ],
    )
    assert {r["weather_condition"] for r in reports.weather_impact(g).collect()} == {"Snow", "Rain", "Clear"}


def test_all_null_metric_sums_to_zero_and_severity_is_double(spark):
    c = collisions(spark, [(D(2024, 1, 1), "BRONX", "1", False, None)])
    rows = gold.daily_stats(c, holidays(spark, []), weather(spark, [])).collect()
    assert rows[0]["number_of_persons_injured"] == 0
    g = _gold_frame(spark, [{"total_accidents": 3, "number_of_persons_injured": 1}])
    sev = reports.borough_severity(g).collect()[0]["severity_rate"]
    assert sev == pytest.approx(1 / 3)


def test_overwrite_removes_stale_partitions_and_empty_table_reads(spark, tmp):
    path = os.path.join(tmp, "t")
    df = spark.createDataFrame([(1, 2023, 1), (2, 2024, 1)], "v int, year int, month int")
    write_partitioned(df, path, ["year", "month"])
    write_partitioned(df.where("year = 2024"), path, ["year", "month"])
    assert sorted(os.listdir(path)) == ["._SUCCESS.crc", "_SUCCESS", "year=2024"]
    write_partitioned(df.where("year = 1999"), path, ["year", "month"])
    from pyspark.sql.types import _parse_datatype_string

    assert read_partitioned(spark, path, _parse_datatype_string("v int, year int, month int")).count() == 0


def test_month_start_and_rounding(spark):
    g = _gold_frame(spark, [{"date": D(2024, 2, 29)}])
    assert reports.monthly_trend(g).collect()[0]["month_start"] == D(2024, 2, 1)
    g2 = _gold_frame(spark, [{"zip_code": str(i), "total_accidents": t} for i, t in enumerate([1, 1, 1, 2])])
    assert reports.round_1dp(g2).collect()[0]["avg_accidents"] == 1.3


def test_cutoff_keeps_silver_and_drops_early_gold(spark):
    raw = spark.createDataFrame(
        [("12/31/2019",), ("01/01/2020",), ("01/01/2026",)], "crash_date string"
    ).select("crash_date", *[F.lit(None).cast("string").alias(c) for c in Settings().rename_map if c != "crash_date"])
    s = silver.standardize_collisions(raw)
    assert s.count() == 3
    g = gold.daily_stats(s, holidays(spark, []), weather(spark, [])).collect()
    assert sorted(r["date"] for r in g) == [D(2020, 1, 1), D(2026, 1, 1)]
