"""Silver layer: typed, cleaned feeds, stored split by calendar keys.

The three standardize functions are pure ``DataFrame -> DataFrame`` plans;
the ``write_*`` functions store their result, replacing the earlier table.
Malformed dates and measurements fail the job through row checks that run
even when an action only counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lake.functions import (
    any_marker_is_one,
    calendar_month,
    calendar_year,
    casualty_count,
    is_weekend,
    parse_iso_date,
    parse_us_date,
    positive_flag,
    strict_number,
)
from incident_lake.settings import DEFAULT, UNKNOWN_BOROUGH, Settings
from incident_lake.sinks import write_partitioned


def select_by_map(raw: DataFrame, rename_map: dict[str, str]) -> DataFrame:
    """Keep the mapped source columns, in map order, under their new names.

    A source column missing from ``raw`` raises ``ValueError``; Spark's own
    rename would skip it silently.
    """
    missing = [s for s in rename_map if s not in raw.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return raw.select([F.col(f"`{s}`").alias(d) for s, d in rename_map.items()])


def standardize_collisions(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw collision lines to silver collisions.

    Drops lines with no crash date, keeps the mapped columns, parses the date
    (a malformed one fails the job), fills a null borough with ``UNKNOWN``,
    reads casualty counts leniently (junk is 0) and adds ``is_weekend``,
    ``year`` and ``month``.  Repeated lines and pre-cutoff years stay.
    """
    date_source = next((s for s, d in settings.rename_map.items() if d == "crash_date"), None)
    if date_source is None:
        raise ValueError("the rename map names no source for crash_date")
    dated = raw.where(F.col(f"`{date_source}`").isNotNull())
    df = select_by_map(dated, settings.rename_map)
    metrics = [m for m in settings.metric_list if m in df.columns]
    parsed, date_ok = parse_us_date(F.col("crash_date"))
    exprs = []
    for name in df.columns:
        if name in metrics:
            exprs.append(casualty_count(F.col(name)).alias(name))
        elif name == "borough":
            exprs.append(F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN_BOROUGH)).alias(name))
        else:
            exprs.append(F.col(name).cast("string").alias(name))
    exprs.append(parsed.alias("date"))
    # Rows that pass the check hold exactly M/d/yyyy, so the year is the text's
    # last field; reading it there keeps a year filter from parsing again.
    exprs.append(F.substring_index(F.col("crash_date"), "/", -1).try_cast("int").alias("year"))
    out = df.where(date_ok).select(exprs)
    return out.withColumns(
        {"is_weekend": is_weekend(F.col("date")), "month": calendar_month(F.col("date"))}
    ).select(*df.columns, "date", "is_weekend", "year", "month")


def standardize_holidays(records: DataFrame) -> DataFrame:
    """Raw holiday records to distinct typed silver holidays.

    Whole-row repeats collapse; records sharing a date but differing in
    name or type list (order and case included) stay apart.  A record with
    no date is kept with null date, year and month.
    """
    parsed, date_ok = parse_iso_date(F.col("date"))
    df = records.where(date_ok).select(
        parsed.alias("date"),
        F.col("name").cast("string").alias("holiday_name"),
        F.col("types").cast("array<string>").alias("types"),
    )
    return df.withColumns(
        {"year": calendar_year(F.col("date")), "month": calendar_month(F.col("date"))}
    ).distinct()


def standardize_weather(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw station days from ``min_year`` on to silver weather in metric units.

    The date filter compares the raw text before parsing, so it reaches the
    Parquet scan.  Temperatures and precipitation arrive in tenths and are
    divided by 10 (temperatures then rounded to one decimal, halves away from
    zero); snow is already in mm.  Blank cells are null; other non-numeric
    measurements fail the job.  Repeated days are kept.
    """
    first_day = f"{settings.min_year:04d}-01-01"
    w = raw.where(F.col("DATE").isNotNull() & (F.col("DATE") >= F.lit(first_day)))
    tmax, tmax_ok = strict_number(F.col("TMAX"))
    tmin, tmin_ok = strict_number(F.col("TMIN"))
    prcp, prcp_ok = strict_number(F.col("PRCP"))
    snow, snow_ok = strict_number(F.col("SNOW"))
    day, day_ok = parse_iso_date(F.col("DATE"))
    out = w.where(day_ok & tmax_ok & tmin_ok & prcp_ok & snow_ok).select(
        day.alias("date"),
        F.round(tmax / 10, 1).alias("temp_max_c"),
        F.round(tmin / 10, 1).alias("temp_min_c"),
        (prcp / 10).alias("precipitation_mm"),
        snow.alias("snow_mm"),
        any_marker_is_one(F.col("WT01"), F.col("WT02")).alias("is_foggy"),
        positive_flag(prcp).alias("has_rain"),
        positive_flag(snow).alias("has_snow"),
    )
    return out.withColumns(
        {"year": calendar_year(F.col("date")), "month": calendar_month(F.col("date"))}
    )


def write_silver_collisions(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, ["year", "month"])


def write_silver_holidays(df: DataFrame, path: str) -> None:
    """Split by year only; ``month`` stays a data column; a null year gets its own folder."""
    write_partitioned(df, path, ["year"])


def write_silver_weather(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, ["year", "month"])
