"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

The folder holds ``crash_reports.parquet``, ``holiday_responses.parquet`` and
``weather_daily.parquet``.  Every job reads them whole and returns a
DataFrame; jobs that store outputs write under the session's shared
checkpoint folder (see :mod:`incident_lake.workspace`) and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lake.functions import (
    any_marker_is_one,
    has_any_tag,
    impact_flags,
    is_weekend as weekend_flag,
    lenient_int,
    month_start as first_of_month,
    parse_iso_date,
    parse_us_date,
    positive_flag,
    strict_number,
    strip_whitespace as strip_text,
    weather_condition,
)
from incident_lake.functions.dates import calendar_month, calendar_year
from incident_lake.functions.numbers import casualty_count
from incident_lake.operators.quality import non_empty_report, null_profile, require_non_empty, warn_on_nulls
from incident_lake.plans import analytics, audits, bronze, daily, deliveries, gold, places, quarantine, reports, secondary, silver, streets
from incident_lake.plans import collisions as coll
from incident_lake.plans.pipeline import RawFeeds, run_full_refresh as refresh
from incident_lake.schemas import HOLIDAY_RECORDS, SILVER_COLLISIONS, SILVER_HOLIDAYS, SILVER_WEATHER
from incident_lake.settings import DEFAULT, LAKE_HEADER_MAP, METRICS, Settings
from incident_lake.sinks import write_csv, write_json_lines, write_sorted
from incident_lake.sources.parquet import read_partitioned
from incident_lake.sources.tables import collision_deliveries, holiday_replies, raw_collisions, raw_weather
from incident_lake.workspace import lake_for

S: Settings = DEFAULT


# ----------------------------------------------------------------- layers


def raw_feeds(spark: SparkSession, tables_dir: str) -> RawFeeds:
    return RawFeeds(
        raw_collisions(spark, tables_dir), holiday_replies(spark, tables_dir), raw_weather(spark, tables_dir)
    )


def holiday_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the counting replies, without the checks or the write."""
    return bronze.holiday_records(holiday_replies(spark, tables_dir), S)


def silver_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.standardize_collisions(raw_collisions(spark, tables_dir), S)


def silver_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.standardize_holidays(holiday_records(spark, tables_dir))


def silver_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.standardize_weather(raw_weather(spark, tables_dir), S)


def gold_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily statistics computed from the raw tables in one plan."""
    return gold.daily_stats(
        silver_collisions(spark, tables_dir), silver_holidays(spark, tables_dir), silver_weather(spark, tables_dir), S
    )


def _recent_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.from_min_date(silver_collisions(spark, tables_dir), S)


def _weather_from_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = raw_weather(spark, tables_dir)
    return w.where(F.col("DATE").isNotNull() & (F.col("DATE") >= F.lit(f"{S.min_year:04d}-01-01")))


# --------------------------------------------------------- pipeline steps


def land_holiday_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine usable yearly replies into raw holiday records and store them as JSON."""
    lake = lake_for(spark, tables_dir, "land_holiday_feed")
    records = bronze.land_holiday_feed(holiday_replies(spark, tables_dir), S)
    write_json_lines(records, lake.holiday_records)
    return spark.read.schema(HOLIDAY_RECORDS).json(lake.holiday_records)


def standardize_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver collisions split by year and month; return the stored table."""
    lake = lake_for(spark, tables_dir, "standardize_collisions")
    silver.write_silver_collisions(silver_collisions(spark, tables_dir), lake.silver_collisions)
    return read_partitioned(spark, lake.silver_collisions, SILVER_COLLISIONS)


def standardize_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store distinct silver holidays split by year; return the stored table."""
    lake = lake_for(spark, tables_dir, "standardize_holidays")
    records = bronze.land_holiday_feed(holiday_replies(spark, tables_dir), S)
    silver.write_silver_holidays(silver.standardize_holidays(records), lake.silver_holidays)
    return read_partitioned(spark, lake.silver_holidays, SILVER_HOLIDAYS)


def standardize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver weather split by year and month; return the stored table."""
    lake = lake_for(spark, tables_dir, "standardize_weather")
    silver.write_silver_weather(silver_weather(spark, tables_dir), lake.silver_weather)
    return read_partitioned(spark, lake.silver_weather, SILVER_WEATHER)


def enrich_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.enrich_collisions(
        silver_collisions(spark, tables_dir), silver_holidays(spark, tables_dir), silver_weather(spark, tables_dir), S
    )


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_cells(spark, tables_dir)


def _store_silver(spark: SparkSession, tables_dir: str, job: str):
    lake = lake_for(spark, tables_dir, job)
    records = bronze.land_holiday_feed(holiday_replies(spark, tables_dir), S)
    silver.write_silver_collisions(silver_collisions(spark, tables_dir), lake.silver_collisions)
    silver.write_silver_holidays(silver.standardize_holidays(records), lake.silver_holidays)
    silver.write_silver_weather(silver_weather(spark, tables_dir), lake.silver_weather)
    return lake


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, then build gold from the stored folders as Parquet and CSV."""
    lake = _store_silver(spark, tables_dir, "build_gold")
    return gold.build_gold(
        spark, lake.silver_collisions, lake.silver_holidays, lake.silver_weather, lake.gold.root, S
    )


def frame_or_path_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from a mix of inputs: collisions and weather as folders, holidays in memory."""
    lake = _store_silver(spark, tables_dir, "frame_or_path_input")
    return gold.build_gold(
        spark, lake.silver_collisions, silver_holidays(spark, tables_dir), lake.silver_weather, lake.gold.root, S
    )


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "run_full_refresh")
    return refresh(spark, raw_feeds(spark, tables_dir), lake, S)


# ------------------------------------------------------------ data quality


def dq_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = non_empty_report(
        spark,
        {
            "collisions": raw_collisions(spark, tables_dir),
            "holidays": holiday_records(spark, tables_dir),
            "weather": raw_weather(spark, tables_dir),
        },
    )
    return spark.createDataFrame(require_non_empty(report), report.schema)


def dq_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = null_profile(
        spark,
        {
            "collisions": (raw_collisions(spark, tables_dir), "crash_date"),
            "holidays": (holiday_records(spark, tables_dir), "date"),
            "weather": (raw_weather(spark, tables_dir), "DATE"),
        },
    )
    rows = profile.collect()
    warn_on_nulls(rows)
    return spark.createDataFrame(rows, profile.schema)


# ------------------------------------------------------------------ reports


def holiday_vs_regular(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_vs_regular(gold_cells(spark, tables_dir))


def borough_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_severity(gold_cells(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(gold_cells(spark, tables_dir))


def top_dangerous_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_dangerous_holidays(gold_cells(spark, tables_dir))


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday(gold_cells(spark, tables_dir))


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_impact(gold_cells(spark, tables_dir))


def unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unpivot_metrics(reports.weekend_vs_weekday(gold_cells(spark, tables_dir)))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_rows(gold_cells(spark, tables_dir))


def group_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_avg(gold_cells(spark, tables_dir))


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_sum(gold_cells(spark, tables_dir))


def ratio_of_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ratio_of_sums(gold_cells(spark, tables_dir))


def group_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_by_expression(gold_cells(spark, tables_dir))


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_by_date(gold_cells(spark, tables_dir))


def filter_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_sentinel(gold_cells(spark, tables_dir))


def having_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.having_count(gold_cells(spark, tables_dir))


def round_1dp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.round_1dp(gold_cells(spark, tables_dir))


def borough_month_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_month_severity(gold_cells(spark, tables_dir))


def gold_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store gold, name the stored Parquet ``gold_data`` for SQL, and select all of it."""
    lake = _store_silver(spark, tables_dir, "gold_sql_view")
    gold.build_gold(spark, lake.silver_collisions, lake.silver_holidays, lake.silver_weather, lake.gold.root, S)
    gold.register_gold_view(spark, lake.gold)
    return spark.sql("SELECT * FROM gold_data")


# ------------------------------------------------- collision-level questions


def group_count_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.group_count_sum(silver_collisions(spark, tables_dir))


def year_month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.year_month_counts(silver_collisions(spark, tables_dir))


def sort_by_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.sort_by_aggregate(_recent_collisions(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.top_zip_codes(_recent_collisions(spark, tables_dir), 10)


def factor_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.factor_breakdown(_recent_collisions(spark, tables_dir))


def approx_distinct_zips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.approx_distinct_zips_by_borough(_recent_collisions(spark, tables_dir))


def filter_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent_collisions(spark, tables_dir).select("date", "borough", "number_of_persons_injured")


def left_join_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = gold.join_holidays(_recent_collisions(spark, tables_dir), silver_holidays(spark, tables_dir))
    return joined.select("date", "borough", "holiday_name", "types")


def left_join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = gold.join_weather(_recent_collisions(spark, tables_dir), silver_weather(spark, tables_dir))
    return joined.select("date", "borough", *gold.WEATHER_CONTEXT)


# ----------------------------------------------------------------- audits


def holiday_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.holiday_fanout(silver_holidays(spark, tables_dir), silver_collisions(spark, tables_dir), S)


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.weather_coverage_gaps(silver_collisions(spark, tables_dir), silver_weather(spark, tables_dir), S)


def collision_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.collision_duplicates(raw_collisions(spark, tables_dir))


def missing_holiday_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.missing_holiday_years(holiday_replies(spark, tables_dir), S)


# -------------------------------------------------------------- analytics


def daily_crash_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_crash_quantiles(silver_collisions(spark, tables_dir), silver_weather(spark, tables_dir), S)


def weather_holiday_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weather_holiday_regression(
        silver_collisions(spark, tables_dir), silver_weather(spark, tables_dir), silver_holidays(spark, tables_dir), S
    )


# ------------------------------------------------ raw-feed building blocks


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_collisions(spark, tables_dir)
    return raw.where(F.col("crash_date").isNotNull()).select("collision_id", "crash_date")


def rename_by_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.select_by_map(raw_collisions(spark, tables_dir), LAKE_HEADER_MAP)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_weather(spark, tables_dir).select("DATE", "TMAX", "TMIN", "PRCP", "SNOW", "WT01", "WT02")


def _dated_lines(spark: SparkSession, tables_dir: str):
    raw = raw_collisions(spark, tables_dir).where(F.col("crash_date").isNotNull())
    parsed, ok = parse_us_date(F.col("crash_date"))
    return raw.where(ok), parsed


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed date, weekend flag and calendar keys, derived in one projection."""
    lines, parsed = _dated_lines(spark, tables_dir)
    d = lines.select("collision_id", parsed.alias("date"))
    return d.select(
        "collision_id",
        "date",
        weekend_flag(F.col("date")).alias("is_weekend"),
        calendar_year(F.col("date")).alias("year"),
        calendar_month(F.col("date")).alias("month"),
    )


def parse_date_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, parsed = _dated_lines(spark, tables_dir)
    return lines.select("collision_id", "crash_date", parsed.alias("date"))


def apply_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The casualty rule on each metric; a metric listed twice still appears once."""
    metrics = list(dict.fromkeys([*METRICS, "number_of_persons_injured"]))
    raw = raw_collisions(spark, tables_dir)
    return raw.select("collision_id", *[casualty_count(F.col(m)).alias(m) for m in metrics])


def fill_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_collisions(spark, tables_dir)
    return raw.select(
        "collision_id",
        F.coalesce(F.col("borough"), F.lit("UNKNOWN")).alias("borough"),
        casualty_count(F.col("number_of_persons_injured")).alias("persons_injured"),
    )


def _weather_dates(spark: SparkSession, tables_dir: str):
    raw = raw_weather(spark, tables_dir).where(F.col("DATE").isNotNull())
    parsed, ok = parse_iso_date(F.col("DATE"))
    return raw.where(ok), parsed


def parse_date_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each DATE text beside its date.

    The two names differ in case only. The result belongs to a session that tells them apart, as Spark
    refuses to store it otherwise; the caller's session stays as it is.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    rows, parsed = _weather_dates(exact, tables_dir)
    return rows.select("DATE", parsed.alias("date"))


def is_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, parsed = _weather_dates(spark, tables_dir)
    return rows.select(parsed.alias("date")).select("date", weekend_flag(F.col("date")).alias("is_weekend"))


def month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, parsed = _weather_dates(spark, tables_dir)
    return rows.select(parsed.alias("date")).select("date", first_of_month(F.col("date")).alias("month_start"))


def filter_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weather_from_min_year(spark, tables_dir).select("DATE", "TMAX")


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_weather(spark, tables_dir)
    return raw.select("DATE", strip_text(F.col("TMAX")).alias("tmax_text"))


def cast_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _weather_from_min_year(spark, tables_dir)
    tmax, ok = strict_number(F.col("TMAX"))
    return rows.where(ok).select("DATE", tmax.alias("tmax"))


def cast_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_weather(spark, tables_dir)
    return raw.select("DATE", lenient_int(F.col("WT01")).alias("wt01"), lenient_int(F.col("WT02")).alias("wt02"))


def unit_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _weather_from_min_year(spark, tables_dir)
    tmax, tmax_ok = strict_number(F.col("TMAX"))
    prcp, prcp_ok = strict_number(F.col("PRCP"))
    snow, snow_ok = strict_number(F.col("SNOW"))
    return rows.where(tmax_ok & prcp_ok & snow_ok).select(
        "DATE", (tmax / 10).alias("tmax_c"), (prcp / 10).alias("prcp_mm"), snow.alias("snow_mm")
    )


def threshold_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _weather_from_min_year(spark, tables_dir)
    prcp, _ = strict_number(F.col("PRCP"))
    snow, _ = strict_number(F.col("SNOW"))
    return rows.select("DATE", positive_flag(prcp).alias("has_rain"), positive_flag(snow).alias("has_snow"))


def any_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _weather_from_min_year(spark, tables_dir)
    return rows.select("DATE", any_marker_is_one(F.col("WT01"), F.col("WT02")).alias("is_foggy"))


def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = silver_weather(spark, tables_dir)
    return w.select(
        "date", weather_condition(F.col("has_snow"), F.col("has_rain"), F.col("is_foggy")).alias("weather_condition")
    )


def array_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = silver_holidays(spark, tables_dir)
    return h.select("date", "holiday_name", "types", has_any_tag(F.col("types"), ["Public"]).alias("has_public"))


def holiday_impact_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = silver_holidays(spark, tables_dir)
    flags = impact_flags(F.col("types"))
    return h.select("date", "holiday_name", "types", *[c.alias(n) for n, c in flags.items()])


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holiday_records(spark, tables_dir).select("date", "name", "types").distinct()


def union_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.all_reply_records(holiday_replies(spark, tables_dir)).select("request_year", "date", "name")


# ------------------------------------------------------ stored round trips


def parquet_partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver collisions stored in year/month folders, read back from the root."""
    lake = lake_for(spark, tables_dir, "parquet_partitioned_scan")
    silver.write_silver_collisions(silver_collisions(spark, tables_dir), lake.silver_collisions)
    return read_partitioned(spark, lake.silver_collisions, SILVER_COLLISIONS)


def parquet_sink_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "parquet_sink_year_month")
    silver.write_silver_weather(silver_weather(spark, tables_dir), lake.silver_weather)
    return read_partitioned(spark, lake.silver_weather, SILVER_WEATHER)


def parquet_sink_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "parquet_sink_year")
    silver.write_silver_holidays(silver_holidays(spark, tables_dir), lake.silver_holidays)
    return read_partitioned(spark, lake.silver_holidays, SILVER_HOLIDAYS)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "parquet_sink")
    write_sorted(gold_cells(spark, tables_dir), lake.gold.parquet, gold.GOLD_ORDER)
    return gold.read_gold(spark, lake.gold)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "csv_sink")
    write_csv(gold_cells(spark, tables_dir), lake.gold.csv, gold.GOLD_ORDER)
    return gold.read_gold_csv(spark, lake.gold)


def json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = lake_for(spark, tables_dir, "json_sink")
    write_json_lines(holiday_records(spark, tables_dir), lake.holiday_records)
    return spark.read.schema(HOLIDAY_RECORDS).json(lake.holiday_records)


# ------------------------------------------------------------ day-level views


def daily_citywide_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_citywide_stats(
        silver_collisions(spark, tables_dir), silver_holidays(spark, tables_dir), silver_weather(spark, tables_dir), S
    )


def holiday_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.holiday_lift(silver_collisions(spark, tables_dir), silver_holidays(spark, tables_dir), S)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coll.hourly_profile(_recent_collisions(spark, tables_dir))


# ------------------------------------------------- reports from stored gold


def refresh_with_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh and store gold once, then run all six reports on what was stored."""
    lake = lake_for(spark, tables_dir, "refresh_with_reports")
    return reports.all_reports(refresh(spark, raw_feeds(spark, tables_dir), lake, S))


# ------------------------------------------------------ places and arrivals


def resolve_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.resolve_borough(raw_collisions(spark, tables_dir))


def crash_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.crash_hotspots(raw_collisions(spark, tables_dir), S)


def dangerous_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.dangerous_crossings(raw_collisions(spark, tables_dir), S)


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.reporting_delay(collision_deliveries(spark, tables_dir))


def gold_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.gold_completeness(collision_deliveries(spark, tables_dir), S)


def collision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.collision_history(collision_deliveries(spark, tables_dir))


def secondary_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secondary.secondary_crashes(raw_collisions(spark, tables_dir), S)


def merge_street_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streets.merge_street_names(raw_collisions(spark, tables_dir))


def corrected_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.corrected_resends(
        collision_deliveries(spark, tables_dir), silver_holidays(spark, tables_dir), silver_weather(spark, tables_dir), S
    )


def quarantine_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the unreadable cells and silver without the undatable lines; return the stored cells."""
    lake = lake_for(spark, tables_dir, "quarantine_collisions")
    raw = raw_collisions(spark, tables_dir)
    target = lake.scratch("unreadable_cells")
    quarantine.unreadable_cells(raw).write.mode("overwrite").parquet(target)
    silver.write_silver_collisions(silver.standardize_collisions(quarantine.datable_lines(raw), S), lake.silver_collisions)
    return spark.read.parquet(target)
