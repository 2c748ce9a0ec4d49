"""Gold layer: collisions enriched with holiday and weather context, in daily cells.

A gold cell is one distinct combination of the 13 keys in
``settings.GOLD_KEYS`` (date, place, holiday and weather context).  Cells with
no crash do not exist, and a collision whose date has two holiday rows or two
weather rows counts once in each resulting cell: that fan-out is part of the
table's meaning and is kept.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lake.functions import impact_flags
from incident_lake.schemas import GOLD_DAILY_STATS, SILVER_COLLISIONS, SILVER_HOLIDAYS, SILVER_WEATHER
from incident_lake.settings import DEFAULT, GOLD_KEYS, NON_HOLIDAY, Settings
from incident_lake.sinks import write_csv, write_sorted
from incident_lake.sources.csv import read_csv_typed
from incident_lake.sources.inputs import resolve_table

WEATHER_CONTEXT = ("temp_max_c", "temp_min_c", "has_rain", "has_snow", "is_foggy")
CELL_PLACE = ("date", "borough", "zip_code", "is_weekend")
_FLAGS = ("high_impact_holiday", "partial_impact_holiday", "low_impact_holiday")


def from_min_date(collisions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Collisions dated on or after ``settings.min_date`` (1 January), with no upper bound.

    With a ``year`` column the test is ``year >= min_year``, which is the
    same cut: on stored silver it skips whole ``year=`` folders (Spark prunes
    partitions only for predicates on the partition column), and on silver
    computed in the same plan it reads the year without parsing the date
    again.  A frame without ``year`` is compared on ``date``.
    """
    if "year" in collisions.columns:
        return collisions.where(F.col("year") >= F.lit(settings.min_year))
    return collisions.where(F.col("date") >= F.lit(settings.min_date))


def join_holidays(collisions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join on date to every holiday of the day; unmatched rows get nulls."""
    return collisions.join(holidays.select("date", "holiday_name", "types"), "date", "left")


def join_weather(collisions: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on date to every weather row of the day; unmatched rows get nulls."""
    return collisions.join(weather.select("date", *WEATHER_CONTEXT), "date", "left")


def enrich_collisions(
    collisions: DataFrame, holidays: DataFrame, weather: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """One row per (collision from ``min_year`` on, holiday of its date, weather row of its date).

    A collision with no holiday gets ``Non-Holiday`` and a null type list;
    with no weather row, false flags and null temperatures.  The impact flags
    are independent tests of the type list.
    """
    base = from_min_date(collisions, settings)
    flags = impact_flags(F.col("types"))
    # The flags depend only on the holiday row, so they are computed on the
    # small side before the join rather than once per collision.
    h = holidays.select("date", "holiday_name", "types", *[flags[f].alias(f) for f in _FLAGS])
    w = weather.select("date", *WEATHER_CONTEXT)
    joined = base.join(h, "date", "left").join(w, "date", "left")
    return joined.select(
        *base.columns,
        F.coalesce(F.col("holiday_name"), F.lit(NON_HOLIDAY)).alias("holiday_name"),
        "types",
        "temp_max_c",
        "temp_min_c",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_rain", "has_snow", "is_foggy")],
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in _FLAGS],
        F.col("temp_max_c").alias("max_temp"),
        F.col("temp_min_c").alias("min_temp"),
    )


def aggregate_cells(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Group enriched rows into gold cells: a row count and the metric sums."""
    metrics = settings.metric_list
    return enriched.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
    )


def daily_stats(
    collisions: DataFrame, holidays: DataFrame, weather: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Gold cells from silver collisions, holidays and weather.

    Equal to ``aggregate_cells(enrich_collisions(...))``, planned for volume:
    the holiday and weather context depends only on the date, so collisions
    are first summed per (date, borough, zip code, weekend) with map-side
    partial aggregation, and only those partial cells meet the two small
    day-level dimensions.  The final regrouping by all 13 keys reuses the
    partitioning of the first aggregate, so the whole plan shuffles once.
    A hot zip code or borough is absorbed by the map-side combine.
    """
    return attach_context(sum_places(collisions, settings), holidays, weather, settings)


def sum_places(collisions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Crashes and casualties per (date, borough, zip code, weekend), from ``min_year`` on."""
    return from_min_date(collisions, settings).groupBy(*CELL_PLACE).agg(
        F.count(F.lit(1)).alias("total_accidents"), *[F.sum(m).alias(m) for m in settings.metric_list]
    )


def attach_context(
    partial: DataFrame, holidays: DataFrame, weather: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Gold cells from the sums of :func:`sum_places` and the days' holidays and weather."""
    metrics = settings.metric_list
    flags = impact_flags(F.col("types"))
    holiday_ctx = holidays.select("date", "holiday_name", *[flags[f].alias(f) for f in _FLAGS])
    weather_ctx = weather.select(
        "date",
        "has_rain",
        "has_snow",
        "is_foggy",
        F.col("temp_max_c").alias("max_temp"),
        F.col("temp_min_c").alias("min_temp"),
    )
    joined = partial.join(holiday_ctx, "date", "left").join(weather_ctx, "date", "left")
    keyed = joined.select(
        *CELL_PLACE,
        F.coalesce(F.col("holiday_name"), F.lit(NON_HOLIDAY)).alias("holiday_name"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in _FLAGS],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_rain", "has_snow", "is_foggy")],
        "max_temp",
        "min_temp",
        "total_accidents",
        *metrics,
    )
    return keyed.groupBy(*GOLD_KEYS).agg(
        F.sum("total_accidents").alias("total_accidents"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
    )


@dataclass(frozen=True)
class GoldPaths:
    """Locations of the two gold outputs under one gold root."""

    root: str

    @property
    def parquet(self) -> str:
        return os.path.join(self.root, "daily_stats.parquet")

    @property
    def csv(self) -> str:
        return os.path.join(self.root, "daily_stats.csv")


GOLD_ORDER = ("date", "borough", "zip_code")


def read_gold(spark: SparkSession, paths: GoldPaths) -> DataFrame:
    return spark.read.schema(GOLD_DAILY_STATS).parquet(paths.parquet)


def read_gold_csv(spark: SparkSession, paths: GoldPaths) -> DataFrame:
    return read_csv_typed(spark, paths.csv, GOLD_DAILY_STATS)


def build_gold(
    spark: SparkSession,
    collisions: object,
    holidays: object,
    weather: object,
    gold_root: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Build gold from three silver tables and store it as Parquet and CSV.

    Each input may be a DataFrame or the folder it was written to; any other
    value raises ``TypeError`` before anything is written.  Both outputs are
    replaced whole and ordered by date (their part files run in date order).
    The CSV is written from the stored Parquet, so the aggregate runs once.
    Returns the stored Parquet read back.
    """
    c = resolve_table(spark, collisions, SILVER_COLLISIONS, "collisions")
    h = resolve_table(spark, holidays, SILVER_HOLIDAYS, "holidays")
    w = resolve_table(spark, weather, SILVER_WEATHER, "weather")
    paths = GoldPaths(gold_root)
    write_sorted(daily_stats(c, h, w, settings), paths.parquet, GOLD_ORDER)
    stored = read_gold(spark, paths)
    write_csv(stored, paths.csv, GOLD_ORDER)
    return stored


def register_gold_view(spark: SparkSession, paths: GoldPaths, name: str = "gold_data") -> DataFrame:
    """Name the stored gold Parquet for SQL; defining the name again replaces it."""
    stored = read_gold(spark, paths)
    stored.createOrReplaceTempView(name)
    return stored
