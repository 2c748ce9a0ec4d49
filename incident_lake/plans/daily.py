"""Day-level views: one row per crash date, citywide, with no holiday fan-out.

Gold cells split a day by place and context, and count a collision once per
holiday row of its date.  These views count each collision once per day, so
they answer "what happens on a holiday (or a rainy day)" at day grain.
Only dates with at least one collision from ``min_year`` on are observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_lake.functions import has_any_tag, is_weekend, weather_condition
from incident_lake.functions.dates import iso_day_of_week
from incident_lake.plans.analytics import daily_weather_flags
from incident_lake.plans.gold import from_min_date
from incident_lake.settings import DEFAULT, HIGH_IMPACT_TAGS, Settings

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"


def _day_totals(collisions: DataFrame, settings: Settings) -> DataFrame:
    return (
        from_min_date(collisions, settings)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.coalesce(F.sum(INJURED), F.lit(0)).cast("bigint").alias("persons_injured"),
            F.coalesce(F.sum(KILLED), F.lit(0)).cast("bigint").alias("persons_killed"),
        )
    )


def _day_holidays(holidays: DataFrame) -> DataFrame:
    return (
        holidays.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sort_array(F.collect_set("holiday_name")).alias("holiday_names"),
            F.max(has_any_tag(F.col("types"), HIGH_IMPACT_TAGS)).alias("high_impact_holiday"),
        )
    )


def _day_weather(weather: DataFrame) -> DataFrame:
    temps = weather.groupBy("date").agg(F.max("temp_max_c").alias("max_temp"), F.min("temp_min_c").alias("min_temp"))
    return daily_weather_flags(weather).join(temps, "date")


def daily_citywide_stats(
    collisions: DataFrame, holidays: DataFrame, weather: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Per crash date: citywide totals, the day's holiday names and its weather.

    A day's weather flags hold when any weather row of the date has them;
    ``max_temp`` and ``min_temp`` are the extremes over its weather rows.
    ``holiday_names`` is empty on a day without holidays.
    """
    days = _day_totals(collisions, settings)
    j = days.join(_day_holidays(holidays), "date", "left").join(_day_weather(weather), "date", "left")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_rain", "has_snow", "is_foggy")}
    return j.select(
        "date",
        is_weekend(F.col("date")).alias("is_weekend"),
        "crashes",
        "persons_injured",
        "persons_killed",
        F.coalesce(F.col("holiday_names"), F.array().cast("array<string>")).alias("holiday_names"),
        F.coalesce(F.col("high_impact_holiday"), F.lit(False)).alias("high_impact_holiday"),
        *[v.alias(k) for k, v in flags.items()],
        "max_temp",
        "min_temp",
        weather_condition(flags["has_snow"], flags["has_rain"], flags["is_foggy"]).alias("weather_condition"),
    )


def holiday_lift(collisions: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean daily crashes on each holiday's dates against same-weekday regular days.

    ``expected_crashes`` averages, over the holiday's observed dates, the
    mean daily crashes of non-holiday dates falling on the same ISO weekday;
    ``lift`` is ``avg_crashes / expected_crashes``.  Everything is one row per
    day or fewer, counted in one scan of the crashes: the weekday means come
    from the same day-level table as the holidays' own.
    """
    days = _day_totals(collisions, settings).select("date", "crashes", iso_day_of_week(F.col("date")).alias("dow"))
    names = (
        holidays.where(F.col("date").isNotNull() & F.col("holiday_name").isNotNull())
        .select("date", "holiday_name")
        .distinct()
    )
    by_date = names.groupBy("date").agg(F.collect_list("holiday_name").alias("names"))
    regular = F.when(F.col("names").isNull(), F.col("crashes"))
    weekday = days.join(by_date, "date", "left").withColumn(
        "expected", F.avg(regular).over(Window.partitionBy("dow"))
    )
    on_holidays = weekday.select("crashes", "expected", F.explode("names").alias("holiday_name"))
    return on_holidays.groupBy("holiday_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("crashes").alias("avg_crashes"),
        F.avg("expected").alias("expected_crashes"),
        F.try_divide(F.avg("crashes"), F.avg("expected")).alias("lift"),
    )
