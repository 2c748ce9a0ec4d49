"""Reports over gold daily statistics.

Means are taken per gold cell, not per day: a day split over many zip codes
contributes many cells.  ``days_observed`` in the weather report therefore
counts cells.  Casualties are the persons injured plus the persons killed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_lake.functions import month_start, weather_condition
from incident_lake.functions.dates import iso_day_of_week
from incident_lake.settings import NON_HOLIDAY, UNKNOWN_BOROUGH

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"


def severity(casualties: Column, crashes: Column) -> Column:
    """Casualties per crash as a double; null instead of an error when there are no crashes."""
    return F.try_divide(casualties.cast("double"), crashes.cast("double"))


def _sum_casualties() -> Column:
    return F.sum(INJURED) + F.sum(KILLED)


def known_boroughs(gold: DataFrame) -> DataFrame:
    """Gold rows except the ``UNKNOWN`` placeholder; an empty borough stays."""
    return gold.where(~F.col("borough").eqNullSafe(F.lit(UNKNOWN_BOROUGH)))


def holidays_only(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("holiday_name") != F.lit(NON_HOLIDAY))


def holiday_vs_regular(gold: DataFrame) -> DataFrame:
    day_type = F.when(F.col("holiday_name") != F.lit(NON_HOLIDAY), "Holiday").otherwise("Regular Day")
    return gold.groupBy(day_type.alias("day_type")).agg(
        F.avg("total_accidents").alias("avg_accidents"), F.avg(INJURED).alias("avg_injuries")
    )


def borough_severity(gold: DataFrame) -> DataFrame:
    """Boroughs by crash count, most first, with casualties per crash."""
    return (
        known_boroughs(gold)
        .groupBy("borough")
        .agg(F.sum("total_accidents").alias("total_crashes"), _sum_casualties().alias("casualties"))
        .select("borough", "total_crashes", severity(F.col("casualties"), F.col("total_crashes")).alias("severity_rate"))
        .orderBy(F.desc("total_crashes"), F.asc("borough"))
    )


def monthly_trend(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy(month_start(F.col("date")).alias("month_start"))
        .agg(F.sum("total_accidents").alias("total_accidents"), F.sum(INJURED).alias("total_injured"))
        .orderBy("month_start")
    )


def holiday_cell_stats(gold: DataFrame) -> DataFrame:
    """Per holiday name (non-holiday excluded): cell count and mean crashes per cell."""
    return (
        holidays_only(gold)
        .groupBy("holiday_name")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("total_accidents").alias("avg_accidents"))
    )


def top_dangerous_holidays(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` holidays with the highest mean crashes per cell, among those with more than one cell.

    Equal means are ordered by name, so the cut is deterministic.
    """
    return (
        holiday_cell_stats(gold)
        .where(F.col("n") > 1)
        .orderBy(F.desc("avg_accidents"), F.asc("holiday_name"))
        .limit(k)
        .select("holiday_name", "avg_accidents")
    )


def having_count(gold: DataFrame) -> DataFrame:
    """Holiday names in more than one gold cell, with their cell counts."""
    return holiday_cell_stats(gold).where(F.col("n") > 1).select("holiday_name", "n")


def weekend_vs_weekday(gold: DataFrame) -> DataFrame:
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return gold.groupBy(day_type.alias("day_type")).agg(
        F.avg("total_accidents").alias("avg_accidents"),
        F.avg(INJURED).alias("avg_injuries"),
        severity(F.sum(F.col(INJURED) + F.col(KILLED)), F.sum("total_accidents")).alias("severity_rate"),
    )


def unpivot_metrics(weekend_report: DataFrame) -> DataFrame:
    """Long form of the weekend report's two means: (day_type, Metric, Count)."""
    return weekend_report.unpivot("day_type", ["avg_accidents", "avg_injuries"], "Metric", "Count")


def weather_impact(gold: DataFrame) -> DataFrame:
    """Mean crashes and injuries per cell by weather condition, rounded to one decimal."""
    cond = weather_condition(F.col("has_snow"), F.col("has_rain"), F.col("is_foggy"))
    return (
        gold.groupBy(cond.alias("weather_condition"))
        .agg(
            F.round(F.avg("total_accidents"), 1).alias("avg_accidents"),
            F.round(F.avg(INJURED), 1).alias("avg_injuries"),
            F.count(F.lit(1)).alias("days_observed"),
        )
        .orderBy(F.desc("avg_accidents"), F.asc("weather_condition"))
    )


REPORTS = {
    "holiday_vs_regular": holiday_vs_regular,
    "borough_severity": borough_severity,
    "monthly_trend": monthly_trend,
    "top_dangerous_holidays": top_dangerous_holidays,
    "weekend_vs_weekday": weekend_vs_weekday,
    "weather_impact": weather_impact,
}


def all_reports(gold: DataFrame) -> DataFrame:
    """The six reports in one long table: report, label (its first column), measure and value."""
    parts = []
    for name, report in REPORTS.items():
        df = report(gold)
        label, *measures = df.columns
        values = df.select(F.col(label).cast("string").alias("label"), *(F.col(m).cast("double").alias(m) for m in measures))
        parts.append(values.unpivot("label", measures, "measure", "value").select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, parts)


def count_rows(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count(F.lit(1)).alias("total_rows"))


def group_avg(gold: DataFrame) -> DataFrame:
    """Mean crashes and injuries per cell for every holiday name, non-holiday included."""
    return gold.groupBy("holiday_name").agg(
        F.avg("total_accidents").alias("avg_accidents"), F.avg(INJURED).alias("avg_injuries")
    )


def group_sum(gold: DataFrame) -> DataFrame:
    """Total crashes and casualties per borough, the ``UNKNOWN`` borough included."""
    return gold.groupBy("borough").agg(
        F.sum("total_accidents").alias("total_crashes"),
        F.sum(F.col(INJURED) + F.col(KILLED)).alias("casualties"),
    )


def ratio_of_sums(gold: DataFrame) -> DataFrame:
    """Casualties per crash for each calendar year, as a ratio of sums."""
    return gold.groupBy(F.year("date").cast("int").alias("year")).agg(
        severity(_sum_casualties(), F.sum("total_accidents")).alias("severity_rate")
    )


def group_by_expression(gold: DataFrame) -> DataFrame:
    """Cells and crashes per ISO day of week (1 Monday to 7 Sunday)."""
    return gold.groupBy(iso_day_of_week(F.col("date")).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("total_accidents").alias("total_accidents")
    )


def sort_by_date(gold: DataFrame) -> DataFrame:
    return gold.select("date", "borough", "zip_code", "holiday_name", "total_accidents").orderBy("date")


def filter_sentinel(gold: DataFrame) -> DataFrame:
    return known_boroughs(gold).select("date", "borough", "zip_code", "total_accidents")


def round_1dp(gold: DataFrame) -> DataFrame:
    """Mean crashes per cell for each borough, rounded to one decimal, halves away from zero."""
    return gold.groupBy("borough").agg(F.round(F.avg("total_accidents"), 1).alias("avg_accidents"))


def borough_month_severity(gold: DataFrame) -> DataFrame:
    return (
        known_boroughs(gold)
        .groupBy("borough", month_start(F.col("date")).alias("month_start"))
        .agg(F.sum("total_accidents").alias("total_crashes"), _sum_casualties().alias("casualties"))
        .select(
            "borough",
            "month_start",
            "total_crashes",
            severity(F.col("casualties"), F.col("total_crashes")).alias("severity_rate"),
        )
    )
