"""Audits that explain where gold counts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lake.settings import DEFAULT, Settings


def _crashes_per_date(collisions: DataFrame) -> DataFrame:
    return collisions.groupBy("date").agg(F.count(F.lit(1)).alias("crashes"))


def holiday_fanout(holidays: DataFrame, collisions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Dates with two or more holiday rows, their names and their crash count.

    Each crash of such a date counts ``holiday_rows`` times in gold.  The
    fan-out dates come from the small holiday table; collisions are first
    narrowed to those dates with a semi-join, so only their lines are counted.
    """
    fanout = (
        holidays.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("holiday_rows"),
            F.sort_array(F.collect_set("holiday_name")).alias("names"),
        )
        .where(F.col("holiday_rows") >= 2)
    )
    per_day = _crashes_per_date(collisions.join(fanout.select("date"), "date", "left_semi"))
    return fanout.join(per_day, "date", "left").select(
        "date", "holiday_rows", "names", F.coalesce(F.col("crashes"), F.lit(0)).alias("crashes")
    )


def weather_coverage_gaps(collisions: DataFrame, weather: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Crash dates from ``min_year`` on with no weather row, and their crash counts."""
    per_day = _crashes_per_date(collisions.where(F.col("date") >= F.lit(settings.min_date)))
    return per_day.join(weather.select("date").distinct(), "date", "left_anti")


def collision_duplicates(raw: DataFrame) -> DataFrame:
    """Collision ids on two or more lines: ``copies`` and distinct ``versions``.

    Lines are compared on every column, a null equal to a null.  One scan
    keeps the id and a digest of the whole line, so no line is ever shuffled
    whole, and equal lines are counted before the shuffle.
    """
    # As JSON a null field is left out, which tells it from an empty string.
    line = F.sha2(F.to_json(F.struct(*raw.columns)), 256)
    per_line = raw.groupBy("collision_id", line.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_line.groupBy("collision_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_id.where(F.col("copies") >= 2)
