"""Day-level statistics: crash-count quantiles and a linear model of daily volume.

One observation is one date with at least one collision from ``min_year``
on; its value is the number of collision rows that day (citywide).  A date's
weather flags are true when any weather row of the date has them; its
holiday flag is true when any holiday row of the date is high impact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lake.functions import has_any_tag, is_weekend, weather_condition
from incident_lake.plans.gold import from_min_date
from incident_lake.settings import DEFAULT, HIGH_IMPACT_TAGS, Settings

FEATURES = ("is_weekend", "has_rain", "has_snow", "is_foggy", "high_impact_holiday")


def daily_counts(collisions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(date, y): collision rows per date from ``min_year`` on."""
    return from_min_date(collisions, settings).groupBy("date").agg(F.count(F.lit(1)).alias("y"))


def daily_weather_flags(weather: DataFrame) -> DataFrame:
    """Per date: whether any weather row had snow, rain or fog."""
    return weather.groupBy("date").agg(
        *[F.max(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in ("has_snow", "has_rain", "is_foggy")]
    )


def daily_holiday_flag(holidays: DataFrame) -> DataFrame:
    """Per date: whether any holiday row is high impact."""
    return (
        holidays.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max(has_any_tag(F.col("types"), HIGH_IMPACT_TAGS)).alias("high_impact_holiday"))
    )


def daily_crash_quantiles(
    collisions: DataFrame, weather: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of daily crash counts per weather condition.

    ``percentile_approx`` keeps a mergeable sketch per condition, so the work
    is one aggregate over one row per day; with ``accuracy=10000`` the rank
    error is at most 0.01% of the days.
    """
    days = daily_counts(collisions, settings)
    wx = daily_weather_flags(weather)
    j = days.join(wx, "date", "left")
    cond = weather_condition(
        F.coalesce(F.col("has_snow"), F.lit(False)),
        F.coalesce(F.col("has_rain"), F.lit(False)),
        F.coalesce(F.col("is_foggy"), F.lit(False)),
    )
    q = F.percentile_approx("y", [0.5, 0.9], accuracy)
    return (
        j.groupBy(cond.alias("weather_condition"))
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select(
            "weather_condition",
            "days",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def regression_observations(
    collisions: DataFrame, weather: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """One row per observed date: ``y`` and the five 0/1 features."""
    days = daily_counts(collisions, settings)
    wx = daily_weather_flags(weather)
    hol = daily_holiday_flag(holidays)
    j = days.join(wx, "date", "left").join(hol, "date", "left")
    return j.select(
        F.col("y").cast("double").alias("y"),
        is_weekend(F.col("date")).cast("double").alias("is_weekend"),
        *[
            F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c)
            for c in ("has_rain", "has_snow", "is_foggy", "high_impact_holiday")
        ],
    )


def normal_equation_sums(obs: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One aggregate row holding X'X, X'y, n and each feature's min and max.

    X has a leading column of ones.  This is a single distributed pass with
    map-side partial sums; only (k+1)^2 numbers reach the driver.
    """
    cols = ["__one", *features]
    x = obs.withColumn("__one", F.lit(1.0))
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"xy_{a}"))
    for f in features:
        aggs.append(F.min(f).alias(f"min_{f}"))
        aggs.append(F.max(f).alias(f"max_{f}"))
    return x.agg(*aggs)


def solve_least_squares(sums: dict, features: tuple[str, ...] = FEATURES) -> list[tuple[str, float]]:
    """Ordinary least squares with intercept from the normal-equation sums.

    A feature constant over all observations cannot be separated from the
    intercept; it gets coefficient 0 and the rest are fitted without it.
    """
    active = [f for f in features if sums[f"min_{f}"] is not None and sums[f"min_{f}"] != sums[f"max_{f}"]]
    cols = ["__one", *active]
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    order = ["__one", *features]
    for i, a in enumerate(cols):
        xty[i] = sums[f"xy_{a}"] or 0.0
        for j, b in enumerate(cols):
            first, second = sorted((a, b), key=order.index)
            xtx[i, j] = sums[f"xx_{first}_{second}"] or 0.0
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if k else np.zeros(0)
    coef = dict(zip(cols, beta.tolist()))
    return [("intercept", float(coef.get("__one", 0.0)))] + [(f, float(coef.get(f, 0.0))) for f in features]


def weather_holiday_regression(
    collisions: DataFrame, weather: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Coefficients of daily crash count on weekend, weather and holiday flags."""
    obs = regression_observations(collisions, weather, holidays, settings)
    row = normal_equation_sums(obs).first().asDict()
    rows = solve_least_squares(row)
    return obs.sparkSession.createDataFrame(rows, "term string, coefficient double")
