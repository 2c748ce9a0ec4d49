"""Questions answered from silver collisions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"


def group_count_sum(collisions: DataFrame) -> DataFrame:
    """Rows and persons injured and killed per (date, borough, zip code); null zip is its own group."""
    return collisions.groupBy("date", "borough", "zip_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(INJURED), F.lit(0)).cast("bigint").alias("persons_injured"),
        F.coalesce(F.sum(KILLED), F.lit(0)).cast("bigint").alias("persons_killed"),
    )


def year_month_counts(collisions: DataFrame) -> DataFrame:
    """Collisions per silver partition key (year, month)."""
    return collisions.groupBy("year", "month").agg(F.count(F.lit(1)).alias("collisions"))


def zip_counts(collisions: DataFrame) -> DataFrame:
    """Collisions per zip code; null is its own group."""
    return collisions.groupBy("zip_code").agg(F.count(F.lit(1)).alias("crashes"))


def sort_by_aggregate(collisions: DataFrame) -> DataFrame:
    """Zip codes by crash count, most first; ties by zip code, null last."""
    return zip_counts(collisions).orderBy(F.desc("crashes"), F.asc_nulls_last("zip_code"))


def top_zip_codes(collisions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zip codes (null excluded) with the most collisions; ties by zip code."""
    return (
        zip_counts(collisions.where(F.col("zip_code").isNotNull()))
        .orderBy(F.desc("crashes"), F.asc("zip_code"))
        .limit(k)
    )


def factor_breakdown(collisions: DataFrame) -> DataFrame:
    """Crashes and casualties per first contributing factor, exact text, null its own group."""
    return collisions.groupBy("contributing_factor_vehicle_1").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum(INJURED), F.lit(0)).cast("bigint").alias("persons_injured"),
        F.coalesce(F.sum(KILLED), F.lit(0)).cast("bigint").alias("persons_killed"),
    )


def approx_distinct_zips_by_borough(collisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null zip codes per borough (HyperLogLog++).

    With ``rsd=0.01`` the standard error is 1%; each borough's sketch is
    merged map-side, so a borough holding a third of all rows costs no more
    than a small one.
    """
    return collisions.groupBy("borough").agg(
        F.approx_count_distinct("zip_code", rsd).cast("bigint").alias("zip_codes")
    )


# H:MM or HH:MM on a 24-hour clock.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})$"
# Feeds write midnight for an unknown time, so 0:00 cannot be told from a real midnight crash.
UNKNOWN_TIMES = ("0:00", "00:00")


def crash_hour(crash_time: Column) -> Column:
    """Hour of day (0-23) of ``H:MM`` text; null for the 0:00 placeholder or unreadable text."""
    text = F.trim(crash_time)
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    valid = text.rlike(CLOCK_PATTERN) & hour.between(0, 23) & minute.between(0, 59) & ~text.isin(*UNKNOWN_TIMES)
    return F.when(valid, hour)


def hourly_profile(collisions: DataFrame) -> DataFrame:
    """Crashes, casualties and casualties per crash by hour of day; unknown times in a null hour."""
    return (
        collisions.groupBy(crash_hour(F.col("crash_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.coalesce(F.sum(INJURED), F.lit(0)).cast("bigint").alias("persons_injured"),
            F.coalesce(F.sum(KILLED), F.lit(0)).cast("bigint").alias("persons_killed"),
        )
        .select(
            "hour",
            "crashes",
            "persons_injured",
            "persons_killed",
            F.try_divide((F.col("persons_injured") + F.col("persons_killed")).cast("double"), F.col("crashes"))
            .alias("severity_rate"),
        )
    )
