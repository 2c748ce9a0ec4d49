"""Raw layer: the holiday service's yearly replies turned into holiday records.

Each row of the replies table is one call to the holiday service: a country,
a requested year, an HTTP status and the reply body.  A reply counts when its
status is 200 and its body is one complete JSON array; anything else (an
error page, a cut-off array, no body) adds nothing and is reported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lake.schemas import HOLIDAY_RECORD
from incident_lake.settings import DEFAULT, Settings
from incident_lake.sources.json import parse_json_array

log = logging.getLogger(__name__)


class NoHolidayRecordsError(RuntimeError):
    """No reply held a usable holiday record."""


def _requested(replies: DataFrame, settings: Settings) -> DataFrame:
    years = list(settings.holiday_years)
    return replies.where(
        (F.col("country_code") == settings.country_code) & F.col("request_year").isin(years)
    )


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Every reply with ``records``: its parsed array, or null when it does not count."""
    records = F.when(F.col("status_code") == 200, parse_json_array(F.col("body"), HOLIDAY_RECORD))
    return replies.select(
        "request_id",
        F.col("request_year").cast("int").alias("request_year"),
        "status_code",
        records.alias("records"),
    )


def _records_of(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    return parsed.select("request_year", F.explode("records").alias("r")).select(
        "request_year",
        r["date"].alias("date"),
        r["localName"].alias("local_name"),
        r["name"].alias("name"),
        r["countryCode"].alias("country_code"),
        r["fixed"].alias("fixed"),
        r["global"].alias("global"),
        r["counties"].alias("counties"),
        r["launchYear"].alias("launch_year"),
        r["types"].alias("types"),
    )


def holiday_records(replies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per element of every counting reply for the requested country and years.

    A year fetched twice gives its records twice; whole-row duplicates are
    removed later, in silver.
    """
    return _records_of(parsed_replies(_requested(replies, settings)))


def all_reply_records(replies: DataFrame) -> DataFrame:
    """Records of every counting reply, whatever its country or year."""
    return _records_of(parsed_replies(replies))


def reply_report(replies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per requested reply: whether it counts and how many records it holds."""
    p = parsed_replies(_requested(replies, settings))
    return p.select(
        "request_id",
        "request_year",
        "status_code",
        F.col("records").isNotNull().alias("usable"),
        F.coalesce(F.size("records"), F.lit(0)).alias("records"),
    )


def missing_holiday_years(replies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Requested years with no usable record: their crashes would all be non-holiday."""
    with_records = (
        reply_report(replies, settings).where(F.col("records") > 0).select(F.col("request_year").alias("year"))
    )
    requested = replies.sparkSession.createDataFrame(
        [(y,) for y in settings.holiday_years], "year int"
    )
    return requested.join(with_records, "year", "left_anti")


def check_holiday_feed(replies: DataFrame, settings: Settings = DEFAULT) -> None:
    """Log skipped replies and years without records; fail when nothing counts.

    Collects counts per requested year and HTTP status, however many calls
    there were.
    """
    by_status = reply_report(replies, settings).groupBy("request_year", "status_code")
    rows = by_status.agg(F.count_if(~F.col("usable")).alias("skipped"), F.sum("records").alias("records")).collect()
    for r in rows:
        if r["skipped"]:
            log.warning("%d holiday replies for %s skipped (status %s)", r["skipped"], r["request_year"], r["status_code"])
    have = {r["request_year"] for r in rows if r["records"] > 0}
    for y in settings.holiday_years:
        if y not in have:
            log.warning("no holiday records for %s: its crashes count as non-holiday", y)
    if not have:
        raise NoHolidayRecordsError("no holiday records fetched from any reply")


def land_holiday_feed(replies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Check the replies and return the combined raw holiday records."""
    check_holiday_feed(replies, settings)
    return holiday_records(replies, settings)
