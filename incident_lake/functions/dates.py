"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_lake.functions.validation import fail_unless

# Month/day/four-digit year, leading zeros optional: 07/04/2023 or 7/4/2023.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
US_DATE_FORMAT = "M/d/yyyy"
# ISO year-month-day.
ISO_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"
ISO_DATE_FORMAT = "yyyy-M-d"


def _parse(c: Column, pattern: str, fmt: str, label: str) -> tuple[Column, Column]:
    text = c.cast("string")
    value = F.when(text.rlike(pattern), F.try_to_date(text, fmt))
    check = fail_unless(text.isNull() | value.isNotNull(), f"not a {label} date", c)
    return value, check


def parse_us_date(c: Column) -> tuple[Column, Column]:
    """Parse month/day/year text.  Returns ``(date, check)``; see ``fail_unless``."""
    return _parse(c, US_DATE_PATTERN, US_DATE_FORMAT, "month/day/year")


def parse_iso_date(c: Column) -> tuple[Column, Column]:
    """Parse ISO year-month-day text.  Returns ``(date, check)``."""
    return _parse(c, ISO_DATE_PATTERN, ISO_DATE_FORMAT, "ISO")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (dayofweek: 1 is Sunday, 7 is Saturday)."""
    return F.dayofweek(d).isin(1, 7)


def calendar_year(d: Column) -> Column:
    return F.year(d).cast("int")


def calendar_month(d: Column) -> Column:
    return F.month(d).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month, as a date (not a timestamp)."""
    return F.trunc(d, "month")


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")
