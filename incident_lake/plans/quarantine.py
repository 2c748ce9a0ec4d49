"""Cells of the collision feed that can't be read, set aside instead of failing the load or counting as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_lake.functions.dates import US_DATE_FORMAT, US_DATE_PATTERN
from incident_lake.functions.numbers import PADDED_DECIMAL_PATTERN
from incident_lake.functions.text import blank_to_null
from incident_lake.settings import METRICS


def undatable(crash_date: Column) -> Column:
    """True for text that is no month/day/year date of the calendar; false for a null."""
    parsed = F.when(crash_date.rlike(US_DATE_PATTERN), F.try_to_date(crash_date, US_DATE_FORMAT))
    return crash_date.isNotNull() & parsed.isNull()


def unreadable_cells(raw: DataFrame) -> DataFrame:
    """One row per unreadable cell: collision_id, column_name and its text as given.

    A count is unreadable if it holds anything but a decimal number; an empty one is merely missing.
    """
    bad = {"crash_date": undatable(F.col("crash_date"))}
    bad |= {m: blank_to_null(F.col(m)).isNotNull() & ~F.col(m).rlike(PADDED_DECIMAL_PATTERN) for m in METRICS}
    cells = F.array_compact(
        F.array(*(F.when(test, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, test in bad.items()))
    )
    return raw.select("collision_id", F.inline(cells))


def datable_lines(raw: DataFrame) -> DataFrame:
    return raw.where(~undatable(F.col("crash_date")))
