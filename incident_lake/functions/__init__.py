"""Column expressions shared by the silver, gold and report plans.

Each helper returns a :class:`pyspark.sql.Column` built only from Spark's
built-in functions, so every expression stays inside whole-stage codegen.
"""

from incident_lake.functions.dates import (
    calendar_year,
    calendar_month,
    is_weekend,
    month_start,
    parse_iso_date,
    parse_us_date,
)
from incident_lake.functions.flags import (
    any_marker_is_one,
    has_any_tag,
    impact_flags,
    positive_flag,
    weather_condition,
)
from incident_lake.functions.numbers import (
    casualty_count,
    lenient_int,
    strict_number,
)
from incident_lake.functions.text import blank_to_null, strip_whitespace
from incident_lake.functions.validation import fail_unless

__all__ = [
    "any_marker_is_one",
    "blank_to_null",
    "calendar_month",
    "calendar_year",
    "casualty_count",
    "fail_unless",
    "has_any_tag",
    "impact_flags",
    "is_weekend",
    "lenient_int",
    "month_start",
    "parse_iso_date",
    "parse_us_date",
    "positive_flag",
    "strict_number",
    "strip_whitespace",
    "weather_condition",
]
