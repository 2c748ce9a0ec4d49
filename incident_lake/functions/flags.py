"""Boolean flags and labels derived from weather and holiday columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_lake.functions.numbers import lenient_int
from incident_lake.settings import HIGH_IMPACT_TAGS, LOW_IMPACT_TAGS, PARTIAL_IMPACT_TAGS


def positive_flag(value: Column) -> Column:
    """``value > 0``, false when the value is null."""
    return F.coalesce(value > 0, F.lit(False))


def any_marker_is_one(*markers: Column) -> Column:
    """True when any marker text reads as the integer 1; otherwise false."""
    hit = None
    for m in markers:
        cond = lenient_int(m) == 1
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def has_any_tag(types: Column, tags: Sequence[str]) -> Column:
    """Exact, case-sensitive membership of any tag; a null list gives false."""
    return F.coalesce(F.arrays_overlap(types, F.array(*[F.lit(t) for t in tags])), F.lit(False))


def impact_flags(types: Column) -> dict[str, Column]:
    """The three independent impact flags of a holiday type list."""
    return {
        "high_impact_holiday": has_any_tag(types, HIGH_IMPACT_TAGS),
        "partial_impact_holiday": has_any_tag(types, PARTIAL_IMPACT_TAGS),
        "low_impact_holiday": has_any_tag(types, LOW_IMPACT_TAGS),
    }


def weather_condition(has_snow: Column, has_rain: Column, is_foggy: Column) -> Column:
    """First match of Snow, Rain, Fog; Clear otherwise, missing weather included."""
    return (
        F.when(has_snow, "Snow")
        .when(has_rain, "Rain")
        .when(is_foggy, "Fog")
        .otherwise("Clear")
    )
