"""Column layout and business constants, with defaults matching the feeds."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The eight casualty columns, in the order silver and gold carry them.
METRICS: tuple[str, ...] = (
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
)

# The 13 collision columns silver keeps, in order.
COLLISION_COLUMNS: tuple[str, ...] = (
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    *METRICS,
    "contributing_factor_vehicle_1",
)

# Lake tables already carry the silver names, so their map is the identity.
LAKE_HEADER_MAP: dict[str, str] = {name: name for name in COLLISION_COLUMNS}

# Headers of the city's public CSV export, mapped to silver names.
EXPORT_HEADER_MAP: dict[str, str] = {
    "CRASH DATE": "crash_date",
    "CRASH TIME": "crash_time",
    "BOROUGH": "borough",
    "ZIP CODE": "zip_code",
    "NUMBER OF PERSONS INJURED": "number_of_persons_injured",
    "NUMBER OF PERSONS KILLED": "number_of_persons_killed",
    "NUMBER OF PEDESTRIANS INJURED": "number_of_pedestrians_injured",
    "NUMBER OF PEDESTRIANS KILLED": "number_of_pedestrians_killed",
    "NUMBER OF CYCLIST INJURED": "number_of_cyclist_injured",
    "NUMBER OF CYCLIST KILLED": "number_of_cyclist_killed",
    "NUMBER OF MOTORIST INJURED": "number_of_motorist_injured",
    "NUMBER OF MOTORIST KILLED": "number_of_motorist_killed",
    "CONTRIBUTING FACTOR VEHICLE 1": "contributing_factor_vehicle_1",
}

# Holiday type tags behind each impact flag; matching is exact and case-sensitive.
HIGH_IMPACT_TAGS: tuple[str, ...] = ("Public", "Bank")
PARTIAL_IMPACT_TAGS: tuple[str, ...] = ("School", "Authorities")
LOW_IMPACT_TAGS: tuple[str, ...] = ("Optional", "Observance")

# Placeholders written where a value is missing.
UNKNOWN_BOROUGH = "UNKNOWN"
NON_HOLIDAY = "Non-Holiday"

# The 13 keys of a gold cell, in output order.
GOLD_KEYS: tuple[str, ...] = (
    "date",
    "borough",
    "zip_code",
    "is_weekend",
    "holiday_name",
    "high_impact_holiday",
    "partial_impact_holiday",
    "low_impact_holiday",
    "has_rain",
    "has_snow",
    "is_foggy",
    "max_temp",
    "min_temp",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of one pipeline run.

    ``min_year`` is the first calendar year that reaches gold and silver
    weather; silver collisions keep every dated line.  ``holiday_years`` are
    the years requested from the holiday service.
    """

    rename_map: dict[str, str] = field(default_factory=lambda: dict(LAKE_HEADER_MAP))
    metrics: tuple[str, ...] = METRICS
    min_year: int = 2020
    country_code: str = "US"
    holiday_years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024, 2025)

    @property
    def min_date(self) -> date:
        return date(self.min_year, 1, 1)

    @property
    def metric_list(self) -> list[str]:
        """The metric columns once each, keeping first-seen order."""
        return list(dict.fromkeys(self.metrics))


DEFAULT = Settings()
