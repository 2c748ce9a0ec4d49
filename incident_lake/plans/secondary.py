"""Crashes that happened shortly after and close to an earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_lake.functions import parse_us_date
from incident_lake.plans.collisions import CLOCK_PATTERN, crash_hour
from incident_lake.plans.places import coordinate, recent_lines
from incident_lake.settings import DEFAULT, Settings

EARTH_RADIUS = 6_371_000  # metres
MAX_METRES = 300
MAX_MINUTES = 30
CELL_METRES = 4 * MAX_METRES
SLOT_MINUTES = 2 * MAX_MINUTES


def timed_places(raw: DataFrame, settings: Settings) -> DataFrame:
    """Distinct (collision_id, minute, lat, lon, x, y, z) of lines with a known time and place.

    minute counts from 1970; lat and lon are in radians, x to z are metres from the centre of the earth.
    """
    date, _ = parse_us_date(F.col("crash_date"))
    clock = F.regexp_extract(F.trim("crash_time"), CLOCK_PATTERN, 2).try_cast("int")
    minute = F.unix_date(date).cast("long") * 1440 + crash_hour(F.col("crash_time")) * 60 + clock
    lat, lon = (coordinate(F.col(c)).cast("double") for c in ("latitude", "longitude"))
    # A generator's columns are computed once, before any filter on them; Spark would parse the texts again in each filter.
    parsed = F.inline(F.array(F.struct(minute.alias("minute"), lat.alias("lat"), lon.alias("lon"))))
    lines = recent_lines(raw, settings).select("collision_id", parsed)
    lines = lines.dropna().where("abs(lat) <= 90 and abs(lon) <= 180").distinct()
    lines = lines.withColumns({"lat": F.radians("lat"), "lon": F.radians("lon")})
    lat, lon = F.col("lat"), F.col("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return lines.withColumns({name: EARTH_RADIUS * c for name, c in place.items()})


def cell(c: Column, size: int) -> Column:
    return F.floor(c / size)


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance between the points with columns named a_lat, a_lon, b_lat, b_lon."""
    up, across = (F.sin((F.col(f"{b}_{c}") - F.col(f"{a}_{c}")) / 2) for c in ("lat", "lon"))
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(up * up + F.cos(f"{a}_lat") * F.cos(f"{b}_lat") * across * across), F.lit(1.0)))


def secondary_crashes(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Crashes up to MAX_MINUTES after and MAX_METRES from an earlier one.

    earlier_crashes: how many a crash follows; earlier_id: the one it follows most closely in time, the lowest id if
    several; minutes_after: by how much.

    Places are cubes in space and slots in time, so neither the date line nor a pole or midnight needs care. An earlier
    crash lies in one of them; a later one looks into all that its reach touches, five on average.
    """
    lines = timed_places(raw, settings)
    axes = ("x", "y", "z")
    # One number stands for slot and cube: it sorts faster and moves less than four. Should two places share it, their
    # crashes are compared in vain.
    place = F.xxhash64("slot", *(f"cell_{c}" for c in axes)).alias("place")
    earlier = lines.withColumns(
        {"slot": cell(F.col("minute"), SLOT_MINUTES)} | {f"cell_{c}": cell(F.col(c), CELL_METRES) for c in axes}
    ).select(place, *(F.col(c).alias(f"a_{c}") for c in ("collision_id", "minute", "lat", "lon")))
    later = lines.withColumn(
        "slot", F.explode(F.sequence(cell(F.col("minute") - MAX_MINUTES, SLOT_MINUTES), cell(F.col("minute") - 1, SLOT_MINUTES)))
    )
    for c in axes:
        reach = F.sequence(cell(F.col(c) - MAX_METRES, CELL_METRES), cell(F.col(c) + MAX_METRES, CELL_METRES))
        later = later.withColumn(f"cell_{c}", F.explode(reach))
    later = later.select(place, *(F.col(c).alias(f"b_{c}") for c in ("collision_id", "minute", "lat", "lon")))
    minutes = (F.col("b_minute") - F.col("a_minute")).cast("int")
    pairs = earlier.join(later, "place").where(
        (F.col("a_collision_id") != F.col("b_collision_id")) & minutes.between(1, MAX_MINUTES) & (metres_between("a", "b") <= MAX_METRES)
    )
    followed = pairs.groupBy(F.col("b_collision_id").alias("collision_id"), F.col("a_collision_id").alias("id")).agg(F.min(minutes).alias("m"))
    closest = followed.groupBy("collision_id").agg(F.count("*").alias("earlier_crashes"), F.min(F.struct("m", "id")).alias("c"))
    return closest.select("collision_id", "earlier_crashes", F.col("c.id").alias("earlier_id"), F.col("c.m").alias("minutes_after"))
