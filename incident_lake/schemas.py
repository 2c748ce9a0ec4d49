"""Declared schemas of the raw, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

from incident_lake.settings import GOLD_KEYS, METRICS

_S = T.StringType()

RAW_COLLISIONS = T.StructType(
    [T.StructField("collision_id", T.LongType())]
    + [
        T.StructField(name, _S)
        for name in (
            "crash_date",
            "crash_time",
            "borough",
            "zip_code",
            "latitude",
            "longitude",
            "location",
            "on_street_name",
            "cross_street_name",
            "off_street_name",
            *METRICS,
            "contributing_factor_vehicle_1",
            "contributing_factor_vehicle_2",
            "vehicle_type_code_1",
            "vehicle_type_code_2",
        )
    ]
)

RAW_WEATHER = T.StructType(
    [
        T.StructField(name, _S)
        for name in (
            "STATION",
            "DATE",
            "LATITUDE",
            "LONGITUDE",
            "ELEVATION",
            "NAME",
            "AWND",
            "PRCP",
            "PRCP_ATTRIBUTES",
            "SNOW",
            "SNWD",
            "TMAX",
            "TMAX_ATTRIBUTES",
            "TMIN",
            "WT01",
            "WT02",
            "WT03",
            "WT08",
        )
    ]
)

HOLIDAY_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("country_code", _S),
        T.StructField("request_year", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", _S),
    ]
)

# One element of a holiday-service reply, under the service's field names.
HOLIDAY_RECORD = T.StructType(
    [
        T.StructField("date", _S),
        T.StructField("localName", _S),
        T.StructField("name", _S),
        T.StructField("countryCode", _S),
        T.StructField("fixed", T.BooleanType()),
        T.StructField("global", T.BooleanType()),
        T.StructField("counties", T.ArrayType(_S)),
        T.StructField("launchYear", T.LongType()),
        T.StructField("types", T.ArrayType(_S)),
    ]
)

# Landed holiday records, one row per reply element, in snake case.
HOLIDAY_RECORDS = T.StructType(
    [
        T.StructField("request_year", T.IntegerType()),
        T.StructField("date", _S),
        T.StructField("local_name", _S),
        T.StructField("name", _S),
        T.StructField("country_code", _S),
        T.StructField("fixed", T.BooleanType()),
        T.StructField("global", T.BooleanType()),
        T.StructField("counties", T.ArrayType(_S)),
        T.StructField("launch_year", T.LongType()),
        T.StructField("types", T.ArrayType(_S)),
    ]
)

SILVER_COLLISIONS = T.StructType(
    [
        T.StructField("crash_date", _S),
        T.StructField("crash_time", _S),
        T.StructField("borough", _S),
        T.StructField("zip_code", _S),
        *[T.StructField(m, T.IntegerType()) for m in METRICS],
        T.StructField("contributing_factor_vehicle_1", _S),
        T.StructField("date", T.DateType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

SILVER_HOLIDAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("holiday_name", _S),
        T.StructField("types", T.ArrayType(_S)),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

SILVER_WEATHER = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("temp_min_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("snow_mm", T.DoubleType()),
        T.StructField("is_foggy", T.BooleanType()),
        T.StructField("has_rain", T.BooleanType()),
        T.StructField("has_snow", T.BooleanType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

_GOLD_KEY_TYPES = {
    "date": T.DateType(),
    "borough": _S,
    "zip_code": _S,
    "holiday_name": _S,
    "max_temp": T.DoubleType(),
    "min_temp": T.DoubleType(),
}

GOLD_DAILY_STATS = T.StructType(
    [T.StructField(k, _GOLD_KEY_TYPES.get(k, T.BooleanType())) for k in GOLD_KEYS]
    + [T.StructField("total_accidents", T.LongType())]
    + [T.StructField(m, T.LongType()) for m in METRICS]
)
