"""Small typed frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from incident_lake.schemas import SILVER_HOLIDAYS, SILVER_WEATHER
from incident_lake.settings import METRICS

D = dt.date

COLLISION_FRAME = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        *[T.StructField(m, T.LongType()) for m in METRICS],
    ]
)


def collisions(spark, rows):
    """rows: (date, borough, zip, is_weekend, injured[, killed]); other metrics 0."""
    out = []
    for r in rows:
        d, b, z, w, inj, *rest = r
        killed = rest[0] if rest else 0
        out.append((d, b, z, w, inj, killed, 0, 0, 0, 0, 0, 0))
    return spark.createDataFrame(out, COLLISION_FRAME)


def holidays(spark, rows):
    """rows: (date, name, types)."""
    full = [(d, n, t, d.year if d else None, d.month if d else None) for d, n, t in rows]
    return spark.createDataFrame(full, SILVER_HOLIDAYS)


def weather(spark, rows):
    """rows: (date, tmax, tmin, has_rain, has_snow, is_foggy)."""
    full = [(d, mx, mn, 0.0, 0.0, fog, rain, snow, d.year, d.month) for d, mx, mn, rain, snow, fog in rows]
    return spark.createDataFrame(full, SILVER_WEATHER)
