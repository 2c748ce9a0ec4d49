"""The raw feeds as stored in the lake: one Parquet table per feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from incident_lake.schemas import HOLIDAY_RESPONSES, RAW_COLLISIONS, RAW_WEATHER

COLLISIONS_TABLE = "crash_reports"
WEATHER_TABLE = "weather_daily"
HOLIDAY_REPLIES_TABLE = "holiday_responses"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan.

    With a declared ``schema`` no file footer is opened to infer one, which
    matters when a feed is landed as many thousands of files.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def raw_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COLLISIONS_TABLE, RAW_COLLISIONS)


def raw_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEATHER_TABLE, RAW_WEATHER)


def collision_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision lines with their order of arrival."""
    return read_table(spark, tables_dir, "crash_deliveries")


def holiday_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLIDAY_REPLIES_TABLE, HOLIDAY_RESPONSES)
