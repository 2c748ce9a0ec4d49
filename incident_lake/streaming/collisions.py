"""Streaming ingest of collision report files.

New files of raw collision lines land in a folder in any split and order.
Three queries consume them, each restartable from its checkpoint:

* ``start_silver_collisions_stream`` appends standardized lines to silver,
  split by year and month.  The file sink's commit log makes each line land
  exactly once however often the query is stopped and restarted.
* ``start_daily_stats_stream`` keeps gold current.  It counts crashes per date
  and place in state; with no watermark a line dated years before its
  neighbours still counts on its own date.  Holidays and weather are attached
  when gold is read, so a day's weather may arrive after its crashes.
* ``start_latest_lines_stream`` does so where lines are corrected: it stores each
  batch's latest line of every collision id, and :func:`read_latest_gold` counts
  the latest of those.  Lines carry their order of arrival, so no state is needed.

The last two write what a micro-batch changed into its own ``batch_id``
folder, replacing only that folder, so a replayed batch rewrites the same
files.  Reads take the latest version of each key.  :func:`compact_updates`
stores these versions as a table, after which reads skip the older batches.

State holds one entry per date and place; for large volumes use the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incident_lake.plans.gold import CELL_PLACE, attach_context, daily_stats, sum_places
from incident_lake.plans.silver import standardize_collisions
from incident_lake.schemas import RAW_COLLISIONS, RAW_WEATHER
from incident_lake.settings import DEFAULT, Settings


def _raw_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_silver_collisions_stream(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    schema: T.StructType = RAW_COLLISIONS,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append standardized collision lines from ``landing_dir`` to ``silver_dir``.

    ``available_now`` processes everything that has landed and stops; turn
    it off to keep polling every ``interval``.
    """
    lines = standardize_collisions(_raw_stream(spark, landing_dir, schema, max_files_per_trigger), settings)
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("year", "month")
    )
    return _trigger(writer, available_now, interval).start(silver_dir)


def start_weather_stream(
    spark: SparkSession, landing_dir: str, weather_dir: str, checkpoint_dir: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Append raw station days from ``landing_dir`` to the table at ``weather_dir``, each once."""
    rows = _raw_stream(spark, landing_dir, RAW_WEATHER, None)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start(weather_dir)


def _start_updates(
    changed: DataFrame,
    updates_dir: str,
    checkpoint_dir: str,
    available_now: bool,
    interval: str,
    per_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Store the keys that each micro-batch changed under its ``batch_id``; ``per_batch`` prepares its rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            per_batch(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(updates_dir)
        )

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def _latest(versions: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row of every key that is greatest by ``order``."""
    values = [c for c in versions.columns if c not in keys]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("v")).select(*keys, "v.*")


def latest_versions(
    spark: SparkSession, updates_dir: str, keys: Sequence[str], compacted: str | None = None, order: str = "batch_id"
) -> DataFrame:
    """The latest version of every key by ``order``, with its ``batch_id``.

    With the table that :func:`compact_updates` stored last, only later batches are read beside it.
    """
    versions = spark.read.parquet(updates_dir)
    if compacted:
        table = spark.read.parquet(compacted)
        last = table.agg(F.max("batch_id")).first()[0]
        versions = versions.where(F.col("batch_id") > (-1 if last is None else last)).unionByName(table)
    return _latest(versions, keys, order)


def compact_updates(
    spark: SparkSession,
    updates_dir: str,
    keys: Sequence[str],
    target: str,
    compacted: str | None = None,
    order: str = "batch_id",
) -> None:
    """Store the latest version of every key at ``target``, a new folder.

    Versions of collision lines are ordered by ``arrival_id``.
    """
    latest_versions(spark, updates_dir, keys, compacted, order).write.parquet(target)


def start_daily_stats_stream(
    spark: SparkSession,
    landing_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    schema: T.StructType = RAW_COLLISIONS,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the crash and casualty sums per date and place from streamed lines."""
    lines = standardize_collisions(_raw_stream(spark, landing_dir, schema, max_files_per_trigger), settings)
    return _start_updates(sum_places(lines, settings), updates_dir, checkpoint_dir, available_now, interval)


def read_streamed_gold(
    spark: SparkSession,
    updates_dir: str,
    holidays: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULT,
    compacted: str | None = None,
) -> DataFrame:
    """Current gold cells under the silver holidays and weather known by now."""
    sums = latest_versions(spark, updates_dir, CELL_PLACE, compacted)
    return attach_context(sums, holidays, weather, settings)


def start_latest_lines_stream(
    spark: SparkSession,
    landing_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the latest line of every ``collision_id``, by ``arrival_id``."""
    lines = _raw_stream(spark, landing_dir, schema, None)
    latest = lambda batch: _latest(batch, ["collision_id"], "arrival_id")
    return _start_updates(lines, updates_dir, checkpoint_dir, available_now, interval, latest)


def read_latest_gold(
    spark: SparkSession,
    updates_dir: str,
    holidays: DataFrame,
    weather: DataFrame,
    settings: Settings = DEFAULT,
    compacted: str | None = None,
) -> DataFrame:
    """Gold cells in which each collision counts by its latest line only."""
    lines = latest_versions(spark, updates_dir, ["collision_id"], compacted, "arrival_id")
    return daily_stats(standardize_collisions(lines, settings), holidays, weather, settings)
