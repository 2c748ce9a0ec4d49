"""Structured Streaming versions of the collision ingest and the gold cells."""

from incident_lake.streaming.collisions import (
    compact_updates,
    latest_versions,
    read_latest_gold,
    read_streamed_gold,
    start_daily_stats_stream,
    start_latest_lines_stream,
    start_silver_collisions_stream,
    start_weather_stream,
)

__all__ = [
    "compact_updates",
    "latest_versions",
    "read_latest_gold",
    "read_streamed_gold",
    "start_daily_stats_stream",
    "start_latest_lines_stream",
    "start_silver_collisions_stream",
    "start_weather_stream",
]
