"""Batch and streaming analytics over traffic-incident feeds, built on Spark.

The library lands three raw feeds (collision report lines, public-holiday
service replies, daily station weather), standardizes them into partitioned
Parquet, enriches every collision with its day's holiday and weather context,
aggregates the result into daily gold cells and reports on them.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans and
plans the shuffles.  Reads and writes live in :mod:`incident_lake.sources` and
:mod:`incident_lake.sinks`; the (session, tables folder) jobs that tie them
together live in :mod:`incident_lake.jobs`.
"""

from incident_lake.settings import Settings

__all__ = ["Settings"]
