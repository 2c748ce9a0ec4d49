"""Where a run keeps its raw, silver and gold outputs.

On a cluster the shared folder comes from the session's
``spark.checkpoint.dir`` setting; a machine-local folder is only created when
that setting is absent, as in a local test session.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

from incident_lake.plans.gold import GoldPaths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakePaths:
    """Output locations of one lake: raw (bronze), silver and gold."""

    root: str

    @property
    def holiday_records(self) -> str:
        return os.path.join(self.root, "bronze", "holidays_raw.json")

    @property
    def silver_collisions(self) -> str:
        return os.path.join(self.root, "silver", "collisions")

    @property
    def silver_holidays(self) -> str:
        return os.path.join(self.root, "silver", "holidays")

    @property
    def silver_weather(self) -> str:
        return os.path.join(self.root, "silver", "weather")

    @property
    def gold(self) -> GoldPaths:
        return GoldPaths(os.path.join(self.root, "gold"))

    def scratch(self, name: str) -> str:
        return os.path.join(self.root, "work", name)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only if unset."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.removeprefix("file:"))
    if not (spark.sparkContext.master + "[").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="incident-lake-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def lake_for(spark: SparkSession, tables_dir: str, job: str) -> LakePaths:
    """A stable lake location per input folder and job, under the shared folder.

    The folder's name comes with a hash of its whole path, as two data sets may share the name.
    """
    path = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = f"{os.path.basename(path)}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return LakePaths(os.path.join(shared_dir(spark), "incident_lake", tag, job))
