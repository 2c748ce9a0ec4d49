"""Gold kept by day, so that new deliveries redo only the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from incident_lake.plans.gold import daily_stats, from_min_date
from incident_lake.settings import DEFAULT, Settings


def store_days(cells: DataFrame, path: str, only_given: bool = False) -> None:
    """Store gold cells in one folder per date; `only_given` leaves folders of other dates as they are.

    A date has few cells, but there are thousands of dates, and each file takes its time. So the dates are dealt to a
    fixed number of tasks; adaptive execution would join such small partitions into one.
    """
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = cells.repartition(tasks, "date").write.mode("overwrite").partitionBy("date")
    writer.option("partitionOverwriteMode", "dynamic" if only_given else "static").parquet(path)


def touched_dates(new_lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gold dates that new silver lines belong to, late reports of old days included."""
    return from_min_date(new_lines, settings).select("date").distinct()


def refresh_days(
    new_lines: DataFrame, all_lines: DataFrame, holidays: DataFrame, weather: DataFrame, path: str, settings: Settings = DEFAULT
) -> None:
    """Make the stored gold of the dates in `new_lines` anew from `all_lines`, which holds the new ones too.

    All inputs are silver tables. Folders of other dates are left as they are. A day is replaced, not added to, so
    the same new lines can be applied again after a failure.
    """
    lines = all_lines.join(touched_dates(new_lines, settings), "date", "left_semi")
    store_days(daily_stats(lines, holidays, weather, settings), path, only_given=True)
