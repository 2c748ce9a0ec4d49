"""Writers.  Every write replaces its whole target, so reruns leave no stale data."""

from incident_lake.sinks.files import (
    write_csv,
    write_json_lines,
    write_partitioned,
    write_sorted,
)

__all__ = ["write_csv", "write_json_lines", "write_partitioned", "write_sorted"]
