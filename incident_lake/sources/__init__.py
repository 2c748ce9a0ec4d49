"""Readers: lake tables, CSV exports, JSON replies and partitioned Parquet."""
from incident_lake.sources.json import parse_json_array, read_json_array_files
from incident_lake.sources.parquet import read_partitioned
from incident_lake.sources.tables import read_table

__all__ = [
    "parse_json_array",
    "read_json_array_files",
    "read_partitioned",
    "read_table",
]
