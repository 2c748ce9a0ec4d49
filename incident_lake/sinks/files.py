"""Parquet, CSV and JSON writers with full-replace semantics.

``mode("overwrite")`` with static partition overwrite deletes the whole
target before the new files are committed, stale partitions and stray files
included.  Dynamic partition overwrite would keep partitions the new data
does not touch, so it is never used for a full refresh.  Never overwrite a
path that the same plan reads: write elsewhere first or read from a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_REPLACE = {"partitionOverwriteMode": "static"}

# Quotes only where needed, inner quotes doubled, nothing trimmed, nulls as
# empty unquoted fields, empty strings as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet split into one folder per partition value, replacing ``path``.

    The rebalance hint clusters rows by the partition columns so each folder
    gets few files, while adaptive execution still splits a folder that is
    too large for one task (a busy month) across several writers.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .options(**_REPLACE)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_sorted(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write one unsplit Parquet table whose part files run in ``order_by`` order."""
    df.orderBy(*order_by).write.mode("overwrite").options(**_REPLACE).parquet(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write headered CSV for spreadsheet users, replacing ``path``."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON Lines), replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
