"""Partitioned Parquet tables read back from their root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a table written split by folders, e.g. ``year=2024/month=7``.

    Pointing the reader at the root (not at a ``**`` glob, which Spark
    expands one level only) restores the partition columns with the types
    given in ``schema``; the columns come back in ``schema`` order.  A
    predicate on a partition column prunes folders before any file opens.
    """
    df = spark.read.schema(schema).parquet(root)
    return df.select([f.name for f in schema.fields])
