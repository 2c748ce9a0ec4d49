"""JSON array replies: parsing a body column, or reading one file per reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(body: Column, element: T.StructType) -> Column:
    """Parse text holding one complete JSON array of ``element`` records.

    Gives null for null, truncated, non-array or otherwise malformed text,
    so a bad reply contributes no rows instead of failing the job.  Escaped
    and raw non-ASCII text decode to the same string.
    """
    # The parser stops after the first value it can read and ignores what follows. So the text has to be
    # readable both as the only item of an array and as the only field of an object: whatever closes one
    # of the frames early leaves the other broken.
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.ArrayType(element)), STRICT)
    field = T.StructType([T.StructField("a", T.ArrayType(element))])
    in_object = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), field, STRICT)
    return F.when((F.size(in_array) == 1) & in_object["a"].isNotNull(), in_array[0])


def read_json_array_files(spark: SparkSession, path: str, element: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array; one row per element.

    Partition folders such as ``request_id=7/`` become columns, as with any
    Spark file source.  ``source_file`` names the file a record came from.
    A file that is not one complete array gives no rows.
    """
    files = spark.read.text(path, wholetext=True)
    extra = [c for c in files.columns if c != "value"]
    parsed = files.select(
        *extra,
        F.col("_metadata.file_path").alias("source_file"),
        F.explode(parse_json_array(F.col("value"), element)).alias("record"),
    )
    return parsed.select(*extra, "source_file", "record.*")
