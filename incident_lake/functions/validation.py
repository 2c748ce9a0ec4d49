"""Row checks that fail the job instead of silently producing nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_unless(ok: Column, message: str, offending: Column) -> Column:
    """A predicate that is true where ``ok`` holds and raises elsewhere.

    Used as a ``where`` condition.  A filter is never pruned by the optimizer,
    so the check runs even when the caller only counts rows, which a check
    hidden in a projected column would not.
    """
    text = F.concat(F.lit(message + ": "), F.coalesce(offending.cast("string"), F.lit("null")))
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(text).cast("boolean"))
