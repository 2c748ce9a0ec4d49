"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, tabs and
# no-break spaces included; Spark's trim() removes only the space character.
_SURROUNDING_WS = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(c.cast("string"), _SURROUNDING_WS, "")


def blank_to_null(c: Column) -> Column:
    """Strip white space and turn the empty result into null."""
    s = strip_whitespace(c)
    return F.when(s != "", s)
