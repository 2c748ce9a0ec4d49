"""Readers for numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_lake.functions.text import strip_whitespace
from incident_lake.functions.validation import fail_unless

# A decimal number, optionally signed and with an exponent.  NaN and
# Infinity are not numbers here, although a plain cast would accept them.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE_PATTERN = r"^[+-]?\d+$"


def _is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def strict_number(c: Column) -> tuple[Column, Column]:
    """Read text as a double: blank gives null, other non-numbers fail.

    Returns ``(value, check)``; apply ``check`` with ``where`` so that the
    failure fires even when only a row count is asked.  An empty stripped
    text fails the pattern, so it reads as null without a separate test.
    """
    text = strip_whitespace(c)
    number = _is_decimal(text)
    value = F.when(number, text.cast("double"))
    check = fail_unless(text.isNull() | (text == "") | number, "not a number", c)
    return value, check


def _decimal_to_int(text: Column) -> Column:
    # Without an exponent the text before the point is the truncated number ("-.5" leaves "-",
    # which is 0). A decimal cast would round at its last place first.
    plain = F.when(text.rlike("[eE]"), text).otherwise(F.concat(F.split_part(text, F.lit("."), F.lit(1)), F.lit(".")))
    return F.coalesce(plain.try_cast("decimal(38,18)").try_cast("int"), F.when(text.rlike(r"^[+-]?\."), F.lit(0)))


# A decimal number in ASCII digits with any surrounding white space; under
# (?U) \d would also match other scripts' digits, so digits are spelled out.
PADDED_DECIMAL_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def lenient_int(c: Column) -> Column:
    """Read text as an int; blank or anything but a whole number gives null."""
    s = c.cast("string")
    fast = s.try_cast("int")
    return F.coalesce(fast, F.when(s.isNotNull(), lenient_whole(strip_whitespace(s))))


def lenient_whole(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("int"))


def casualty_count(c: Column) -> Column:
    """A casualty count: decimal text truncated toward zero, else 0.

    Null, empty and non-numeric text (``x``, ``N/A``) count as 0; ``1.0`` and
    `` 1`` count as 1.  A value beyond the int range also gives 0.  Plain
    digits, nearly every value, take one integer cast; only the rest pay for
    the pattern test, the Unicode white-space strip and the decimal parse.
    The expression is kept small on purpose: it is repeated for eight
    columns in one generated method, which the JIT stops compiling when it
    grows too large.
    """
    s = c.cast("string")
    slow = F.when(s.rlike(PADDED_DECIMAL_PATTERN), _decimal_to_int(strip_whitespace(s)))
    return F.coalesce(s.try_cast("int"), slow, F.lit(0))
