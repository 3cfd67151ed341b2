"""Strict parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# The characters that count as white space around a value.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.trim(text, F.lit(WHITE_SPACE))


def strict_number(text: Column | str) -> Column:
    """Double value of text that is a finite decimal number after trimming
    white space; anything else (empty, ``n/a``, ``NaN``, ``-``, ``1,234``,
    ``12d``, an overflowing exponent) gives null."""
    t = trimmed(F.col(text) if isinstance(text, str) else text)
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, value)
