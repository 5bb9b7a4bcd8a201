"""Strict casts from extracted text: a value that is not a plain ASCII number is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def to_int(text: Column) -> Column:
    """ASCII digits within the 32-bit range become an int; '1,421', '82.0' and 'n/a' give NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Plain decimals such as '.585' or '-3.0' become a double; exponents, 'nan' and others give NULL."""
    return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
