"""Lenient number reading for imported text fields.

A field contributes its leading number, the way the import form reads it:
``12abc`` is 12, ``3.9`` is 3 as an integer, ``1,200`` is 1 and ``$5`` or
``.5`` (as an integer) is 0.  Values that do not fit the column type are NULL
and flagged, so the caller can refuse the row instead of storing a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading optional sign and digits.
INT_PREFIX = r"^[+-]?\d+"
# Leading optional sign, digits with an optional fraction (or a fraction
# alone) and an optional exponent.
DECIMAL_PREFIX = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _prefix(col: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(col, F.lit("")), pattern, 0)


def lenient_int(col: Column) -> tuple[Column, Column]:
    """(value, out_of_range) for an INT field."""
    text = _prefix(col, INT_PREFIX)
    value = F.when(text == "", F.lit(0)).otherwise(text.try_cast("int"))
    overflow = (text != "") & text.try_cast("int").isNull()
    return value, overflow


def lenient_money(col: Column) -> tuple[Column, Column]:
    """(value, out_of_range) for a DECIMAL(10,2) field, rounded half away from zero."""
    text = _prefix(col, DECIMAL_PREFIX)
    wide = text.try_cast("decimal(38,18)")
    value = F.when(text == "", F.lit(0).cast("decimal(10,2)")).otherwise(wide.try_cast("decimal(10,2)"))
    overflow = (text != "") & value.isNull()
    return value, overflow
