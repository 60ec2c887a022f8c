"""Casts from staged text and doubles to warehouse types.

Spark 4 runs with ANSI casts on, where a bad value throws. These use ``try_cast`` so a value that
does not fit becomes NULL instead, and the id cast accepts only plain decimal integer text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint_id(c: Column | str) -> Column:
    """Text id to BIGINT: NULL unless it is an optionally signed integer within 64-bit range."""
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def to_int_truncated(c: Column | str) -> Column:
    """Number to INT by truncation toward zero; NULL for NULL, NaN or values outside INT range."""
    return _col(c).try_cast("int")
