"""Numeric coercions that turn bad input into NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number as written; casts alone would also take type suffixes (12d) and hexadecimal.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def lenient_double(value: Column) -> Column:
    """Cast text or numbers to double; text that is not a number gives NULL, never an error."""
    return F.when(value.cast("string").rlike(NUMBER), value.try_cast("double"))


def safe_pct_change(current: Column, previous: Column) -> Column:
    """``(current / previous - 1) * 100``; NULL when previous is NULL or 0, never infinite."""
    return F.when(previous != F.lit(0.0), (F.try_divide(current, previous) - F.lit(1.0)) * 100.0)
