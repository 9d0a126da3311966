"""Column expressions shared by the operators.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's own functions, so
the work stays inside whole-stage code generation and never goes through Python per row.
"""

from candlelake.functions.lineage import (
    FOLDER_LAYOUT_PATTERN,
    NAMED_LAYOUT_PATTERN,
    is_json_file,
    path_interval,
    path_ticker,
)
from candlelake.functions.numbers import lenient_double, safe_pct_change
from candlelake.functions.times import bar_time, whole_seconds

__all__ = [
    "FOLDER_LAYOUT_PATTERN",
    "NAMED_LAYOUT_PATTERN",
    "bar_time",
    "is_json_file",
    "lenient_double",
    "path_interval",
    "path_ticker",
    "safe_pct_change",
    "whole_seconds",
]
