"""Ticker and interval of a Bronze file, read from its path.

Bronze rows carry no ticker or interval of their own; the path of the file they came from is
the only record. Two layouts exist: the named files ``raw/T/1d/YYYY.json`` and
``raw/T/1m/YYYY/MM.json``, and Spark's partition folders
``raw/ticker=T/interval=I/year=Y/month=M/part-....json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker is 3 to 6 upper-case letters or digits; an interval is 1d or 1m.
NAMED_LAYOUT_PATTERN = r"/([A-Z0-9]{3,6})/(1[dm])/"
# It begins with plain text, which is found much faster than a choice; the folder's name begins there.
FOLDER_LAYOUT_PATTERN = r"ticker=(?<![^/]ticker=)([A-Z0-9]{3,6})/interval=(1[dm])/"


def is_json_file(path: Column) -> Column:
    return path.endswith(".json")


def path_place(path: Column) -> Column:
    """The part of a Bronze path that names ticker and interval in either layout, ``''`` without one."""
    # Paths of the folder layout seldom hold a bare interval, and plain text is found faster than a pattern.
    bare = path.contains("/1d/") | path.contains("/1m/")
    named = F.when(bare, F.nullif(F.regexp_extract(path, NAMED_LAYOUT_PATTERN, 0), F.lit("")))
    return F.coalesce(named, F.regexp_extract(path, FOLDER_LAYOUT_PATTERN, 0))


def place_names(place: Column) -> tuple[Column, Column]:
    """Ticker and interval from :func:`path_place`, each NULL when there is none."""
    folder = [F.substring_index(F.substring_index(place, "/", from_end), "/", 1) for from_end in (-3, -2)]
    ticker, interval = [F.nullif(F.substring_index(name, "=", -1), F.lit("")) for name in folder]
    return ticker, interval


def _from_path(path: Column, group: int, named_pattern: str, folder_pattern: str) -> Column:
    # A group of the named layout is empty exactly when that layout does not match, so ticker
    # and interval always come from the same layout; the folder layout is tried only then.
    named = F.nullif(F.regexp_extract(path, named_pattern, group), F.lit(""))
    folder = F.nullif(F.regexp_extract(path, folder_pattern, group), F.lit(""))
    return F.coalesce(named, folder)


def path_ticker(
    path: Column,
    named_pattern: str = NAMED_LAYOUT_PATTERN,
    folder_pattern: str = FOLDER_LAYOUT_PATTERN,
) -> Column:
    """Ticker of a Bronze path, NULL (never ``''``) when the path fits neither layout."""
    return _from_path(path, 1, named_pattern, folder_pattern)


def path_interval(
    path: Column,
    named_pattern: str = NAMED_LAYOUT_PATTERN,
    folder_pattern: str = FOLDER_LAYOUT_PATTERN,
) -> Column:
    """Interval label of a Bronze path, NULL when the path fits neither layout."""
    return _from_path(path, 2, named_pattern, folder_pattern)
