"""Wall-clock time parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar start is a calendar date, optionally followed by a space and a 24-hour time of day.
BAR_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$"


# White space stripped from both ends of a bar start: space, tab, newline, return, form feed
# and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def bar_time(text: Column) -> Column:
    """Parse a bar start into ``timestamp_ntz``.

    White space around the text is ignored. A bare date means midnight. Anything else, and any
    impossible date such as February 30, gives NULL rather than an error, whatever the ANSI
    setting of the session. The strict shape is checked first; a text of that shape is then
    exactly what a cast to ``timestamp_ntz`` reads, which needs no time zone and stays in
    generated code.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(BAR_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def whole_seconds(ts: Column) -> Column:
    """Drop any fraction of a second from a ``timestamp_ntz``.

    A value with a fraction is rebuilt from its fields rather than truncated with ``date_trunc``, which
    goes through the session time zone and can move a wall-clock time across a clock change. Bars
    hardly ever have one, and rebuilding costs more than the indicators, so others stay as they are.
    Zones differ by whole seconds, so the fraction is the same in any.
    """
    fraction = F.unix_micros(ts.cast("timestamp")) % 1_000_000
    rebuilt = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )
    return F.when(fraction == 0, ts).otherwise(rebuilt)
