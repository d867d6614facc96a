"""Clock-time expressions for transit timetables.

Timetable clock times count from the start of the service day and may pass
24:00 for trips after midnight, so they are held as whole seconds rather than
as a time-of-day type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:MM:SS or HH:MM:SS (any number of hour digits), minutes and seconds 00-59.
CLOCK_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday",
            "saturday", "sunday")


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clock_to_seconds(col: Column | str) -> Column:
    """Seconds since the service-day start for a clock text, else NULL.

    Surrounding white space is ignored; any text that is not H:MM:SS gives
    NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = strip_space(c)
    ok = text.rlike(CLOCK_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(text, CLOCK_PATTERN, i).try_cast("bigint")

    seconds = F.try_add(F.try_add(F.try_multiply(part(1), F.lit(3600)),
                                  part(2) * 60), part(3))
    return F.when(ok, seconds)


def blank_to_null(col: Column | str) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(strip_space(c) != "", c)
