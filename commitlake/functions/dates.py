"""Parsing of git's default author date, ``Www Mmm D HH:MM:SS YYYY +HHMM``.

The text's shape is checked with one regular expression and its fields are
then taken from a whitespace split, so each date line is scanned twice at
most.  The local time and UTC offset are validated field by field and turned
into a zoneless UTC timestamp with plain timestamp arithmetic, so the result
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations, matched in any letter case.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Weekday, month, day, time, year and offset separated by white space.
GIT_DATE_SHAPE = (
    "\\A[A-Za-z]{3}\\s+[A-Za-z]{3}\\s+[0-9]{1,2}\\s+[0-9]{2}:[0-9]{2}:[0-9]{2}"
    "\\s+[0-9]{4}\\s+[+-][0-9]{4}\\z"
)


def date_fields(text: Column) -> Column:
    """The six white-space separated fields of a well-shaped date, else NULL."""
    return F.when(text.rlike(GIT_DATE_SHAPE), F.split(text, "\\s+"))


def local_time(parts: Column) -> Column:
    """The date's zoneless local time from the fields of :func:`date_fields`.

    NULL for an unknown weekday or month, an impossible calendar date or time, or an
    offset of 24 hours or more.
    """
    # Each name takes four characters of the list, so its place tells the month.
    month = (F.instr(F.lit(f",{','.join(MONTHS)},"), F.concat(F.lit(","), F.lower(parts[1]), F.lit(","))) + 3) / 4
    known = (F.lower(parts[0]).isin(WEEKDAYS) & (month >= 1)
             & (F.substring(parts[5], 2, 2) <= "23") & (F.substring(parts[5], 4, 2) <= "59"))
    text = F.concat(parts[4], F.lit("-"), month.cast("int").cast("string"), F.lit("-"), parts[2], F.lit(" "), parts[3])
    return F.when(known, text.try_cast("timestamp_ntz"))


def parse_fields(parts: Column, local: Column | None = None) -> Column:
    """A struct ``(dt timestamp_ntz, offset_minutes int, ok boolean)`` from the fields
    of :func:`date_fields` and their :func:`local_time`.

    ``ok`` is false without a local time; ``dt`` and ``offset_minutes`` are then NULL.
    The local time is best a column of its own: written out three times here, the
    expression grows beyond what the JVM compiles.
    """
    local = local_time(parts) if local is None else local
    zone = parts[5]
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")
    offset = F.when(local.isNotNull(), F.when(zone.startswith("-"), -minutes).otherwise(minutes))
    return F.struct(F.timestamp_add("MINUTE", -offset, local).alias("dt"), offset.alias("offset_minutes"),
                    local.isNotNull().alias("ok"))
