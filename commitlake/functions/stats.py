"""The ``--stat`` summary line: files changed, insertions and deletions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# git's summary line, singular or plural, with either side optional.  The
# pattern is unanchored, so prose such as "9 files changed" also matches.
SUMMARY_PATTERN = (
    " *([0-9]+) files? changed,?( *([0-9]+) insertions?\\(\\+\\))?,?"
    "( *([0-9]+) deletions?\\(-\\))?"
)


def _number(line: Column, group: int) -> Column:
    value = F.regexp_extract(line, SUMMARY_PATTERN, group)
    return F.when(value != "", value).try_cast("int")


def summary_counts(line: Column) -> Column:
    """A struct ``(files, inserts, deletes)`` from the first match in ``line``.

    An absent part is NULL, never 0, and a value beyond the int range is NULL.
    """
    return F.struct(
        _number(line, 1).alias("files"),
        _number(line, 3).alias("inserts"),
        _number(line, 5).alias("deletes"),
    )


def has_summary(line: Column) -> Column:
    return line.rlike(SUMMARY_PATTERN)
