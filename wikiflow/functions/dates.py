"""Revision days and the fixed page-age ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Age ranges as (first day of the range, label), in days before the as-of
#: date. Each range runs up to the day before the next one starts. The
#: thresholds are fixed day counts, not calendar months; the five-year edge
#: is 1826 and there is no nine-year range.
AGE_BUCKETS = [
    (0, "Recent"),
    (60, "Two months and old"),
    (120, "Four months and old"),
    (180, "Six months and old"),
    (270, "Nine months and old"),
    (365, "One year and old"),
    (545, "One.Six years and old"),
    (730, "Two years and old"),
    (1095, "Three years and old"),
    (1460, "Four years and old"),
    (1826, "Five years and old"),
    (2190, "Six years and old"),
    (2555, "Seven years and old"),
    (2920, "Eight years and old"),
    (3650, "Ten years and old"),
]
#: Label for a negative age or a day that does not parse.
UNKNOWN_AGE = "Date Unknown"

#: A revision day is usable only in exactly this shape: 4-digit year,
#: 1- or 2-digit month and day.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def timestamp_day(ts: Column) -> Column:
    """The timestamp text before its first ``T`` (the whole text when it has none)."""
    return F.substring_index(ts, "T", 1)


def parse_day(day: Column) -> Column:
    """The date named by ``day``, or null unless it is a real year-month-day date."""
    return F.when(day.rlike(DAY_SHAPE), F.try_to_date(day, "yyyy-M-d"))


def as_of_column(as_of: str | dt.date | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def age_bucket(age_days: Column) -> Column:
    """Label of the age range holding ``age_days``; unknown for null or negative ages."""
    expr = F.when(age_days.isNull() | (age_days < 0), F.lit(UNKNOWN_AGE))
    for (low, label), (high, _) in zip(AGE_BUCKETS, AGE_BUCKETS[1:]):
        expr = expr.when(age_days < high, F.lit(label))
    return expr.otherwise(F.lit(AGE_BUCKETS[-1][1]))
