"""Date parsing and calendar parts.

Two parsers exist because the warehouse and the analysis path accept different
inputs: the warehouse takes only dates written exactly ``YYYY-MM-DD``; the
analysis path also reads one-digit months and days, ``/`` separators, padding
spaces and a trailing time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# year, month and day separated by '-' or '/', optional time of day after a space
_LOOSE_PATTERN = (
    r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"
    r"(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
)


def parse_date_strict(text: Column) -> Column:
    """Date from text written exactly ``YYYY-MM-DD``; anything else is NULL."""
    return F.when(text.rlike(_STRICT_PATTERN), text.try_cast("date"))


def parse_date_loose(text: Column) -> Column:
    """Date from trimmed text ``Y-M-D`` or ``Y/M/D`` with an optional time; else NULL."""
    t = F.trim(text)
    year = F.regexp_extract(t, _LOOSE_PATTERN, 1)
    month = F.lpad(F.regexp_extract(t, _LOOSE_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(t, _LOOSE_PATTERN, 3), 2, "0")
    iso = F.concat_ws("-", year, month, day)
    return F.when(t.rlike(_LOOSE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def weekday0(d: Column) -> Column:
    """Day of week with 0 = Monday .. 6 = Sunday."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    return F.when(F.weekday(d).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


# day-type labels: Saturday, Sunday, working day
SATURDAY_LABEL = "周六"
SUNDAY_LABEL = "周日"
WORKDAY_LABEL = "工作日"


def day_type(d: Column) -> Column:
    wd = F.weekday(d)
    return (
        F.when(wd == 5, F.lit(SATURDAY_LABEL))
        .when(wd == 6, F.lit(SUNDAY_LABEL))
        .otherwise(F.lit(WORKDAY_LABEL))
    )


def year_month(d: Column) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(d, "yyyy-MM")


def year_week(d: Column) -> Column:
    """``YYYY-Wnn`` with Monday weeks numbered 00..53 inside the calendar year.

    Week 1 is the first week with four or more days in the year; days before it
    fall in week 0.
    """
    j = F.weekday(F.trunc(d, "year"))
    week = F.floor((F.dayofyear(d) - 1 + j) / 7) + F.when(j <= 3, 1).otherwise(0)
    return F.concat(
        F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    )


def month_index(label: Column) -> Column:
    """Whole months since year 0 of a ``YYYY-MM`` label, for month arithmetic."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast(
        "int"
    )
