"""Dates: validated ISO dates, day-level truncation, months and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_iso_date(c: Column, strict: bool = False) -> Column:
    """Text ``YYYY-MM-DD`` that names a real calendar day (leap years included) as a date, else NULL.

    The shape test rejects ``2024`` and ``2024-2-3`` that a bare cast would accept; year 0000 is rejected;
    the cast rejects impossible days such as ``2023-02-29`` or ``2024-04-31``. With ``strict`` a
    well-shaped text of year 0000 with a valid month and day fails the job instead of giving NULL.
    """
    value = F.when(c.rlike(ISO_DATE_SHAPE) & ~c.startswith("0000"), c.try_cast("date"))
    if strict:
        year_zero = c.rlike(ISO_DATE_SHAPE) & c.startswith("0000") & F.concat(F.lit("2000"), F.substring(c, 5, 6)).try_cast("date").isNotNull()
        return F.when(year_zero, F.raise_error(F.concat(F.lit("date out of range: "), c)).cast("date")).otherwise(value)
    return value


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def format_day_month_year(c: Column) -> Column:
    """A date or timestamp as ``dd/MM/yyyy`` text."""
    return F.date_format(c, "dd/MM/yyyy")


def micros_between(end: Column, start: Column) -> Column:
    """Elapsed microseconds between two timestamps without zone, whatever the session's time zone."""
    seconds = (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(end: Column, start: Column) -> Column:
    """Elapsed hours between two timestamps, as a double."""
    return micros_between(end, start).cast("double") / F.lit(3_600_000_000.0)
