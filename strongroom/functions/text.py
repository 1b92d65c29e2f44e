"""Text and time helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col)


def tidy_email(col: Column) -> Column:
    """Trim spaces, then lower-case."""
    return F.lower(F.trim(col))


def ssn_digits(col: Column) -> Column:
    """The SSN's digits when exactly nine remain after removing everything else."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the timestamp's month, zone-less.

    Truncating to a date and casting back keeps the result independent of the
    session time zone, unlike ``date_trunc`` which yields a zoned timestamp.
    """
    return F.trunc(ts, "month").cast("timestamp_ntz")


def as_of_literal(as_of: str) -> Column:
    """The run time as a zone-less timestamp literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def microseconds(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, whatever the session's time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
