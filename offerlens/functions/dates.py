"""Creation dates and ISO calendar features.

Only ISO-8601 date-times with a zone (``Z`` or ``+HH:MM``) are read; anything else is null
and never fails the job. Calendar features are computed on the UTC calendar date whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 date-time with zone; null for other layouts or bad values."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of ``spark.sql.session.timeZone``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_calendar(ts: Column) -> tuple[Column, Column, Column]:
    """(ISO week-numbering year, ISO week, calendar month) of an instant, as longs."""
    d = utc_date(ts)
    return (
        F.extract(F.lit("YEAROFWEEK"), d).cast("long"),
        F.weekofyear(d).cast("long"),
        F.month(d).cast("long"),
    )
