"""Timestamp helpers for durations and UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamps, with microsecond precision."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR}")


def utc_day(instant: str) -> Column:
    """Return a timestamp's UTC date using epoch arithmetic, which is cheaper than a cast on large tables."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({instant}) / 86400) AS INT))"
    )
