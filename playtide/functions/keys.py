"""Deterministic surrogate keys: the same natural key gives the same value in every build."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: str) -> Column:
    """Return the MD5 hex digest of SQL expressions joined by ``|``, or null if any of them is null."""
    concat_sql = " || '|' || ".join(f"CAST({part} AS STRING)" for part in parts)
    return F.expr(f"md5({concat_sql})")


def timestamp_key_sql(timestamp: str) -> str:
    """The part of a key for an instant, which spells it like ``2026-09-24 16:05:07.12+00``."""
    return f"CAST({timestamp} AS STRING) || '+00'"
