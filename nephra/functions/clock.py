"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These functions use interval arithmetic to avoid that.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# This origin keeps bucket indices positive, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // MICROSECOND} MICROSECONDS"


def interval(duration: timedelta) -> Column:
    return expr(_interval_sql(duration))


def to_time_bucket(time_col: str, unit: timedelta = MICROSECOND) -> Column:
    """Return the index of the ``unit``-sized bucket containing ``time_col``. Hours and days align to the wall clock."""
    return expr(f"({time_col} - {_ORIGIN}) div {_interval_sql(unit)}")


def time_bucket_start(bucket_expr: str, unit: timedelta) -> Column:
    """Return the start timestamp of a bucket; the inverse of :func:`to_time_bucket`."""
    return expr(f"{_ORIGIN} + {_interval_sql(unit)} * ({bucket_expr})")


def elapsed(start: str, end: str, unit: timedelta = HOUR) -> Column:
    """Return ``end`` minus ``start`` in fractional units."""
    return (to_time_bucket(end) - to_time_bucket(start)) / (unit // MICROSECOND)
