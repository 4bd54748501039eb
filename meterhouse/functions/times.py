"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'MM')"


def month_of(timestamp: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.expr(month_of_sql(timestamp))


def date_of(timestamp: str) -> Column:
    """Cast a timestamp to a date."""
    return F.expr(f"CAST({timestamp} AS DATE)")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def month_number(day: str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.expr(f"year({day}) * 12 + month({day})")


def time_slot(timestamp: str, seconds: int) -> Column:
    """Return the index of the time bucket of width ``seconds`` that contains ``timestamp``."""
    return F.expr(
        f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) DIV {seconds}"
    )


def is_before(timestamp: str, day: date) -> Column:
    """Check whether ``timestamp`` precedes the start of ``day``, allowing Parquet pushdown."""
    return F.expr(f"{timestamp} < TIMESTAMP_NTZ '{day}'")


def whole_seconds(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def whole_minutes(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS BIGINT) DIV 60")


def exact_minutes(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional minutes."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 60")
