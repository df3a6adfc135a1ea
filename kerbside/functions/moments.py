"""Date and time expressions for ``TIMESTAMP_NTZ`` values.

None of them uses the session time zone, so daylight-saving transitions never shift booking times.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.text import TIME_PATTERN, matches


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_valid_time(time_col: str = "booking_time") -> Column:
    """Check whether a column exactly matches ``HH:mm:ss``, from 00:00:00 to 23:59:59."""
    return F.expr(matches(time_col, TIME_PATTERN))


def hour_of_day(time_col: str = "booking_time") -> Column:
    """Extract the hour, or return null if the time is invalid."""
    return F.when(is_valid_time(time_col), F.expr(_time_part(time_col, 1)))


def combine_date_time(
    date_col: str = "booking_date", time_col: str = "booking_time"
) -> Column:
    """Combine a date and time into a timestamp; null if either is null or the time is invalid."""
    time_args = ", ".join(_time_part(time_col, start) for start in (1, 4, 7))
    timestamp = F.expr(
        f"CAST({date_col} AS TIMESTAMP_NTZ) + make_dt_interval(0, {time_args})"
    )
    return F.when(is_valid_time(time_col), timestamp)


def epoch_seconds(
    date_col: str = "booking_date", time_col: str = "booking_time"
) -> Column:
    """Convert a date and time to seconds since the Unix epoch. The time must be valid."""
    hours, minutes, seconds = (_time_part(time_col, start) for start in (1, 4, 7))
    return F.expr(
        f"((unix_date({date_col}) * 24L + {hours}) * 60 + {minutes}) * 60 + {seconds}"
    )


def period_index(timestamp: Column | str, period_seconds: int = 1) -> Column:
    """Return the number of whole ``period_seconds`` intervals from 0001-01-01 to ``timestamp``.

    Avoids ``timestampdiff`` and numeric casts, which both apply the session time zone.
    """
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    elapsed = timestamp - timestamp_literal(datetime.min)
    return F.call_function("div", elapsed, F.expr(f"INTERVAL {period_seconds} SECONDS"))


def _time_part(time_col: str, start: int) -> str:
    return f"try_cast(substr({time_col}, {start}, 2) AS INT)"
