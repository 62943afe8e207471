"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and casts use the session time zone, and would shift trips that
fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``hour`` hours after midnight on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(wall_clock: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return timestamp_at_hour(wall_clock.cast("date"), F.hour(wall_clock))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, truncated to the second."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(timestamp)
    )
