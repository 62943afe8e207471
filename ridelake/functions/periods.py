"""Column expressions for monthly periods and the file names and storage keys that encode them.

These read the ``year`` and ``month`` columns unless they take other columns as arguments.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.clock import timestamp_at_hour
from ridelake.period import FILENAME_FORMAT, FOLDER_FORMAT, Period

_YEAR = "([0-9]{4})"
_MONTH = "(0[1-9]|1[0-2])"


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format the period as ``YYYY-MM``."""
    return F.format_string("%d-%02d", year, month)


def period_ordinal() -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.col("year") * 12 + F.col("month") - 1


def ordinal_to_period(ordinal: Column) -> dict[str, Column]:
    """Convert a period ordinal to ``year`` and ``month`` columns."""
    return {
        "year": F.floor(ordinal / 12).cast("int"),
        "month": (F.pmod(ordinal, 12) + 1).cast("int"),
    }


def ordinal_label(ordinal: Column) -> Column:
    """Format a period ordinal as ``YYYY-MM``."""
    return period_label(**ordinal_to_period(ordinal))


def first_day() -> Column:
    """Return the first date of the month."""
    return F.make_date("year", "month", F.lit(1))


def calendar_days() -> Column:
    """Return an array of all dates in the month."""
    return F.sequence(first_day(), F.last_day(first_day()))


def within_period(timestamp: Column) -> Column:
    """Check whether a date or timestamp falls in the row's month."""
    return (F.year(timestamp) == F.col("year")) & (F.month(timestamp) == F.col("month"))


def near_period(timestamp: Column, hours_before: int, hours_after: int) -> Column:
    """Check whether a timestamp is in ``[month start - hours_before, next month start + hours_after)``."""
    lower_bound = timestamp_at_hour(first_day(), F.lit(-hours_before))
    upper_bound = timestamp_at_hour(F.add_months(first_day(), 1), F.lit(hours_after))
    return (timestamp >= lower_bound) & (timestamp < upper_bound)


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a filter on the given months that supports partition pruning and row group skipping."""
    year_predicates = [
        f"year = {year:d} AND month IN ({', '.join(f'{period.month:d}' for period in year_periods)})"
        for year, year_periods in groupby(
            sorted(periods), key=lambda period: period.year
        )
    ]
    return F.expr(" OR ".join(year_predicates) or "false")


def source_filename() -> Column:
    """Return the publisher's file name for the month."""
    return F.format_string(FILENAME_FORMAT, "year", "month")


def period_path(layer: str) -> Column:
    """Return the key prefix of the month's partition in a lake layer, including the trailing slash."""
    return F.concat(
        F.lit(f"{layer}/"), F.format_string(f"{FOLDER_FORMAT}/", "year", "month")
    )


def filename_period(filename: Column) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a source trip file name; both are null if it does not match."""
    return _extract_period(filename, rf"^fhvhv_tripdata_{_YEAR}-{_MONTH}\.parquet\z")


def path_period(key: Column) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a key under ``LAYER/year=YYYY/month=MM/``; null for other keys."""
    return _extract_period(key, f"^[^/]+/year={_YEAR}/month={_MONTH}/")


def _extract_period(text: Column, pattern: str) -> dict[str, Column]:
    return {
        "year": F.regexp_extract(text, pattern, 1).try_cast("int"),
        "month": F.regexp_extract(text, pattern, 2).try_cast("int"),
    }
