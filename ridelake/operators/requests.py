"""Validation of monthly load requests and lookup of the months available from the publisher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.display import convert_size
from ridelake.functions.periods import filename_period
from ridelake.functions.text import is_integer, trim_blanks
from ridelake.schemas import PERIOD_COLUMNS

HTTP_OK = 200
LOADABLE_YEARS = (2021, 2026)
# Answers that confirm a request.
CONFIRMATIONS = ("s", "S")

OK = "OK"


def validate_periods(
    requests: DataFrame, years: tuple[int, int] = LOADABLE_YEARS
) -> DataFrame:
    """Validate each user-entered request and report the first failing check.

    ``verdict`` is ``NOT_INTEGER``, ``YEAR_OUT_OF_RANGE``, ``MONTH_OUT_OF_RANGE``, ``FUTURE`` (after the
    month of ``requested_at``) or ``OK``. ``year`` and ``month`` are null unless the request is ``OK``.
    """
    year_text = trim_blanks(F.col("year_text"))
    month_text = trim_blanks(F.col("month_text"))
    # Integers that overflow the cast become -1, so they fail the range checks.
    year, month = (
        F.coalesce(text.try_cast("int"), F.lit(-1)) for text in (year_text, month_text)
    )
    verdict = (
        F.when(~(is_integer(year_text) & is_integer(month_text)), "NOT_INTEGER")
        .when(~year.between(*years), "YEAR_OUT_OF_RANGE")
        .when(~month.between(1, 12), "MONTH_OUT_OF_RANGE")
        .when(
            F.array(year, month)
            > F.array(F.year("requested_at"), F.month("requested_at")),
            "FUTURE",
        )
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    is_confirmed = trim_blanks(F.col("confirm_text")).isin(*CONFIRMATIONS)
    return requests.withColumn("verdict", verdict).select(
        "request_id",
        "verdict",
        F.when(is_valid, year).alias("year"),
        F.when(is_valid, month).alias("month"),
        F.coalesce(is_confirmed, F.lit(False)).alias("confirmed"),
    )


def requested_periods(validation_results: DataFrame) -> DataFrame:
    """Count the valid requests for each requested month as ``requests``."""
    valid = validation_results.filter(F.col("verdict") == OK)
    return valid.groupBy(*PERIOD_COLUMNS).agg(F.count("*").alias("requests"))


def published_files(source_files: DataFrame) -> DataFrame:
    """List the published monthly trip files with their period, ``filename`` and ``size_mb`` (null if unknown)."""
    existing_files = source_files.filter(F.col("http_status") == HTTP_OK)
    trip_files = existing_files.withColumns(filename_period(F.col("filename"))).filter(
        F.col("year").isNotNull()
    )
    size_mb = convert_size(F.col("content_length"), "MB")
    return trip_files.select(*PERIOD_COLUMNS, "filename", size_mb.alias("size_mb"))


def available_periods(periods: DataFrame, source_files: DataFrame) -> DataFrame:
    """Filter to months with a published file, adding the filename and download size (0 if unknown)."""
    available = periods.join(published_files(source_files), list(PERIOD_COLUMNS))
    other_columns = [name for name in periods.columns if name not in PERIOD_COLUMNS]
    return available.select(
        *PERIOD_COLUMNS,
        "filename",
        *other_columns,
        F.zeroifnull("size_mb").alias("size_mb")
    )
