"""Number formatting and unit conversion for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names in the dashboard's language (Spanish).
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Prefix, number pattern and suffix for each measure type.
MEASURE_FORMATS = {
    "count": ("", "#,##0", ""),
    "revenue": ("$", "#,##0", ""),
    "fare": ("$", "0.00", ""),
    "miles": ("", "0.00", " mi"),
    "megabytes": ("", "0.0", " MB"),
    "gigabytes": ("", "0.00", " GB"),
    "seconds": ("", "0.0", " s"),
}

BYTES_PER_UNIT = {"B": 1, "MB": 1024**2, "GB": 1024**3}


def month_name(month: Column) -> Column:
    """Return the month name, or the number as a string if it is outside 1 to 12."""
    names = F.lit(list(MONTH_NAMES))
    return F.when(month.between(1, 12), F.element_at(names, month)).otherwise(
        month.cast("string")
    )


def format_measure(value: Column, measure_type: str) -> Column:
    """Format a number independently of locale, using half-even rounding. Null and NaN return null."""
    prefix, pattern, suffix = MEASURE_FORMATS[measure_type]
    formatted = F.call_function("format_number", value, F.lit(pattern))
    return F.when(~F.isnan(value), F.concat(F.lit(prefix), formatted, F.lit(suffix)))


def convert_size(size: Column, unit: str, given_in: str = "B") -> Column:
    """Convert a size between bytes, megabytes and gigabytes, in powers of 1024."""
    return size / (BYTES_PER_UNIT[unit] / BYTES_PER_UNIT[given_in])


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``."""
    return 100.0 * value / total
