"""Column expressions for parsing typed values from user-entered or externally generated strings.

Patterns end in ``\\z`` because ``$`` would also match before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that represent a missing value in a zone list.
MISSING_TEXTS = ("", "N/A", "NA", "NULL", "NaN")

_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PICKUP_TIME = rf"^{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_ISO_LOCAL_TIME = rf"^{_DATE}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?)?\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders with null, leaving other strings unchanged."""
    return F.when(~text.isin(*MISSING_TEXTS), text)


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def is_integer(text: Column) -> Column:
    """Check whether the string is an optionally signed run of ASCII digits of any length. Never null."""
    return text.isNotNull() & text.rlike(_INTEGER)


def parse_pickup_text(text: Column) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format, returning null if invalid."""
    return _parse_timestamp_if_matches(text, _PICKUP_TIME)


def parse_ingested_at(text: Column) -> Column:
    """Parse an ISO 8601 local timestamp with optional fractional seconds, returning null if invalid."""
    return _parse_timestamp_if_matches(text, _ISO_LOCAL_TIME)


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    # Spark's cast alone is too lenient: it accepts a bare year and drops time zone offsets.
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
