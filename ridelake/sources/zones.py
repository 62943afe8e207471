"""Read and write zone list CSV files, with line-by-line validation for untrusted input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas, storage
from ridelake.errors import InvalidZoneListError, MissingDataError
from ridelake.functions.text import null_if_missing
from ridelake.operators.zones import BAD_LINE, DUPLICATE_ID, OK, normalize_zones

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BYTE_ORDER_MARK = "\ufeff"
_LOCATION_ID_PATTERN = r"^[0-9]{1,18}\z"
# Matches a field and its trailing comma. Only a leading quote opens quoting, and text may follow the closing quote.
_CSV_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+),'
_REQUIRED_COLUMNS = ("locationid", "borough", "zone")


def scan_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone list CSV by header name, converting missing-value markers to null. ``service_zone`` is optional."""
    _require_file(spark, path)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, header=True, multiLine=True)
    df = raw_df.toDF(*_validate_header(raw_df.columns))
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in schemas.ZONES.names
    }
    return normalize_zones(
        df.select(
            [columns[f.name].cast(f.dataType).alias(f.name) for f in schemas.ZONES]
        )
    )


def write_zones(zones: DataFrame, path: str) -> None:
    """Write a zone list as CSV with a header. The output directory must not already exist."""
    zones.select(schemas.ZONES.names).write.options(**_CSV_OPTIONS).csv(
        path, header=True
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one row per line. ``line_no`` increases in file order and may have gaps."""
    _require_file(spark, path)
    line_no = F.monotonically_increasing_id() + 1
    return spark.read.text(path).select(
        line_no.alias("line_no"), F.col("value").alias("line_text")
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each non-empty line of a zone list, treating the first line as the header.

    Adds the zone columns and a ``verdict``. A ``BAD_LINE`` has an unclosed quote, more fields than the
    header or an id that is not 1 to 18 digits, and gets null in all zone columns. Valid lines that share
    an id are all ``DUPLICATE_ID``, since there is no way to tell which is correct. The rest are ``OK``.
    """
    line_text = F.col("line_text")
    header_candidates = lines.select(
        "line_no", _split_csv_line(F.ltrim(line_text, F.lit(_BYTE_ORDER_MARK)))
    )
    header_line_no, column_names = header_candidates.orderBy("line_no").first() or (
        0,
        schemas.ZONES.names,
    )
    header = _validate_header(column_names or [])

    data_lines = lines.filter((F.col("line_no") > header_line_no) & (line_text != ""))
    split_df = data_lines.withColumn("fields", _split_csv_line(line_text))
    fields = F.when(F.size("fields") <= len(header), F.col("fields"))
    columns = {
        name: F.get(fields, [*header, name].index(name)) for name in schemas.ZONES.names
    }
    is_valid = columns["locationid"].rlike(_LOCATION_ID_PATTERN)
    parsed_df = split_df.select(
        "line_no",
        "line_text",
        F.when(is_valid, columns["locationid"].try_cast("bigint")).alias("locationid"),
        *(
            F.when(is_valid, null_if_missing(columns[name])).alias(name)
            for name in schemas.ZONE_ATTRIBUTES
        ),
    )

    duplicate_ids = (
        parsed_df.groupBy("locationid")
        .agg(F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    verdict = (
        F.when(F.col("locationid").isNull(), BAD_LINE)
        .when(F.col("lines").isNotNull(), DUPLICATE_ID)
        .otherwise(OK)
    )
    return parsed_df.join(duplicate_ids, "locationid", "left").select(
        *parsed_df.columns, verdict.alias("verdict")
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of values, or return null if it has an unclosed quoted field."""

    def parse_field(raw_field: Column) -> Column:
        quoted, unquoted = (
            F.regexp_extract(raw_field, _CSV_FIELD_PATTERN, group) for group in (1, 2)
        )
        return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)

    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 0)
    return F.when(
        F.array_join(raw_fields, "") == terminated_line,
        F.transform(raw_fields, parse_field),
    )


def _validate_header(column_names: list[str]) -> list[str]:
    header = [name.lower() for name in column_names]
    missing = [name for name in _REQUIRED_COLUMNS if name not in header]
    if missing:
        raise InvalidZoneListError(f"the zone list's header lacks {', '.join(missing)}")
    return header


def _require_file(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise MissingDataError(f"no zone list at {path}")
