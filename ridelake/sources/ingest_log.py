"""Readers and writers for the log of ingestion attempts, stored as JSON array documents or JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ridelake import schemas, storage
from ridelake.sources.records import create_empty_df

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Prefix added to every JSON string, including keys, before parsing. All values can then be read as text
# while strings stay distinguishable from numbers and objects, and no input can collide with the end sentinel.
_STRING_TAG = "s"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_END_SENTINEL = "end"
_TAGGED_ENTRY_SCHEMA = schemas.struct(
    **{_STRING_TAG + name: schemas.STRING for name in schemas.INGEST_LOG.names}
)
_NUMBER_PATTERNS = {schemas.INT: r"^-?[0-9]+\z", schemas.DOUBLE: "^-?[0-9]"}


def scan_ingest_log(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read log files that each contain a JSON array, or JSON Lines if ``multiline`` is false.

    Returns an empty DataFrame if the log does not exist. Malformed files and lines are skipped.
    """
    if not storage.exists(spark, path):
        return create_empty_df(spark, schemas.INGEST_LOG)
    text_df = spark.read.text(path, wholetext=multiline)
    return parse_log_texts(text_df.withColumn("is_document", F.lit(multiline)))


def append_ingest_log(entries_df: DataFrame, path: str) -> None:
    """Append entries to a folder of JSON Lines files. Existing entries are never rewritten."""
    storage.with_isolated_append(entries_df.write).json(path)


def parse_log_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``log_text`` into log entries, keeping ``log_path`` on every entry.

    A ``.jsonl`` file is parsed line by line; any other file must contain a single valid JSON array.
    """
    is_document = ~F.col("log_path").endswith(".jsonl")
    json_texts = F.when(is_document, F.array("log_text")).otherwise(
        F.split("log_text", "\n")
    )
    return parse_log_texts(
        files_df.select(
            "log_path",
            is_document.alias("is_document"),
            F.explode(json_texts).alias("value"),
        )
    )


def parse_log_texts(text_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into log entries: an array of objects if ``is_document``, else a single object.

    Spark's JSON reader would coerce numbers to strings and reject records with a string in a numeric field.
    Here a type mismatch nulls the field and keeps the entry. For duplicate keys, the last value is used.
    """
    passthrough_cols = [
        name for name in text_df.columns if name not in ("value", "is_document")
    ]
    # The parser stops after the first complete value, so append a sentinel and check that it is
    # the next element to rule out trailing content.
    tagged = F.regexp_replace("value", _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1')
    parsed_df = text_df.withColumn(
        "pair",
        _parse_json_array(F.concat(F.lit("["), tagged, F.lit(f',"{_END_SENTINEL}"]'))),
    )
    payload = F.when(F.get("pair", 1) == _END_SENTINEL, F.get("pair", 0))
    items = F.when(F.col("is_document"), _parse_json_array(payload)).otherwise(
        F.array(payload)
    )
    objects_df = parsed_df.select(
        *passthrough_cols, F.explode(items).alias("item")
    ).filter(F.col("item").startswith("{"))
    entries_df = objects_df.select(
        *passthrough_cols, F.inline(F.array(F.from_json("item", _TAGGED_ENTRY_SCHEMA)))
    )
    return entries_df.select(*passthrough_cols, *map(_parse_field, schemas.INGEST_LOG))


def _parse_json_array(json_col: Column) -> Column:
    """Parse a JSON array into the JSON text of each element. Returns null for any other input."""
    return F.from_json(json_col, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_field(field: StructField) -> Column:
    value = F.col(_STRING_TAG + field.name)
    if field.dataType == schemas.STRING:
        return F.when(
            value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
        ).alias(field.name)
    return F.when(
        value.rlike(_NUMBER_PATTERNS[field.dataType]), value.try_cast(field.dataType)
    ).alias(field.name)
