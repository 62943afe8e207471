"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "north": ["ska", "vin", "dro", "mel", "tur", "gan", "bri", "os", "eld"],
    "south": ["ña", "lu", "pé", "chi", "qua", "ío", "za", "ue", "fá"],
    "east": ["жа", "ро", "ми", "ку", "ле", "ст", "ны", "во", "да"],
}

# Column names that operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMN_NAMES = (
    "row doc kept keep_id group_size size weight label score text_hash carried content length slot block "
    "vertex parent component_id seed overlaps train predicted n_tokens host verdict span rank part name "
    "maybe_listed _salt _word repeat source_key col odd.`name"
).split()


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def split(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples. Rows shorter than the schema are padded with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, TABLE_SCHEMAS[table_name]))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def create_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to a data directory and return its path. All other text tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
