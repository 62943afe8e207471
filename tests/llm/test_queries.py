import inspect

import duckdb
import pytest

from ridelake.llm import queries
from ridelake.llm.chat import digest_conversations, format_conversations
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_data_dir, create_df

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, create_data_dir(tmp_path)).collect() == []


def test_conversation_digest_is_empty_without_turns(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, "conversations", []))
        ).collect()
        == []
    )


def test_exact_duplicates_match_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    actual_df = queries.exact_duplicates(spark, medium_data)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())
