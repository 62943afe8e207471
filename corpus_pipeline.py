"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the previous stage's output and the data directory, from which it reads any other tables.
The first four stages filter rows without changing the schema. All stages return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.exact_duplicates import drop_exact_duplicates
from ridelake.llm.language import fit_language_model, filter_by_language_score
from ridelake.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixed_texts,
)
from ridelake.llm.near_duplicates import drop_near_duplicates
from ridelake.llm.queries import SOURCE_WEIGHTS
from ridelake.llm.tables import read_table
from ridelake.scratch import IntermediateTables
from ridelake.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents that match no known language.

    A document is dropped if its text is null, contains no letters, or has a top language probability
    below 0.5. The row's own ``lang`` label may be null and is not used as a filter.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents into blocks according to the source weights, preserving the total word count.

    Each output row is a document chunk with its ``slot`` and ``offset`` in the mix. Null is treated as a
    separate source, and documents with no words produce no chunks.
    """
    return build_mixed_texts(
        mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)), docs
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with IntermediateTables() as intermediates:
        for _, stage in STAGES:
            docs = intermediates.store(stage(spark, docs, sf_dir), replacing=docs)
        return intermediates.hand_over(docs)


def main() -> None:
    """Build the training mix from a data directory and write it to a new directory in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    run(build_session(args.local_cores), args.data).sort(
        "slot", "offset"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
