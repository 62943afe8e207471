import random

import corpus_pipeline
from ridelake.scratch import materialize
from tests.builders import collect_sorted
from tests.llm.corpus import (
    create_data_dir,
    create_documents_df,
    generate_text,
    split,
    with_conflicting_columns,
)

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 20)
CLEAN_ROWS = [
    (n, generate_text(RNG, 120, lang), lang, f"source {n % 3}")
    for n, lang in enumerate(["north", "south"] * 15)
]
EDGE_CASE_ROWS = [
    (None, generate_text(RNG, 50)),
    (30, generate_text(RNG, 50_000)),
    (31, "skavin"),
]
REJECTED_ROWS_BY_STAGE = [
    [(100, None, "north"), (101, ""), (102, "12 34 %%")],
    [(-1, CLEAN_ROWS[0][1]), CLEAN_ROWS[1]],
    [(103, f"{CLEAN_ROWS[2][1]} skavin"), (104, CLEAN_ROWS[2][1].upper())],
    [(105, f"{generate_text(RNG, 40)} {BENCHMARK_ITEM}")],
]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    corpus_df = remaining_df = with_conflicting_columns(
        create_documents_df(
            spark, sum(REJECTED_ROWS_BY_STAGE, CLEAN_ROWS + EDGE_CASE_ROWS)
        )
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for stage_number, (_, stage) in enumerate(filter_stages, 1):
        remaining_df = materialize(stage(spark, remaining_df, data_dir))
        expected_df = with_conflicting_columns(
            create_documents_df(
                spark,
                sum(REJECTED_ROWS_BY_STAGE[stage_number:], CLEAN_ROWS + EDGE_CASE_ROWS),
            )
        )
        assert remaining_df.dtypes == corpus_df.dtypes and collect_sorted(
            remaining_df
        ) == collect_sorted(expected_df)

    segments = mix_stage(spark, remaining_df, data_dir).collect()
    assert sum(len(split(segment.text)) for segment in segments) == sum(
        len(split(row[1])) for row in CLEAN_ROWS + EDGE_CASE_ROWS
    )


def test_pipeline_mixes_only_documents_that_pass_filters(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        documents=sum(REJECTED_ROWS_BY_STAGE, CLEAN_ROWS),
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert {segment.doc_id for segment in mixed_df.collect()} <= set(range(30))
    assert [
        word_count
        for _, word_count in collect_sorted(mixed_df.groupBy("source").sum("words"))
    ] == [600, 1200, 1800]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, create_data_dir(tmp_path)).collect() == []
