import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.errors import RidelakeError
from ridelake.llm import arrays
from ridelake.llm.components import connected_components
from ridelake.llm.sampling import sample_per_label
from ridelake.scratch import IntermediateTables
from tests.builders import collect_sorted
from tests.llm.corpus import split


@given(
    st.lists(st.text("aAéÉ\0 \t\n\x0b\x1c\xa0𝔸", max_size=90), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = arrays.split_words(pa.array(texts), arrays.LOWERCASE_TABLE)
    expected = [word for text in texts for word in split(text)]
    assert np.diff(words.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(50)
        for suffix_len in range(50)
    ]
    assert len(
        set(arrays.split_words(pa.array(variants), arrays.LOWERCASE_TABLE).hashes())
    ) == len(variants)


def test_slice_batches_covers_all_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["a", "b", "c" * 1000, "d"]})
    assert [len(batch_slice) for batch_slice in arrays.slice_batches([batch], 200)] == [
        2,
        1,
        1,
    ]


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (-1, -2),
        (-1, -2),
    ]
    edges_df = spark.createDataFrame(
        pa.table({"vertex": list(map(max, edges)), "parent": list(map(min, edges))})
    )
    with IntermediateTables() as intermediate_tables:
        actual = collect_sorted(
            connected_components(edges_df, intermediate_tables), "vertex", "parent"
        )
    assert actual == [
        (-1, -2),
        *((n, 50) for n in range(51, 100)),
        *((n, 100) for n in range(101, 130)),
    ]


def test_sample_is_bounded_stratified_and_deterministic(spark):
    label_col = F.when(F.col("id") < 5, "rare").when(F.col("id") > 100, "common")
    df = spark.range(4101).select(
        label_col.alias("label"), F.lpad("id", 10, "0").alias("text")
    )
    sample = collect_sorted(sample_per_label(df, 200))
    counts = Counter((label, weight) for label, _, weight in sample)
    assert (
        counts["rare", 1.0] == 5
        and 70 < counts["common", 40.0] <= 100
        and len(counts) == 2
    )
    assert collect_sorted(sample_per_label(df.repartition(3), 200)) == sample
    assert sample_per_label(df, 200, max_bytes=60).count() == 6


def test_sampling_rejects_high_cardinality_labels(spark):
    with pytest.raises(RidelakeError, match="different labels"):
        sample_per_label(spark.range(1000).toDF("label"), 10)
