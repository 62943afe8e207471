"""Test skew-handling operators against plain Python, using groups that span multiple range partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.operators.groups import SaltedGroups, flag_bloom_matches
from ridelake.operators.skew import (
    Quantile,
    exact_quantiles,
    repeat_rows,
    running_totals,
)
from ridelake.queries.catalog import discover_queries
from ridelake.sources.records import records_to_df
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql, assert_same_rows

SCHEMA = schemas.struct(key=schemas.STRING, value=schemas.DOUBLE, weight=schemas.BIGINT)


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 11)


def make_df(spark, rows):
    return records_to_df(spark, (dict(zip(SCHEMA.names, row)) for row in rows), SCHEMA)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    group_sizes = {None: 70, "hot": 300, "one": 1, "two": 2, "warm": 40}
    rows = [
        (key, float(n), rng.randrange(5))
        for key, size in group_sizes.items()
        for n in range(size)
    ]
    expected = [
        (
            key,
            value,
            weight,
            sum(w for k, v, w in rows if k == key and v > value),
            sum(w for k, _, w in rows if k == key),
        )
        for key, value, weight in rows
    ]
    totals_df = running_totals(
        make_df(spark, rng.sample(rows, len(rows))),
        ["key"],
        F.desc("value"),
        ["weight"],
    )
    assert_same_rows(totals_df.collect(), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.lognormvariate(2, 1) for _ in range(500)],
        "tied": [rng.choice([1.0, 1.0, 1.0, 2.0, 7.5]) for _ in range(200)],
        "single": [3.0],
        None: [-1.0, 4.0],
    }
    df = make_df(
        spark, [(key, value, 1) for key, values in groups.items() for value in values]
    )
    fractions = (0.0, 0.5, 0.9, 1.0)
    quantiles = {
        f"q{n}": Quantile("value", fraction) for n, fraction in enumerate(fractions)
    }
    quantiles["lower"] = Quantile("value", 0.5, interpolate=False)
    expected = [
        (
            key,
            len(values),
            *np.quantile(values, fractions),
            np.quantile(values, 0.5, method="lower"),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], quantiles).collect(), expected)


def test_repeat_rows_distributes_large_repeat_counts_across_tasks(spark):
    repeated_df = repeat_rows(
        make_df(spark, [("hot", 0.0, 1001), ("once", 0.0, 1), ("no", 0.0, 0)]),
        "weight",
        50,
    )
    assert collect_sorted(repeated_df, "key", "copy") == [
        *(("hot", n) for n in range(1, 1002)),
        ("once", 1),
    ]
    assert max(
        collect_sorted(repeated_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (400,)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_history_report",
        "load_failure_streaks",
        "monthly_fare_drift",
        "route_fare_outliers",
    ],
)
def test_range_partitioned_queries_are_independent_of_partition_count(
    spark, awkward, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    query = discover_queries()[name]
    assert_matches_sql(query.run(spark, awkward), query.sql, awkward)


def test_salted_totals_join_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 1999, F.lit(0))
    )
    groups = SaltedGroups(skewed_df, "key", spread="id")
    joined_rows = (
        groups.attach(groups.totals(size=F.count("*")))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.size for row in joined_rows) == {2000: 2000, 1: 1000}
    assert max(Counter(row.task for row in joined_rows if row.key == 0).values()) < 1000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_ids = {
        row.id
        for row in flag_bloom_matches(spark.range(50_000), spark.range(500))
        .filter("maybe_listed")
        .collect()
    }
    assert flagged_ids >= set(range(500)) and len(flagged_ids) < 505
