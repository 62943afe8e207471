from collections import Counter
from math import ceil, floor

import pytest

from ridelake.operators.cleaning import clean_trips, with_derived_columns
from ridelake.operators.exploration import sample_exact
from ridelake.plans import sketches as sketch_jobs
from ridelake.plans.exploration import explore_month
from ridelake.queries import exploration, inputs, sketches
from ridelake.queries.inputs import TRIPS_SQL
from ridelake.schemas import EXPLORATION_COLUMNS
from ridelake.sources.tables import table_path
from tests.builders import FEBRUARY, JANUARY, distinct_trips, raw, collect_sorted, trip
from tests.comparison import assert_same_rows, run_sql


def test_samples_duplicates_independently_regardless_of_partitioning(spark):
    rows = [*distinct_trips(4000), *[trip(pulocationid=None)] * 2000]
    sample = collect_sorted(
        sample_exact(raw(spark, rows), 900), "pulocationid", "pickup_datetime"
    )
    top_counts = Counter(sample).most_common(2)
    assert len(sample) == 900 and 250 < top_counts[0][1] < 350 and top_counts[1][1] == 1

    repartitioned_df = raw(spark, rows[::-1]).repartition(7)
    assert (
        collect_sorted(
            sample_exact(repartitioned_df, 900), "pulocationid", "pickup_datetime"
        )
        == sample
    )
    assert (
        collect_sorted(
            sample_exact(repartitioned_df, 900, seed=1),
            "pulocationid",
            "pickup_datetime",
        )
        != sample
    )


def test_returns_all_rows_when_table_fits_in_sample(spark):
    assert sample_exact(raw(spark, [trip(), trip()]), 2).count() == 2


def test_trip_sample_is_subset_and_preserves_distribution(spark, medium_data):
    sample_df = exploration.sample_trips(spark, medium_data)
    full_df = inputs.raw(spark, medium_data).select(*EXPLORATION_COLUMNS)
    assert sample_df.exceptAll(full_df).isEmpty()
    sample_pdf = sample_df.toArrow().to_pandas()
    full_pdf = full_df.toArrow().to_pandas()
    assert len(sample_pdf) == 50_000
    for key in (["year", "month"], ["hvfhs_license_num"], ["pulocationid"]):
        proportions = [
            pdf.value_counts(key, normalize=True) for pdf in (sample_pdf, full_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.01


@pytest.mark.parametrize("folder", ["small_data", "awkward"])
def test_small_month_charts_have_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    charts = {
        "platform": ("platform", exploration.RAW_PLATFORM_MIX_SQL),
        "fare": ("bucket", exploration.FARE_HISTOGRAM_SQL),
        "hour": ("hour", exploration.HOUR_HISTOGRAM_SQL),
        "zone": ("pickup_zone", exploration.TOP_PICKUP_ZONES_SQL),
    }
    month_cte = (
        "WITH trips_raw AS (FROM main.trips_raw WHERE year = 2023 AND month = 1) "
    )
    chart_queries = (
        f"SELECT '{name}', {key}::VARCHAR, trips FROM ({sql})"
        for name, (key, sql) in charts.items()
    )
    expected = run_sql(
        month_cte + " UNION ALL ".join(chart_queries), data_dir
    ).fetchall()
    assert_same_rows(
        exploration.explore_month_sample(spark, data_dir).collect(), expected
    )


def test_large_month_profile_uses_all_rows_and_charts_use_sample(
    spark, zones, medium_data
):
    profile = explore_month(
        spark, table_path(medium_data, "trips_raw"), zones, JANUARY, sample_size=500
    )
    row_count = len(
        run_sql("FROM trips_raw WHERE year = 2024 AND month = 1", medium_data)
    )
    assert (
        profile.rows == row_count
        and profile.column_types["pickup_datetime"] == "timestamp_ntz"
    )
    assert (
        sum(
            trips
            for chart, _, trips in collect_sorted(profile.charts)
            if chart == "platform"
        )
        == 500
    )


@pytest.mark.parametrize("folder", ["large_data", "awkward"])
def test_fare_quantile_rank_error_is_within_half_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {TRIPS_SQL}
        SELECT platform, year, month, list_sort(list(total_fare)) FROM trips GROUP BY ALL"""
    fares_by_group = {
        tuple(key): fares for *key, fares in run_sql(sql, data_dir).fetchall()
    }
    estimates = sketches.approx_fare_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.trips for row in estimates} == {
        key: len(fares) for key, fares in fares_by_group.items()
    }
    for row in estimates:
        fares, n = fares_by_group[row[:3]], row.trips
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(floor((q - 0.005) * n), 1)
            max_rank = min(ceil((q + 0.005) * n) + 1, n)
            assert fares[min_rank - 1] <= estimate <= fares[max_rank - 1]


@pytest.mark.parametrize("folder", ["large_data", "awkward"])
def test_distinct_route_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {TRIPS_SQL}
        SELECT platform, year, month, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM trips GROUP BY platform, ROLLUP (year, month)"""
    exact = {tuple(key): routes for *key, routes in run_sql(sql, data_dir).fetchall()}
    estimated = {
        row[:4]: row.routes
        for row in sketches.approx_distinct_routes(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_route_sketches_merge_across_loads_without_double_counting(spark, lake):
    for period, dropoff_ids in [
        (JANUARY, [1, 2]),
        (FEBRUARY, [2, 3]),
        (FEBRUARY, [2, 3]),
    ]:
        raw_df = raw(
            spark,
            [trip(period, dolocationid=location_id) for location_id in dropoff_ids],
        )
        sketch_jobs.store_route_sketches(
            lake, with_derived_columns(clean_trips(raw_df))
        )
    assert collect_sorted(sketch_jobs.distinct_routes(lake))[0] == (
        "Uber",
        None,
        None,
        4,
        3,
    )
