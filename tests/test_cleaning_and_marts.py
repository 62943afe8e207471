from datetime import datetime

import pytest

from ridelake import schemas
from ridelake.operators import cleaning, dashboard, marts
from ridelake.sources.records import create_empty_df
from tests.builders import (
    FEBRUARY,
    JANUARY,
    NAN,
    distinct_trips,
    raw,
    collect_sorted,
    create_df,
    trip,
    zone,
)


def build_trip_totals(spark, zones_df, rows):
    curated_df = cleaning.curate_trips(raw(spark, rows), zones_df)
    return marts.trip_totals(
        curated_df, "year", "month", "platform", "pickup_borough", "pickup_zone"
    )


def test_cleaning_drops_exactly_the_rows_with_rejection_reasons(spark):
    missing_key_rows = [
        trip(**{column: None}, base_passenger_fare=0.0)
        for column in cleaning.KEY_COLUMNS
    ]
    bad_fare_rows = [
        trip(base_passenger_fare=value, trip_miles=0.0)
        for value in (0.0, -1.0, NAN, None)
    ]
    bad_miles_rows = [trip(trip_miles=value) for value in (0.0, -1.0, NAN, None)]
    raw_df = raw(
        spark, [*missing_key_rows, *bad_fare_rows, *bad_miles_rows, trip(tips=-1.0)]
    )
    reasons = [row[0] for row in raw_df.select(cleaning.rejection_reason()).collect()]
    assert reasons == ["MISSING_KEY"] * 3 + ["BAD_FARE"] * 4 + ["BAD_MILES"] * 4 + [
        None
    ]
    assert collect_sorted(cleaning.clean_trips(raw_df), "tips") == [(-1.0,)]


def test_deduplicates_within_month_but_not_across_months(spark):
    january_rows = [trip(tips=None), trip(tips=NAN), trip(tips=None, tolls=5.0)]
    redelivered_row = january_rows[0] | FEBRUARY._asdict()
    clean_df = cleaning.clean_trips(
        raw(spark, [*january_rows, redelivered_row]).repartition(4)
    )
    assert collect_sorted(clean_df, "month", "tips") == [(1, None), (2, None)]
    assert collect_sorted(cleaning.clean_trips(clean_df)) == collect_sorted(clean_df)


def test_curation_preserves_partition_month_and_trips_without_zone_names(spark, zones):
    rows = [
        trip(pickup_datetime=datetime(2024, 2, 1, 0, 5), pulocationid=location_id)
        for location_id in (1, 3, 99)
    ]
    curated_df = cleaning.curate_trips(raw(spark, rows), zones)
    assert curated_df.dtypes == create_empty_df(spark, schemas.CURATED_TRIPS).dtypes
    assert collect_sorted(
        curated_df, "pulocationid", "month", "hour", "pickup_zone", "pickup_borough"
    ) == [
        (1, 1, 0, "Harbour", "North"),
        (3, 1, 0, None, None),
        (99, 1, 0, None, None),
    ]


def test_null_borough_is_kept_in_mart_but_excluded_from_chart(spark, zones):
    mart_df = marts.borough_stats(
        build_trip_totals(spark, zones, [trip(), trip(pulocationid=99)])
    )
    assert collect_sorted(mart_df, "pickup_borough", "trips") == [
        (None, 1),
        ("North", 1),
    ]
    assert collect_sorted(dashboard.borough_totals(mart_df)) == [("North", 1, 1)]


def test_avg_fare_kpi_is_unweighted_mean_of_means(spark, zones):
    rows = [
        trip(hvfhs_license_num="HV0005"),
        *distinct_trips(3, base_passenger_fare=30.0),
    ]
    kpis = dashboard.overview_kpis(
        marts.platform_by_year(build_trip_totals(spark, zones, rows))
    ).first()
    assert (kpis.avg_fare, kpis.weighted_avg_fare) == (20.0, 25.0)


def test_zone_mart_keeps_ties_and_chart_breaks_ties_by_name(spark):
    zones_df = create_df(
        spark, "zones", [zone(n, "North", f"Z{n:02d}") for n in range(1, 13)]
    )
    rows = [
        row
        for n in range(1, 13)
        for row in distinct_trips(max(11 - n, 1), pulocationid=n)
    ]
    mart_df = marts.top_zones_by_month(build_trip_totals(spark, zones_df, rows))
    assert collect_sorted(mart_df, "rank") == [
        (rank,) for rank in [*range(1, 11), 10, 10]
    ]
    chart_rows = collect_sorted(
        dashboard.top_zones_for_period(mart_df), "display_order", "pickup_zone"
    )
    assert [name for _, name in chart_rows] == [f"Z{n:02d}" for n in range(10, 0, -1)]
    preview_rows = marts.preview(mart_df, "top_zones_by_month", 2).collect()
    assert [row.pickup_zone for row in preview_rows] == ["Z01", "Z02"]


@pytest.mark.parametrize(
    ("year", "platforms", "expected"),
    [
        (None, ["Uber", "Lyft"], []),
        (None, ["Other"], [("Other", 2025)]),
        (2024, ["Uber", "Lyft"], [("Uber", 2024)]),
        (2024, [], []),
    ],
)
def test_year_defaults_to_latest_across_all_platforms(
    spark, zones, year, platforms, expected
):
    mart_df = marts.platform_by_year(
        build_trip_totals(
            spark, zones, [trip(), trip(year=2025, hvfhs_license_num=None)]
        )
    )
    assert (
        collect_sorted(
            dashboard.slice_year_platform(mart_df, year, platforms), "platform", "year"
        )
        == expected
    )
    assert dashboard.period_kpis(mart_df, year, platforms).count() == len(expected)


def test_period_selector_lists_all_months_when_zone_mart_is_missing(spark, zones):
    platform_mart_df = marts.platform_by_year(
        build_trip_totals(spark, zones, [trip(FEBRUARY)])
    )
    empty_zone_mart_df = create_empty_df(spark, schemas.MARTS["top_zones_by_month"])
    options = collect_sorted(
        dashboard.period_selector_options(platform_mart_df, empty_zone_mart_df)
    )
    assert [month for _, month, _, _ in options] == list(range(1, 13))
    assert [option for option in options if option[3]] == [(*JANUARY, "Enero", True)]
