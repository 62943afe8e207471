from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake import Period, schemas
from ridelake.functions import clock, display, periods, text, trips
from ridelake.sources.records import records_to_df
from tests.builders import NAN


def apply(spark, function, values, data_type=schemas.STRING):
    df = records_to_df(
        spark, ({"value": value} for value in values), schemas.struct(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_period_parsing_formatting_and_range_across_year_boundary():
    months = Period.parse("2023-11").through(Period(2024, 2))
    assert list(map(str, months)) == ["2023-11", "2023-12", "2024-01", "2024-02"]
    assert months[2].folder == "year=2024/month=01"
    assert months[2].filename == "fhvhv_tripdata_2024-01.parquet"
    with pytest.raises(ValueError):
        Period.parse("2023-13")


def test_licence_codes_must_match_exactly(spark):
    codes = ["HV0003", "HV0005", "HV0004", "hv0003", "HV0005 ", None]
    assert apply(spark, trips.platform_name, codes) == ["Uber", "Lyft"] + ["Other"] * 4
    assert (
        apply(spark, trips.platform_name_or_null, codes)
        == ["Uber", "Lyft"] + [None] * 4
    )


def test_is_shared_matches_only_uppercase_y(spark):
    assert (
        apply(spark, trips.is_shared, ["Y", "y", "Y ", "N", None])
        == [True] + [False] * 4
    )


def test_total_fare_treats_missing_tips_as_zero_and_includes_negative_tips(spark):
    totals = apply(
        spark,
        lambda tip: trips.total_fare(F.lit(10.0), tip),
        [None, NAN, -1.0],
        schemas.DOUBLE,
    )
    assert totals == [10.0, 10.0, 9.0]


def test_day_of_week_starts_on_monday(spark):
    days = [datetime(2024, 1, 1), datetime(2024, 1, 7, 23, 59)]
    assert apply(spark, trips.day_of_week, days, schemas.TIMESTAMP_NTZ) == [0, 6]


def test_wall_clock_times_are_unaffected_by_dst(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59),
    ]
    hour_starts = apply(spark, clock.hour_start, times, schemas.TIMESTAMP_NTZ)
    assert hour_starts == [time.replace(minute=0, second=0) for time in times]
    hours = apply(
        spark,
        lambda hour: clock.timestamp_at_hour(F.lit(date(2024, 3, 10)), hour),
        [2, 3],
        schemas.INT,
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)]


def test_ingested_at_parses_with_and_without_fractional_seconds(spark):
    valid_values = [
        "2024-01-02T03:04:05",
        "2024-01-02T03:04:05.120",
        "2024-01-02T03:04:05.000007",
    ]
    expected = [datetime(2024, 1, 2, 3, 4, 5, micros) for micros in (0, 120_000, 7)]
    assert apply(spark, text.parse_ingested_at, valid_values) == expected
    invalid_values = [
        "2024",
        "2024-02-30T10:00:00",
        "2024-01-02T03:04:05Z",
        "0000-01-01T00:00:00",
        "now",
        "",
    ]
    assert apply(spark, text.parse_ingested_at, invalid_values) == [None] * len(
        invalid_values
    )


def test_parse_pickup_text_requires_exact_format(spark):
    values = [
        "2021-09-30 23:05:00",
        "2021-09-30 23:05:00\n",
        "2021-09-30 24:00:00",
        "2021-09-30 23:05:00.5",
    ]
    assert apply(spark, text.parse_pickup_text, values) == [
        datetime(2021, 9, 30, 23, 5),
        None,
        None,
        None,
    ]


def test_extracts_periods_from_filenames_and_object_keys(spark):
    def as_pair(extract):
        return lambda value: F.array(*extract(value).values())

    filenames = ["fhvhv_tripdata_2024-01.parquet", "fhvhv_tripdata_2024-1.parquet"]
    assert apply(spark, as_pair(periods.filename_period), filenames) == [
        [2024, 1],
        [None, None],
    ]
    keys = ["raw/year=2024/month=12/x", "raw/year=2024/month=13/x"]
    assert apply(spark, as_pair(periods.path_period), keys) == [
        [2024, 12],
        [None, None],
    ]


def test_month_name_falls_back_to_number(spark):
    assert apply(spark, display.month_name, [1, 12, 0, 13], schemas.INT) == [
        "Enero",
        "Diciembre",
        "0",
        "13",
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-(10**13), 10**13).map(lambda n: n / 1000),
        min_size=50,
        max_size=100,
    )
)
def test_format_measure_matches_python_formatting(spark, generated_values):
    values = [
        0.05,
        0.125,
        0.25,
        0.35,
        0.45,
        2.5,
        2.675,
        -0.04,
        1234.5,
        *generated_values,
    ]
    templates = {
        "count": "{:,.0f}",
        "revenue": "${:,.0f}",
        "fare": "${:.2f}",
        "miles": "{:.2f} mi",
        "megabytes": "{:.1f} MB",
        "gigabytes": "{:.2f} GB",
        "seconds": "{:.1f} s",
    }

    def format_all_kinds(value):
        return F.array(*(display.format_measure(value, kind) for kind in templates))

    expected = [
        [template.format(value) for template in templates.values()] for value in values
    ]
    assert (
        apply(spark, format_all_kinds, [*values, NAN, None], schemas.DOUBLE)
        == expected + [[None] * 7] * 2
    )
