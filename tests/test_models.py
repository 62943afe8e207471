"""Tests for model accuracy on held-out months, and for edge cases and data leakage on small inputs."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from ridelake.models import clusters, demand, fares, tips
from ridelake.operators.cleaning import clean_trips, with_derived_columns
from ridelake.queries import inputs, models
from ridelake.queries.inputs import CURATED_SQL
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    distinct_trips,
    raw,
    collect_sorted,
    trip,
)
from tests.comparison import run_sql

UNSEEN_VALUES = {
    "hvfhs_license_num": None,
    "pulocationid": 777,
    "trip_miles": 1e300,
    "shared_request_flag": None,
}


def read_curated_pandas(data_dir: str) -> pd.DataFrame:
    sql = f"""WITH {CURATED_SQL}
        SELECT *, make_date(year, month, 1) AS opens, date_trunc('month', pickup_datetime) = opens AS in_month
        FROM curated"""
    return run_sql(sql, data_dir).df()


def build_trip_features(spark, rows):
    return with_derived_columns(clean_trips(raw(spark, rows)))


def test_fare_regression_stats_are_null_when_miles_or_fares_are_constant(spark):
    rows = [
        *(
            trip(trip_miles=miles, base_passenger_fare=3 + 2 * miles)
            for miles in (1.0, 2.0, 4.0)
        ),
        *(
            trip(year=2025, trip_miles=miles, base_passenger_fare=0.1)
            for miles in (1.0, 2.0, 4.0)
        ),
        *(
            trip(year=2026, trip_miles=0.1, base_passenger_fare=fare)
            for fare in (1.0, 2.0, 4.0)
        ),
    ]
    fits = collect_sorted(
        fares.fare_rates(build_trip_features(spark, rows)),
        "year",
        "intercept",
        "per_mile",
        "r2",
    )
    expected = [(2024, 3, 2, 1), (2025, 0.1, 0, None), (2026, None, None, None)]
    assert fits == [pytest.approx(fit) for fit in expected]


@pytest.mark.parametrize("folder", ["medium_data", "large_data"])
def test_fare_model_halves_baseline_mae_and_predictions_increase_with_distance(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    model_path = str(tmp_path / "model")
    zones = inputs.zones(spark, data_dir)
    result = fares.evaluate_fare_model(inputs.raw(spark, data_dir), zones, model_path)
    scored_pdf = result.scored.toPandas()
    trips_pdf = read_curated_pandas(data_dir)
    is_held_out = trips_pdf.opens == trips_pdf.opens.max()
    mae = (scored_pdf.base_passenger_fare - scored_pdf.predicted_fare).abs().mean()
    baseline_mae = (
        (
            scored_pdf.base_passenger_fare
            - trips_pdf.base_passenger_fare[~is_held_out].median()
        )
        .abs()
        .mean()
    )
    assert len(scored_pdf) == is_held_out.sum() and mae <= 0.5 * baseline_mae
    assert list(result.metrics.values()) == pytest.approx([mae, baseline_mae], rel=1e-3)

    rows = [
        *(trip(trip_miles=miles) for miles in (20.0, 31.0, 40.0, 60.0, 200.0, np.inf)),
        trip(**UNSEEN_VALUES),
    ]
    predictions_df = fares.price_trips(
        PipelineModel.load(model_path), clean_trips(raw(spark, rows)), zones
    )
    prices = [
        price
        for _, price in collect_sorted(predictions_df, "trip_miles", "predicted_fare")
    ]
    assert np.isfinite(prices).all() and (np.diff(prices[:5]) > 10).all()


def test_fare_model_is_robust_to_fare_and_distance_outliers(spark, zones):
    rows = [
        trip(trip_miles=miles, base_passenger_fare=3 + 3 * miles)
        for miles in np.geomspace(0.5, 30, 300)
    ]
    rows += [
        trip(base_passenger_fare=1e9),
        trip(base_passenger_fare=0.01),
        trip(trip_miles=900.0),
    ]
    model = fares.train_fare_model(clean_trips(raw(spark, rows)), zones, JANUARY)
    scored_df = fares.price_trips(
        model, clean_trips(raw(spark, [trip(), trip(trip_miles=60.0)])), zones
    )
    assert [
        price for (price,) in collect_sorted(scored_df, "predicted_fare")
    ] == pytest.approx([9, 183], rel=0.03)


def test_held_out_fares_do_not_leak_into_training(spark, zones, tmp_path):
    rows = [
        trip(),
        trip(FEBRUARY, base_passenger_fare=500.0),
        trip(MARCH, base_passenger_fare=NAN),
    ]
    scored_df = fares.evaluate_fare_model(
        raw(spark, rows), zones, str(tmp_path / "model")
    ).scored
    assert collect_sorted(scored_df, "month", "predicted_fare") == [
        (2, pytest.approx(10.0))
    ]


@pytest.mark.parametrize("folder", ["medium_data", "large_data"])
def test_tip_model_meets_auc_threshold_and_is_calibrated(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    zones = inputs.zones(spark, data_dir)
    result = tips.evaluate_tip_model(
        inputs.raw(spark, data_dir), zones, str(tmp_path / "model")
    )
    labelled_pdf = result.scored.toPandas().dropna(subset="tipped")
    tipped = labelled_pdf.tipped.astype(bool)
    n_pos, n_neg = tipped.sum(), (~tipped).sum()
    auc = (
        labelled_pdf.tip_probability.rank()[tipped].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert (
        auc >= 0.63 and abs(labelled_pdf.tip_probability.mean() - tipped.mean()) <= 0.04
    )
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("known_tip", "probability"), [(0.0, 0.0), (2.0, 1.0), (None, None)]
)
def test_tip_model_trains_only_on_earlier_labelled_trips(
    spark, zones, tmp_path, known_tip, probability
):
    held_out = [trip(FEBRUARY, tips=5.0), trip(FEBRUARY, tips=NAN, **UNSEEN_VALUES)]
    rows = [trip(tips=known_tip), trip(tips=NAN), *held_out]
    scored_df = tips.evaluate_tip_model(
        raw(spark, rows), zones, str(tmp_path / "model")
    ).scored
    assert collect_sorted(scored_df, "tipped", "tip_probability") == [
        (None, probability),
        (True, probability),
    ]


def test_fare_predictions_are_null_for_single_month_input(spark, zones, tmp_path):
    scored_df = fares.evaluate_fare_model(
        raw(spark, [trip()]), zones, str(tmp_path / "model")
    ).scored
    assert collect_sorted(scored_df, "predicted_fare") == [(None,)]


@pytest.mark.parametrize(
    ("folder", "daily_limit", "hourly_limit"),
    [("medium_data", 1.0, 1.05), ("large_data", 0.7, 0.9)],
)
def test_forecast_error_vs_four_week_mean_is_within_limits(
    spark, request, folder, daily_limit, hourly_limit
):
    data_dir = request.getfixturevalue(folder)
    trips_pdf = read_curated_pandas(data_dir).query("in_month")
    holdout_start = trips_pdf.opens.max()
    train_pdf = trips_pdf[trips_pdf.opens < holdout_start]
    recent_pdf = train_pdf[
        train_pdf.pickup_datetime >= holdout_start - timedelta(days=28)
    ]

    def compute_error_ratio(forecast_fn, location_col, steps_per_day, power):
        pdf = forecast_fn(spark, data_dir).toArrow().to_pandas()
        assert (
            len(pdf)
            == train_pdf[location_col].nunique()
            * holdout_start.days_in_month
            * steps_per_day
        )
        assert (
            pdf.actual_trips.sum()
            == trips_pdf[location_col][trips_pdf.opens == holdout_start]
            .isin(pdf[location_col])
            .sum()
        )
        assert np.isfinite(pdf.forecast_trips).all() and pdf.forecast_trips.min() >= 0
        baseline = pdf[location_col].map(
            recent_pdf[location_col].value_counts()
        ).fillna(0) / (28 * steps_per_day)
        model_errors, baseline_errors = (
            (pdf.actual_trips - pred).abs() for pred in (pdf.forecast_trips, baseline)
        )
        return (model_errors**power).sum() / (baseline_errors**power).sum()

    assert (
        compute_error_ratio(models.daily_demand_forecast, "pickup_borough", 1, 1)
        < daily_limit
    )
    assert (
        compute_error_ratio(models.zone_hour_demand_forecast, "pulocationid", 24, 2)
        <= hourly_limit
    )


def test_forecasts_preserve_weekly_seasonality_across_missing_month(spark, zones):
    mondays = [datetime(2024, 1, day, 9) for day in range(1, 32, 7)]
    rows = [
        *(
            row
            for monday in mondays
            for row in distinct_trips(3, pickup_datetime=monday)
        ),
        *distinct_trips(50, MARCH, pickup_datetime=datetime(2024, 3, 10, 2)),
        trip(MARCH, pulocationid=2),
        trip(APRIL, pickup_datetime=datetime(2024, 3, 4)),
    ]
    daily_rows = collect_sorted(
        demand.daily_demand_forecast(build_trip_features(spark, rows), zones)
    )
    march_dates = [date(2024, 3, day) for day in range(1, 32)]
    assert daily_rows == [
        (
            "North",
            day,
            50 if day.day == 10 else 0,
            pytest.approx(3 if day.weekday() == 0 else 0),
        )
        for day in march_dates
    ]

    hourly_rows = collect_sorted(
        demand.zone_hour_demand_forecast(build_trip_features(spark, rows))
    )
    assert (
        len(hourly_rows) == 31 * 24
        and (1, datetime(2024, 3, 10, 2), 50, 0.0) in hourly_rows
    )
    expected = {datetime(2024, 3, day, 9): 3 for day in (4, 11, 18, 25)}
    assert {
        start: forecast for _, start, _, forecast in hourly_rows if forecast
    } == pytest.approx(expected)


def test_kmeans_clustering_converges_and_is_deterministic(spark, small_data):
    trips_pdf = read_curated_pandas(small_data)
    profiles = pd.crosstab(trips_pdf.pulocationid, trips_pdf.hour, normalize="index")
    actual = (
        models.zone_demand_clusters(spark, small_data)
        .toPandas()
        .set_index("pulocationid")
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index) and list(
        actual.cluster.unique()
    ) == [0, 1, 2, 3]

    centroids = profiles.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster], atol=1e-9
    )
    assert (actual.distance - distances.min(axis=1)).max() <= 1e-6

    rerun_df = clusters.zone_demand_clusters(
        inputs.trips(spark, small_data).repartition(5)
    )
    assert collect_sorted(rerun_df, "pulocationid", "cluster") == list(
        actual.cluster.items()
    )


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ([8, 8], [0, 0]),
        ([9, 8, 9], [0, 1, 0]),
        ([5] * 30 + [6, 7, 8], [0] * 30 + [1, 2, 3]),
    ],
)
def test_cluster_count_is_capped_by_distinct_profile_count(spark, hours, expected):
    rows = [
        trip(pulocationid=n, pickup_datetime=datetime(*JANUARY, 1, hour))
        for n, hour in enumerate(hours)
    ]
    actual = collect_sorted(
        clusters.zone_demand_clusters(build_trip_features(spark, rows))
    )
    assert actual == [
        (n, 1, cluster, pytest.approx(0)) for n, cluster in enumerate(expected)
    ]
