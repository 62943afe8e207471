"""Fare models: effective rates per platform and per-trip fare prediction."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridelake.functions.periods import period_ordinal
from ridelake.functions.trips import is_shared
from ridelake.models.features import (
    log_bucket,
    feature_stages,
    clip_infinity,
    aggregate_training_rows,
    with_trip_features,
    with_model_inputs,
)
from ridelake.models.holdout import Evaluation, hold_out_newest_month
from ridelake.period import Period
from ridelake.scratch import IntermediateTables, materialize

log = logging.getLogger(__name__)

# Scale of the Cauchy loss: a log-fare residual of this size halves the row's weight in the next fit.
_HALF_WEIGHT_ERROR = 0.4
_REFITS = 2


def fare_rates(trips: DataFrame) -> DataFrame:
    """Fit a least squares regression of base fare on distance per platform and year, and report its ``r2``.

    The coefficients and ``r2`` are null if distance is constant. ``r2`` is also null if all fares are equal.
    """
    fare = F.col("base_passenger_fare")
    miles = F.col("trip_miles")
    distances_vary = F.min(miles) < F.max(miles)
    fares_vary = F.min(fare) < F.max(fare)
    return trips.groupBy("platform", "year").agg(
        F.count("*").alias("trips"),
        F.when(distances_vary, F.regr_intercept(fare, miles)).alias("intercept"),
        F.when(distances_vary, F.regr_slope(fare, miles)).alias("per_mile"),
        F.when(distances_vary & fares_vary, F.regr_r2(fare, miles)).alias("r2"),
    )


def train_fare_model(
    trips: DataFrame, zones: DataFrame, as_of: Period, half_life_months: float = 4.0
) -> PipelineModel:
    """Fit a regression of log base fare on cleaned trips up to ``as_of``.

    The log scale makes surcharges multiplicative. Cauchy loss is minimised by iteratively reweighted least
    squares, so outliers from misrecorded fares and distances have almost no influence. Older months are
    downweighted to account for price drift.
    """
    fare = F.col("base_passenger_fare")
    recency_weight = F.pow(0.5, (as_of.ordinal - period_ordinal()) / half_life_months)
    training_rows = aggregate_training_rows(
        with_trip_features(trips, zones),
        _categorical_features(),
        log_bucket(fare, 1),
        weight=F.sum(recency_weight),
        label=F.avg(F.log(clip_infinity(fare))),
    )
    regression = LinearRegression(
        weightCol="weight", predictionCol="log_fare", regParam=1e-5
    )
    with IntermediateTables() as intermediates:
        training_rows = intermediates.store(training_rows)
        encoder = Pipeline(stages=feature_stages()).fit(training_rows)
        examples = encoder.transform(training_rows)
        regression_model = regression.fit(examples)
        for _ in range(_REFITS):
            scaled_residual = (F.col("label") - F.col("log_fare")) / _HALF_WEIGHT_ERROR
            reweighted = regression_model.transform(examples).withColumn(
                "weight", F.col("weight") / (1 + scaled_residual**2)
            )
            regression_model = regression.fit(reweighted.drop("log_fare"))
    return PipelineModel([*encoder.stages, regression_model])


def price_trips(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` to cleaned trips. No monetary columns are used as features."""
    predictions = model.transform(
        with_model_inputs(with_trip_features(trips, zones), _categorical_features())
    )
    return predictions.select(
        *trips.columns, clip_infinity(F.exp("log_fare")).alias("predicted_fare")
    )


def evaluate_fare_model(
    raw: DataFrame, zones: DataFrame, model_path: str
) -> Evaluation:
    """Train on all but the latest month, save the model to a new path and score the held-out month.

    Reports the mean absolute error of the model and of a baseline that always predicts the training median.
    """
    split = hold_out_newest_month(raw)
    if split.last_trained is None:
        return Evaluation(
            split.held_out.withColumn("predicted_fare", F.lit(None).cast("double")), {}
        )

    fare = F.col("base_passenger_fare")
    observation = Observation()
    training = split.training.observe(
        observation, F.percentile_approx(fare, 0.5, 1000).alias("median")
    )
    train_fare_model(training, zones, split.last_trained).save(model_path)
    scored = materialize(
        price_trips(PipelineModel.load(model_path), split.held_out, zones)
    )

    errors = scored.agg(
        F.avg(F.abs(fare - F.col("predicted_fare"))).alias("mean_absolute_error"),
        F.avg(F.abs(fare - observation.get["median"])).alias(
            "baseline_mean_absolute_error"
        ),
    )
    metrics = errors.first().asDict()
    log.info("fare model stored at %s; held out: %s", model_path, metrics)
    return Evaluation(scored, metrics)


def _categorical_features() -> dict[str, Column]:
    return {
        "platform": F.col("platform"),
        "shared": is_shared(F.col("shared_request_flag")),
        "hour_of_week": F.col("hour")
        + F.when(F.col("day_of_week") >= 5, 24).otherwise(0),
        "pickup_area": F.col("pickup_area"),
        "dropoff_area": F.col("dropoff_area"),
    }
