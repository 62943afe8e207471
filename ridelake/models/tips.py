"""Binary classifier that predicts whether a trip is tipped."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.trips import is_shared
from ridelake.models.features import (
    feature_stages,
    aggregate_training_rows,
    with_trip_features,
    with_model_inputs,
)
from ridelake.models.holdout import Evaluation, hold_out_newest_month
from ridelake.scratch import materialize

log = logging.getLogger(__name__)


def train_tip_model(trips: DataFrame, zones: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on cleaned trips with non-null tips. Return None if there are none."""
    labeled_trips = with_trip_features(trips.filter(F.col("tips").isNotNull()), zones)
    tipped = F.col("tips") > 0
    counts = aggregate_training_rows(
        labeled_trips,
        _categorical_features(),
        yes=F.count_if(tipped),
        no=F.count_if(~tipped),
    )
    weighted_labels = F.stack(F.lit(2), F.lit(1.0), "yes", F.lit(0.0), "no").alias(
        "label", "weight"
    )
    training_data = materialize(
        counts.select("*", weighted_labels).filter(F.col("weight") > 0)
    )
    if training_data.isEmpty():
        return None
    classifier = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-4
    )
    return Pipeline(stages=[*feature_stages(), classifier]).fit(training_data)


def score_trips(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to cleaned trips. The ``tips`` column is not used as a feature."""
    scored = model.transform(
        with_model_inputs(with_trip_features(trips, zones), _categorical_features())
    )
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def evaluate_tip_model(raw: DataFrame, zones: DataFrame, model_path: str) -> Evaluation:
    """Train on all but the latest month, save the model to a new path and score the holdout month.

    Metrics cover holdout trips with non-null tips: ROC AUC, plus the observed tip rate and mean predicted
    probability as a calibration check.
    """
    split = hold_out_newest_month(raw)
    holdout = split.held_out.withColumn("tipped", F.col("tips") > 0)
    model = train_tip_model(split.training, zones)
    if model is None:
        return Evaluation(
            holdout.withColumn("tip_probability", F.lit(None).cast("double")), {}
        )

    model.save(model_path)
    scored = materialize(score_trips(PipelineModel.load(model_path), holdout, zones))

    labeled = scored.select(
        F.col("tipped").cast("double").alias("label"), "tip_probability"
    ).dropna()
    tipped_share, mean_probability = labeled.agg(
        F.avg("label"), F.avg("tip_probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="tip_probability")
    metrics = {
        "area_under_roc": (
            None if tipped_share in (None, 0.0, 1.0) else evaluator.evaluate(labeled)
        ),
        "tipped_share": tipped_share,
        "mean_probability": mean_probability,
    }
    log.info("tip model stored at %s; held out: %s", model_path, metrics)
    return Evaluation(scored, metrics)


def _categorical_features() -> dict[str, Column]:
    return {
        "platform": F.col("platform"),
        "shared": is_shared(F.col("shared_request_flag")),
        "two_hours": F.floor(F.col("hour") / 2),
        "pickup_borough": F.col("pickup_borough"),
        "pickup_area": F.col("pickup_area"),
        "dropoff_area": F.col("dropoff_area"),
    }
