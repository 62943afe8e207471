"""Time-based holdout split: train on earlier months and evaluate on the latest month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridelake.functions.periods import in_periods
from ridelake.operators.cleaning import clean_trips, valid_trips
from ridelake.operators.tables import count_by_month
from ridelake.period import Period


@dataclass(frozen=True)
class HoldoutSplit:
    """Cleaned training and holdout sets. ``last_trained`` is the last month in the training set."""

    training: DataFrame
    held_out: DataFrame
    last_trained: Period | None


@dataclass(frozen=True)
class Evaluation:
    """The scored holdout set and its evaluation metrics."""

    scored: DataFrame
    metrics: dict[str, float | None]


def hold_out_newest_month(raw: DataFrame) -> HoldoutSplit:
    """Split raw rows into cleaned training and holdout sets, holding out the latest month with valid trips."""
    months = list(count_by_month(valid_trips(raw)))
    training_months = months[:-1]
    holdout_months = months[-1:]
    return HoldoutSplit(
        training=clean_trips(raw.filter(in_periods(training_months))),
        held_out=clean_trips(raw.filter(in_periods(holdout_months))),
        last_trained=training_months[-1] if training_months else None,
    )
