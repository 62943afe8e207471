"""Feature engineering for trips: distance terms and categorical features such as ``platform=Uber``.

Null is treated as its own category, and categories unseen in training are ignored when scoring. Distance is
modelled as a smooth curve that extrapolates beyond the longest training trips. Trips with the same
categorical values and distance bucket are aggregated into one weighted training row.
"""

import sys

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.cleaning import with_derived_columns
from ridelake.operators.zones import join_zones

# Each distance term is log(miles + offset). The combined curve is flat for short trips,
# whose cost is mostly fixed, and approaches a power law for long trips.
_DISTANCE_OFFSETS = {"short_distance": 1.0, "long_distance": 4.0}


def with_trip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply ``with_derived_columns`` and add the pickup borough and the pickup and dropoff service areas."""
    with_pickup_zone = join_zones(
        with_derived_columns(trips),
        zones,
        "pulocationid",
        borough="pickup_borough",
        service_zone="pickup_area",
    )
    return join_zones(
        with_pickup_zone, zones, "dolocationid", service_zone="dropoff_area"
    )


def clip_infinity(value: Column) -> Column:
    """Clip positive infinity to the largest finite double."""
    return F.least(value, F.lit(sys.float_info.max))


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the bucket index of a positive value on an unbounded log scale."""
    return F.floor(F.log2(clip_infinity(value)) * buckets_per_doubling)


def with_model_inputs(trips: DataFrame, categoricals: dict[str, Column]) -> DataFrame:
    """Add the input columns for ``feature_stages``: the categorical tokens in ``traits`` and the distance terms."""
    return trips.withColumns(
        {"traits": _to_feature_tokens(categoricals), **_distance_terms()}
    )


def aggregate_training_rows(
    trips: DataFrame,
    categoricals: dict[str, Column],
    *extra_keys: Column,
    **aggregates: Column
) -> DataFrame:
    """Return model inputs and ``aggregates`` grouped by categorical values, distance bucket and ``extra_keys``."""
    keys = (value.alias(name) for name, value in categoricals.items())
    means = {name: F.avg(term) for name, term in _distance_terms().items()}
    grouped = trips.groupBy(*keys, log_bucket(F.col("trip_miles"), 2), *extra_keys)
    aggregated = grouped.agg(
        *(value.alias(name) for name, value in (means | aggregates).items())
    )
    return aggregated.select(
        _to_feature_tokens({name: F.col(name) for name in categoricals}).alias(
            "traits"
        ),
        *means,
        *aggregates
    )


def feature_stages() -> list[Estimator | Transformer]:
    """Return stages that one-hot encode ``traits`` and assemble them with the distance terms into ``features``."""
    one_hot = CountVectorizer(
        inputCol="traits", outputCol="one_hot", binary=True, vocabSize=2**31 - 1
    )
    return [
        one_hot,
        VectorAssembler(
            inputCols=["one_hot", *_DISTANCE_OFFSETS], outputCol="features"
        ),
    ]


def _to_feature_tokens(categoricals: dict[str, Column]) -> Column:
    """Encode categorical values as an array of ``name=value`` tokens. A null value yields just the name."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in categoricals.items()
        )
    )


def _distance_terms() -> dict[str, Column]:
    return {
        name: F.log(clip_infinity(F.col("trip_miles")) + offset)
        for name, offset in _DISTANCE_OFFSETS.items()
    }
