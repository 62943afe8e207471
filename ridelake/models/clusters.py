"""Cluster pickup locations by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.errors import RidelakeError
from ridelake.scratch import materialize

_HOURS = range(24)
_PROFILES_PER_TASK = 100_000
_NUM_ATTEMPTS = 20


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup location's ``trips`` count and ``profile``: 24 hourly shares that sum to 1."""
    hourly_counts = trips.groupBy("pulocationid", "hour").count()
    shares = (
        F.sum(F.when(F.col("hour") == n, F.col("count")).otherwise(0)) / F.sum("count")
        for n in _HOURS
    )
    return hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trips"), F.array(*shares).alias("profile")
    )


def zone_demand_clusters(trips: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Assign locations to ``k`` non-empty clusters by running k-means on their hourly profiles.

    Fewer clusters are returned only if there are fewer than ``k`` distinct profiles. Clusters are numbered
    from 0 by minimum location ID, and ``distance`` is the Euclidean distance from a profile to its centroid.
    """
    profiles = materialize(hourly_profiles(trips))
    n_profiles, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if n_distinct < 2:
        return profiles.drop("profile").withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )

    # Centroid initialisation depends on partitioning and row order, so derive both from the data alone.
    repartitioned = profiles.repartition(
        n_profiles // _PROFILES_PER_TASK + 2, "pulocationid"
    )
    points = repartitioned.sortWithinPartitions("pulocationid").withColumn(
        "features", array_to_vector("profile")
    )

    # K-means can leave a cluster empty or fail to converge. Retry with a different seed if it does.
    kmeans = KMeans(
        k=min(k, n_distinct), initSteps=k, maxIter=500, tol=1e-9, solver="row"
    )
    for attempt in range(_NUM_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        assignments = model.transform(points)
        min_location_ids = (
            assignments.groupBy("prediction")
            .agg(F.min("pulocationid").alias("lowest"))
            .collect()
        )
        if (
            len(min_location_ids) == kmeans.getK()
            and model.summary.numIter < kmeans.getMaxIter()
        ):
            break
    else:
        raise RidelakeError(
            f"k-means did not settle on full clusters in any of {_NUM_ATTEMPTS} attempts"
        )

    cluster_order = [
        row.prediction for row in sorted(min_location_ids, key=lambda row: row.lowest)
    ]
    centroid = F.lit([centroid.tolist() for centroid in model.clusterCenters()])[
        F.col("prediction")
    ]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: F.pow(share - mean, 2)
    )
    return assignments.select(
        "pulocationid",
        "trips",
        (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1)
        .cast("int")
        .alias("cluster"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
