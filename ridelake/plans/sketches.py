"""Persisted monthly sketches for estimating distinct routes over any month range without scanning trips."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from ridelake import schemas
from ridelake.operators import sketches
from ridelake.operators.tables import repartition_by_month
from ridelake.sources.lake import Lake
from ridelake.sources.monthly import overwrite_months, scan_months

_SKETCH_SCHEMA = schemas.struct(
    schemas.PERIOD, platform=schemas.STRING, trips=schemas.BIGINT, sketch=BinaryType()
)


def store_route_sketches(lake: Lake, trips: DataFrame) -> None:
    """Build route sketches from complete months of clean trips and overwrite only those partitions."""
    overwrite_months(
        repartition_by_month(sketches.route_sketches(trips)), lake.route_sketches
    )


def distinct_routes(lake: Lake) -> DataFrame:
    """Return each platform's trip count and estimated distinct routes per month, per year and overall."""
    return sketches.distinct_routes(
        scan_months(lake.spark, lake.route_sketches, _SKETCH_SCHEMA)
    )
