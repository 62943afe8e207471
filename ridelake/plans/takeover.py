"""Migration of a legacy loader's lakes: deduplicate the trips and rebuild each lake's marts."""

from pyspark.sql import DataFrame

from ridelake.layout import CURATED_LAYER, MART_LAYER
from ridelake.operators.takeover import (
    deduplicate_stored_trips,
    build_marts_by_lake,
    build_repair_report,
    unstack_mart,
)
from ridelake.schemas import MARTS, PERIOD_COLUMNS
from ridelake.scratch import IntermediateTables, materialize
from ridelake.session import run_concurrently


def repair_lakes(curated: DataFrame, stored_marts: DataFrame, root: str) -> DataFrame:
    """Write the repaired lakes under ``root`` and report the change in each lake's dashboard totals.

    Trips go to ``ROOT/processed``, partitioned by lake, year and month, and each mart to
    ``ROOT/output/MART``, partitioned by lake. All five tables are fully overwritten, so a lake without
    trips has no mart rows. Cleaning and column derivation are not rerun. The repair is idempotent.
    """
    with IntermediateTables() as intermediates:
        partition_cols = ["lake_id", *PERIOD_COLUMNS]
        trips = intermediates.store(
            deduplicate_stored_trips(curated).hint("rebalance", *partition_cols)
        )
        marts = intermediates.store(build_marts_by_lake(trips))
        report = materialize(build_repair_report(trips, stored_marts, marts))

        def overwrite_mart(name: str) -> None:
            mart = unstack_mart(marts, name).repartition("lake_id")
            mart.write.parquet(
                f"{root}/{MART_LAYER}/{name}", "overwrite", partitionBy="lake_id"
            )

        trips.drop("copies").write.parquet(
            f"{root}/{CURATED_LAYER}", "overwrite", partitionBy=partition_cols
        )
        run_concurrently(curated.sparkSession, overwrite_mart, MARTS)
        return report
