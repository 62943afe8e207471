"""Read-only audit that reconciles a lake's stored data with its ledger and load log."""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.functions.periods import path_period
from ridelake.layout import LOG_DOCUMENT, LOG_FOLDER
from ridelake.operators.load_log import SUCCESS
from ridelake.operators.tables import union_by_name
from ridelake.period import Period
from ridelake.plans import curation
from ridelake.schemas import BIGINT, PERIOD, PERIOD_COLUMNS
from ridelake.sources.lake import Lake
from ridelake.sources.listing import list_objects
from ridelake.sources.records import records_to_df
from ridelake.sources.trips import RawTrips

log = logging.getLogger(__name__)

OK = "OK"


@dataclass(frozen=True)
class AuditResult:
    """One audit row per month, and the load log size in bytes (None if there is no log)."""

    months: DataFrame
    log_bytes: int | None


def audit_lake(lake: Lake, published_periods: Iterable[Period] = ()) -> AuditResult:
    """Audit each published or loaded month and report the first matching ``finding``.

    - ``PENDING``: no load has completed.
    - ``LOST``: the raw files are missing.
    - ``UNLOGGED``: the load log has no successful entry.
    - ``INCOMPLETE``: there are fewer curated rows than the ledger recorded.
    - ``OK``: none of the above.
    """
    spark = lake.spark
    ledger_entries = lake.ledger(curation.STAGE).finished
    periods = {*published_periods, *ledger_entries}
    raw_counts = RawTrips(spark, lake.raw, periods).row_counts()
    raw_count_records = (
        period._asdict() | {"raw_rows": raw_counts.get(period, 0)} for period in periods
    )
    raw_files = list_objects(spark, lake.raw).filter(
        F.col("object_key").endswith(".parquet")
    )
    audit_inputs = union_by_name(
        records_to_df(
            spark, raw_count_records, schemas.struct(PERIOD, raw_rows=BIGINT)
        ),
        records_to_df(
            spark,
            map(asdict, ledger_entries.values()),
            schemas.struct(PERIOD, rows_kept=BIGINT),
        ),
        lake.read_curated(periods).select(
            *PERIOD_COLUMNS, F.lit(True).alias("is_trip")
        ),
        lake.read_log().select(*PERIOD_COLUMNS, "status"),
        raw_files.withColumns(path_period(F.concat(F.lit("raw/"), "object_key"))),
    )
    monthly_stats = audit_inputs.groupBy(*PERIOD_COLUMNS).agg(
        F.max("raw_rows").alias("raw_rows"),
        F.max("rows_kept").alias("rows_kept"),
        F.count("is_trip").alias("curated_rows"),
        (F.count_if(F.col("status") == SUCCESS) > 0).alias("logged"),
        F.zeroifnull(F.sum("size_bytes")).alias("raw_bytes"),
    )
    finding = (
        F.when(F.isnull("rows_kept"), "PENDING")
        .when(F.col("raw_rows") == 0, "LOST")
        .when(~F.col("logged"), "UNLOGGED")
        .when(F.col("curated_rows") < F.col("rows_kept"), "INCOMPLETE")
        .otherwise(OK)
    )
    report = monthly_stats.filter(F.isnotnull("raw_rows")).select(
        *PERIOD_COLUMNS,
        "raw_rows",
        "curated_rows",
        "logged",
        finding.alias("finding"),
        "raw_bytes",
    )

    log_bytes = (
        list_objects(spark, lake.root, [LOG_FOLDER, LOG_DOCUMENT])
        .agg(F.sum("size_bytes"))
        .first()[0]
    )
    log.info(
        "load log of %s: %s",
        lake.root,
        "absent" if log_bytes is None else f"{log_bytes} bytes",
    )
    return AuditResult(report, log_bytes)
