"""Queries that build and correct the curated table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas
from ridelake.operators import cleaning, reissues
from ridelake.operators.marts import trip_totals
from ridelake.operators.zones import join_dropoff_zone
from ridelake.period import Period
from ridelake.plans import curation
from ridelake.plans.maintenance import apply_reissues
from ridelake.queries import inputs
from ridelake.queries.inputs import (
    CLEAN_SQL,
    CURATED_SQL,
    ENRICHED_SQL,
    IS_VALID_SQL,
    RAW_MONTHS_SQL,
    TRIP_VALUES_SQL,
)
from ridelake.schemas import BIGINT, INT, PERIOD, PERIOD_COLUMNS, STRING
from ridelake.sources.lake import Lake
from ridelake.sources.records import records_to_df
from ridelake.sources.tables import read_table, table_path
from ridelake.sources.trips import scan_merged

# The months that the publisher's archive covers.
ARCHIVE_PERIODS = Period(2021, 1).through(Period(2026, 3))


def with_stored_totals(months: DataFrame, lake: Lake) -> DataFrame:
    """Add each month's current ``trips`` and ``revenue`` from the curated table, defaulting to 0."""
    totals = trip_totals(lake.read_curated(), *PERIOD_COLUMNS).select(
        *PERIOD_COLUMNS, "trips", "revenue"
    )
    return months.join(totals, list(PERIOD_COLUMNS), "left").withColumns(
        {name: F.zeroifnull(name) for name in ("trips", "revenue")}
    )


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich all raw trips, write them partitioned by month and return the table."""
    return inputs.create_curated_lake(spark, data_dir).read_curated()


CURATE_TRIPS_SQL = f"WITH {CURATED_SQL} FROM curated"


def enrich_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated trips enriched with their drop-off zone and borough."""
    zones = inputs.zones(spark, data_dir)
    return join_dropoff_zone(
        cleaning.curate_trips(inputs.raw(spark, data_dir), zones), zones
    )


ENRICH_DROPOFF_ZONES_SQL = f"WITH {ENRICHED_SQL} FROM enriched"


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every archive month, rerun the backfill once, and report both runs by month."""
    lake = inputs.create_lake(spark, data_dir)
    first_run = curation.backfill(lake, ARCHIVE_PERIODS)
    second_run = curation.backfill(lake, ARCHIVE_PERIODS)
    records = (
        asdict(first) | {"first_status": first.status, "second_status": second.status}
        for first, second in zip(first_run, second_run)
    )
    schema = schemas.struct(
        PERIOD, first_status=STRING, second_status=STRING, rows_read=BIGINT
    )
    report = with_stored_totals(records_to_df(spark, records, schema), lake)
    return report.withColumnRenamed("trips", "rows_kept")


BACKFILL_MONTHS_SQL = f"""
WITH {RAW_MONTHS_SQL},
listed AS (
    SELECT year(day)::INT AS year, month(day)::INT AS month
    FROM generate_series(DATE '2021-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS months(day))
SELECT year, month, if(r.rows_read > 0, 'CURATED', 'ERROR') AS first_status,
    if(r.rows_read > 0, 'SKIPPED', 'ERROR') AS second_status, coalesce(r.rows_read, 0) AS rows_read,
    coalesce(r.rows_kept, 0) AS rows_kept, coalesce(r.revenue, 0) AS revenue
FROM listed LEFT JOIN raw_months r USING (year, month)"""


def backfill_legacy_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate legacy files with string pickup timestamps and report what was written for each month."""
    lake = inputs.create_lake(spark, data_dir)
    results = curation.backfill_legacy(
        lake, read_table(spark, data_dir, "trips_legacy")
    )
    schema = schemas.struct(
        PERIOD, status=STRING, rows_read=BIGINT, bad_times=BIGINT, rows_kept=BIGINT
    )
    trips_by_month = lake.read_curated().groupBy(*PERIOD_COLUMNS)
    pickup_ranges = trips_by_month.agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return records_to_df(spark, map(asdict, results), schema).join(
        pickup_ranges, list(PERIOD_COLUMNS), "left"
    )


BACKFILL_LEGACY_MONTHS_SQL = f"""
WITH candidates AS (
    SELECT year, month, try_cast(pickup_datetime AS TIMESTAMP) AS pickup,
        strftime(pickup, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM pickup_datetime AS is_bad
    FROM (SELECT DISTINCT {TRIP_VALUES_SQL} FROM trips_legacy WHERE {IS_VALID_SQL})),
judged AS (
    SELECT year, month, rows_read, count(*) FILTER (is_bad) AS bad_times, count(is_bad) AS candidates,
        min(pickup) AS earliest, max(pickup) AS latest
    FROM (SELECT year, month, count(*) AS rows_read FROM trips_legacy GROUP BY ALL)
    LEFT JOIN candidates USING (year, month) GROUP BY ALL)
SELECT year, month, if(bad_times > 0, 'ERROR', 'CURATED') AS status, rows_read, bad_times,
    if(bad_times > 0, 0, candidates) AS rows_kept, if(bad_times > 0, NULL, earliest) AS first_pickup,
    if(bad_times > 0, NULL, latest) AS last_pickup
FROM judged"""


def read_drifted_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read original and reissued trips as one uncleaned table, merging their different schemas."""
    paths = (table_path(data_dir, name) for name in ("trips_raw", "trips_reissued"))
    return scan_merged(
        spark, *paths, schema=schemas.struct(schemas.RAW_TRIPS, schemas.REISSUED_TRIPS)
    )


READ_DRIFTED_TRIP_FILES_SQL = "FROM trips_raw UNION ALL BY NAME FROM trips_reissued"

_LATEST_REISSUES_SQL = f"""
revisions AS (SELECT year, month, max(revision) AS revision FROM trips_reissued GROUP BY ALL),
reissued AS (
    SELECT DISTINCT {TRIP_VALUES_SQL}
    FROM trips_reissued JOIN revisions USING (year, month, revision) WHERE {IS_VALID_SQL})"""


def reissue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that the latest reissues would add or remove."""
    reissued = read_table(spark, data_dir, "trips_reissued")
    return reissues.reissue_changes(inputs.raw(spark, data_dir), reissued)


REISSUE_CHANGE_REPORT_SQL = f"""
WITH {CLEAN_SQL}, {_LATEST_REISSUES_SQL}
SELECT *, 'ADDED' AS change FROM (FROM reissued EXCEPT FROM clean)
UNION ALL
SELECT *, 'REMOVED' FROM (FROM clean SEMI JOIN revisions USING (year, month) EXCEPT FROM reissued)"""


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the original trips, apply the latest reissues, and report monthly totals before and after."""
    lake = inputs.create_lake(spark, data_dir)
    counts_before = {
        result.period: result.rows_kept
        for result in curation.require_curated(curation.backfill(lake))
    }
    apply_reissues(lake, read_table(spark, data_dir, "trips_reissued"))
    records = (
        period._asdict()
        | {
            "revision": entry.revision or 0,
            "trips_before": counts_before.get(period, 0),
        }
        for period, entry in lake.ledger(curation.STAGE).finished.items()
    )
    schema = schemas.struct(PERIOD, revision=INT, trips_before=BIGINT)
    report = with_stored_totals(records_to_df(spark, records, schema), lake)
    return report.withColumnsRenamed(
        {"trips": "trips_after", "revenue": "revenue_after"}
    )


REPLACE_REISSUED_MONTHS_SQL = f"""
WITH {RAW_MONTHS_SQL}, {_LATEST_REISSUES_SQL},
replaced AS (
    SELECT year, month, revision, count(pickup_datetime) AS trips,
        coalesce(sum(base_passenger_fare + coalesce(tips, 0)), 0) AS revenue
    FROM revisions LEFT JOIN reissued USING (year, month) GROUP BY ALL)
SELECT year, month, coalesce(n.revision, 0) AS revision, coalesce(o.rows_kept, 0) AS trips_before,
    coalesce(n.trips, o.rows_kept) AS trips_after, coalesce(n.revenue, o.revenue) AS revenue_after
FROM raw_months o FULL JOIN replaced n USING (year, month)"""
