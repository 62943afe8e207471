"""Data quality checks for raw and clean trips."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import quality
from ridelake.plans.maintenance import quarantine
from ridelake.queries import inputs
from ridelake.queries.inputs import (
    CLEAN_SQL,
    IDENTITY_SQL,
    NAMES_SQL,
    TRIP_COLUMNS_SQL,
    TRIP_VALUES_SQL,
    TRIPS_SQL,
)
from ridelake.sources.lake import Lake

_JUDGED_SQL = f"""judged AS (
    SELECT *,
        CASE WHEN pickup_datetime IS NULL OR pulocationid IS NULL OR dolocationid IS NULL THEN 'MISSING_KEY'
            WHEN (base_passenger_fare > 0) IS NOT TRUE THEN 'BAD_FARE'
            WHEN (trip_miles > 0) IS NOT TRUE THEN 'BAD_MILES'
            WHEN row_number() OVER (PARTITION BY {TRIP_COLUMNS_SQL}) > 1 THEN 'DUPLICATE' END AS reason
    FROM (SELECT {TRIP_VALUES_SQL} FROM trips_raw))"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the rows remaining, per month."""
    return quality.cleaning_funnel(inputs.raw(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH {_JUDGED_SQL}
SELECT year, month, count(*) AS rows_read, count(*) FILTER (reason = 'MISSING_KEY') AS missing_key,
    count(*) FILTER (reason = 'BAD_FARE') AS bad_fare, count(*) FILTER (reason = 'BAD_MILES') AS bad_miles,
    count(*) FILTER (reason = 'DUPLICATE') AS duplicates, count(*) FILTER (reason IS NULL) AS rows_kept
FROM judged GROUP BY ALL"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected raw rows separately, and return the rejected rows with rejection reasons."""
    return quarantine(inputs.raw(spark, data_dir), Lake.fresh(spark).quarantine)


QUARANTINE_REJECTED_TRIPS_SQL = (
    f"WITH {_JUDGED_SQL} FROM judged WHERE reason IS NOT NULL"
)


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of raw rows that share a deduplication key, with the number of distinct variants in each."""
    return quality.duplicate_trip_groups(inputs.raw(spark, data_dir))


DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT {TRIP_VALUES_SQL}, count(*) AS copies,
    count(DISTINCT (
        dispatching_base_num, trip_time,
        if(isnan(tolls), NULL, tolls), if(isnan(driver_pay), NULL, driver_pay)
    )) AS variants
FROM trips_raw GROUP BY ALL HAVING count(*) > 1"""


def cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips duplicated across monthly files, with the overcounted revenue."""
    return quality.cross_month_duplicates(inputs.raw(spark, data_dir))


CROSS_MONTH_DUPLICATES_SQL = f"""
WITH {TRIPS_SQL}
SELECT {IDENTITY_SQL}, count(*) AS months, min(printf('%d-%02d', year, month)) AS first_period,
    max(printf('%d-%02d', year, month)) AS last_period, max(total_fare) * (count(*) - 1) AS excess_revenue
FROM trips GROUP BY ALL HAVING count(*) > 1"""


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue for pickups outside their source file's month."""
    return quality.out_of_period_trips(inputs.trips(spark, data_dir))


OUT_OF_PERIOD_TRIPS_SQL = f"""
WITH {TRIPS_SQL}
SELECT year, month, year(pickup_datetime)::INT AS pickup_year, month(pickup_datetime)::INT AS pickup_month,
    date_diff('month', pickup_datetime, make_date(year, month, 1))::INT AS months_late,
    count(*) AS trips, sum(total_fare) AS revenue
FROM trips WHERE months_late <> 0 GROUP BY ALL"""


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip location IDs that are missing from the zone lookup or have no zone name."""
    return quality.unmatched_location_ids(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


UNMATCHED_LOCATION_IDS_SQL = f"""
WITH {CLEAN_SQL}, {NAMES_SQL},
uses AS (
    SELECT 'pickup' AS role, pulocationid AS id, year, month FROM clean
    UNION ALL
    SELECT 'dropoff', dolocationid, year, month FROM clean)
SELECT role, id AS locationid, if(names.locationid IS NULL, 'NOT_LISTED', 'NO_NAME') AS problem,
    count(*) AS trips, min(printf('%d-%02d', year, month)) AS first_period,
    max(printf('%d-%02d', year, month)) AS last_period
FROM uses LEFT JOIN names ON names.locationid = id WHERE zone IS NULL GROUP BY ALL"""


def monthly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month fare distribution drift per platform using the Kolmogorov-Smirnov statistic."""
    return quality.monthly_fare_drift(inputs.trips(spark, data_dir))


MONTHLY_FARE_DRIFT_SQL = f"""
WITH {TRIPS_SQL},
pooled AS (
    SELECT platform, make_date(year, month, 1) + to_months(shift) AS compared, base_passenger_fare, shift
    FROM (SELECT *, unnest([0, 1]) AS shift FROM trips)),
shares AS (
    SELECT platform, compared, sum(1 - shift) OVER whole AS n, sum(shift) OVER whole AS m,
        sum(1 - shift) OVER so_far / n - sum(shift) OVER so_far / m AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY platform, compared),
        so_far AS (PARTITION BY platform, compared ORDER BY base_passenger_fare))
SELECT platform, year(compared)::INT AS year, month(compared)::INT AS month, n::BIGINT AS trips,
    m::BIGINT AS previous_trips, max(abs(gap)) AS drift
FROM shares WHERE n > 0 AND m > 0 GROUP BY ALL"""
