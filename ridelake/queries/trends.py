"""Demand, market share and fare trends by time and location."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import trends
from ridelake.queries import inputs
from ridelake.queries.inputs import CURATED_SQL, TRIPS_SQL
from ridelake.queries.marts import ZONE_MONTH_COUNTS_SQL, zone_month_counts


def monthly_platform_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share, growth and year-to-date revenue per platform and month."""
    return trends.monthly_platform_growth(inputs.trips(spark, data_dir))


MONTHLY_PLATFORM_GROWTH_SQL = f"""
WITH {TRIPS_SQL},
months AS (
    SELECT platform, year, month, count(*) AS trips, sum(total_fare) AS revenue, avg(total_fare) AS avg_fare,
        year * 12 + month AS n
    FROM trips GROUP BY platform, year, month)
SELECT m.* EXCLUDE (n),
    100 * m.trips / (SELECT sum(o.trips) FROM months o WHERE o.n = m.n) AS share_pct,
    m.trips / (SELECT o.trips FROM months o WHERE o.platform = m.platform AND o.n = m.n - 1) AS month_ratio,
    m.trips / (SELECT o.trips FROM months o WHERE o.platform = m.platform AND o.n = m.n - 12) AS year_ratio,
    (SELECT sum(o.revenue) FROM months o WHERE o.platform = m.platform AND o.year = m.year AND o.n <= m.n)
        AS ytd_revenue
FROM months m"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and fare metrics per year, platform, day of week and hour."""
    return trends.weekday_hour_demand(inputs.trips(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {TRIPS_SQL}
SELECT year, platform, day_of_week, hour, count(*) AS trips, avg(total_fare) AS avg_fare,
    sum(total_fare) / sum(trip_miles) AS fare_per_mile,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, platform) AS share_pct
FROM trips GROUP BY year, platform, day_of_week, hour"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over year, platform and pickup borough."""
    return trends.kpi_cube(inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))


KPI_CUBE_SQL = f"""
WITH {CURATED_SQL}
SELECT grouping(year, platform, pickup_borough)::INT AS pooled, year, platform, pickup_borough,
    count(*) AS trips, sum(total_fare) AS revenue, avg(total_fare) AS avg_fare,
    count(*) FILTER (shared_request_flag = 'Y') AS shared_trips,
    count(DISTINCT pulocationid) AS pickup_locations
FROM curated GROUP BY CUBE (year, platform, pickup_borough) HAVING count(*) > 0"""


def zone_tipping_and_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share, tip rates and shared-ride rate per pickup zone and platform."""
    return trends.zone_tipping_and_sharing(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


ZONE_TIPPING_AND_SHARING_SQL = f"""
WITH {CURATED_SQL}
SELECT pickup_zone, platform, count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS market_pct,
    100 * count(*) FILTER (tips > 0) / count(*) AS tipped_pct,
    100 * sum(coalesce(tips, 0)) / sum(base_passenger_fare) AS tip_pct,
    100 * count(*) FILTER (shared_request_flag = 'Y') / count(*) AS shared_pct
FROM curated GROUP BY pickup_zone, platform"""


def zone_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup zones that enter, stay in or leave the top ten between consecutive months."""
    return trends.zone_rank_movement(zone_month_counts(spark, data_dir))


ZONE_RANK_MOVEMENT_SQL = f"""
WITH ranked AS (
    SELECT year * 12 + month - 1 AS n, pickup_zone,
        (rank() OVER (PARTITION BY year, month ORDER BY trips DESC))::INT AS rank
    FROM ({ZONE_MONTH_COUNTS_SQL})),
previous AS (SELECT ranked.n + 1 AS n, pickup_zone, rank AS previous_rank FROM ranked)
SELECT n // 12 AS year, n % 12 + 1 AS month, pickup_zone, rank, previous_rank,
    CASE WHEN rank <= 10 AND previous_rank <= 10 THEN 'STAYED' WHEN rank <= 10 THEN 'ENTERED' ELSE 'LEFT' END
        AS movement
FROM ranked FULL JOIN previous USING (n, pickup_zone)
WHERE pickup_zone IS NOT NULL AND least(rank, previous_rank) <= 10
    AND n IN (SELECT n FROM ranked INTERSECT SELECT n FROM previous)"""


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per platform, flagging anomalies against a same-weekday baseline."""
    return trends.daily_demand_anomalies(inputs.trips(spark, data_dir))


DAILY_DEMAND_ANOMALIES_SQL = f"""
WITH {TRIPS_SQL},
counts AS (
    SELECT platform, pickup_datetime::DATE AS pickup_date, make_date(year, month, 1) AS opens, count(*) AS n
    FROM trips WHERE date_trunc('month', pickup_datetime) = opens GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(opens, last_day(opens), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT opens FROM counts)),
series AS (
    SELECT platform, pickup_date, coalesce(n, 0) AS trips
    FROM (SELECT pickup_date, unnest((SELECT list(DISTINCT platform) FROM counts)) AS platform FROM days)
    LEFT JOIN counts USING (platform, pickup_date)),
judged AS (
    SELECT s.*, (
        SELECT if(count(*) = 4, median(e.trips), NULL) FROM series e
        WHERE e.platform = s.platform AND s.pickup_date - e.pickup_date IN (7, 14, 21, 28)) AS baseline
    FROM series s)
SELECT *,
    CASE WHEN trips > 1.5 * baseline THEN 'HIGH' WHEN trips < 0.5 * baseline THEN 'LOW'
        WHEN baseline IS NOT NULL THEN 'NORMAL' END AS flag
FROM judged"""
