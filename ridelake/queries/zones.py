"""Queries that parse and upsert an incoming zone lookup and restate the affected trips."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import maintenance
from ridelake.queries import inputs
from ridelake.queries.inputs import CLEAN_SQL, MISSING_TEXTS_SQL, NAMES_SQL
from ridelake.sources.tables import read_table
from ridelake.sources.zones import parse_zone_lines


def _read_zone_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_csv_lines")


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming CSV lines into typed zone records, each with a validation status."""
    return parse_zone_lines(_read_zone_csv_lines(spark, data_dir)).drop(
        "line_no", "line_text"
    )


_CSV_FIELD = '("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)'
_QUOTED_CSV_FIELD = '^"((?:[^"]|"")*)"([^"].*|)$'

READ_ZONE_CSV_SQL = rf"""
WITH matched AS (
    SELECT regexp_extract(
        line_text, '^{_CSV_FIELD}(?:,{_CSV_FIELD})?(?:,{_CSV_FIELD})?(?:,{_CSV_FIELD})?$',
        ['id', 'b', 'z', 's']) AS m
    FROM zone_csv_lines WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND line_text <> ''),
unquoted AS (
    SELECT [
        if(starts_with(f, '"'),
            replace(regexp_extract(f, '{_QUOTED_CSV_FIELD}', 1), '""', '"') || regexp_extract(f, '{_QUOTED_CSV_FIELD}', 2), f)
        FOR f IN [m.id, m.b, m.z, m.s]] AS texts
    FROM matched),
typed AS (
    SELECT [if(t NOT IN {MISSING_TEXTS_SQL} AND regexp_full_match(texts[1], '\d{{1,18}}'), t, NULL)
        FOR t IN texts] AS v
    FROM unquoted)
SELECT v[1]::BIGINT AS locationid, v[2] AS borough, v[3] AS zone, v[4] AS service_zone,
    CASE WHEN locationid IS NULL THEN 'BAD_LINE'
        WHEN count(*) OVER (PARTITION BY locationid) > 1 THEN 'DUPLICATE_ID' ELSE 'OK' END AS verdict
FROM typed"""


def upsert_zone_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming zones into the stored lookup and return every zone with its change type."""
    return maintenance.upsert_zone_list(
        inputs.create_lake(spark, data_dir), _read_zone_csv_lines(spark, data_dir)
    )


UPSERT_ZONE_LIST_SQL = f"""
WITH {NAMES_SQL}, delivered AS (SELECT * EXCLUDE (verdict) FROM ({READ_ZONE_CSV_SQL}) WHERE verdict = 'OK')
SELECT *, if(locationid IN (SELECT locationid FROM names), 'UPDATED', 'INSERTED') AS change
FROM (FROM delivered EXCEPT FROM names)
UNION ALL
SELECT *, 'UNCHANGED' FROM (FROM delivered INTERSECT FROM names)
UNION ALL
SELECT *, 'UNCHANGED' FROM names ANTI JOIN delivered USING (locationid)"""


def restate_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate with the old zone lookup, upsert the new zones, restate the stored trips and report the changes."""
    lake = inputs.create_curated_lake(spark, data_dir)
    maintenance.upsert_zone_list(lake, _read_zone_csv_lines(spark, data_dir))
    return maintenance.restate_pickup_zones(lake)


RESTATE_PICKUP_ZONES_SQL = f"""
WITH {CLEAN_SQL}, {NAMES_SQL}
SELECT pulocationid, o.zone AS old_zone, o.borough AS old_borough, n.zone AS new_zone,
    n.borough AS new_borough, count(*) AS trips_restated
FROM clean
LEFT JOIN names o ON o.locationid = pulocationid
LEFT JOIN ({UPSERT_ZONE_LIST_SQL}) n ON n.locationid = pulocationid
WHERE o.zone IS DISTINCT FROM n.zone OR o.borough IS DISTINCT FROM n.borough
GROUP BY ALL"""
