"""Data lake audit queries based on the object listing."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import inventory
from ridelake.queries.loads import PUBLISHED_SQL
from ridelake.sources.tables import read_table

_MONTH_OBJECTS_SQL = r"""month_objects AS (
    SELECT size_bytes, part.layer, try_cast(part.y AS INT) AS year, try_cast(part.m AS INT) AS month,
        part.rest,
        part.layer = 'raw' AND part.rest = 'fhvhv_tripdata_' || part.y || '-' || part.m || '.parquet'
            AS is_raw_file
    FROM (
        SELECT size_bytes, regexp_extract(
            object_key, '(?s)^(raw|processed)/year=(\d{4})/month=(0[1-9]|1[0-2])/(.*)',
            ['layer', 'y', 'm', 'rest']) AS part
        FROM lake_objects)
    WHERE part.layer <> '')"""


def _read_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects")


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw file and curated objects for each month, along with the ingest log size."""
    return inventory.lake_inventory(_read_lake_objects(spark, data_dir))


LAKE_INVENTORY_SQL = f"""
WITH {_MONTH_OBJECTS_SQL}
SELECT year, month, bool_or(is_raw_file) AS raw_present,
    max(size_bytes) FILTER (is_raw_file) / 1048576 AS raw_mb,
    count(*) FILTER (layer = 'processed') AS curated_objects,
    coalesce(sum(size_bytes) FILTER (layer = 'processed'), 0) / 1048576 AS curated_mb,
    (SELECT l.size_bytes / 1048576 FROM lake_objects l WHERE object_key = 'metadata/ingesta_log.json')
        AS log_mb
FROM month_objects GROUP BY year, month"""


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published months that still need to be landed or curated."""
    return inventory.pending_periods(
        read_table(spark, data_dir, "source_files"), _read_lake_objects(spark, data_dir)
    )


PENDING_PERIODS_SQL = f"""
WITH {PUBLISHED_SQL},
folders AS (SELECT *, printf('/year=%04d/month=%02d/', year, month) AS folder FROM published)
FROM (
    SELECT year, month, 'raw' || folder || filename AS raw_key,
        NOT EXISTS (FROM lake_objects WHERE object_key = 'raw' || folder || f.filename) AS needs_landing,
        NOT EXISTS (FROM lake_objects WHERE starts_with(object_key, 'processed' || folder)) AS needs_curation
    FROM folders f)
WHERE needs_landing OR needs_curation"""


def reconcile_log_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingest log with the stored raw files for each month."""
    ingest_log = read_table(spark, data_dir, "ingest_log")
    return inventory.reconcile_log_with_lake(
        ingest_log, _read_lake_objects(spark, data_dir)
    )


RECONCILE_LOG_WITH_LAKE_SQL = f"""
WITH {_MONTH_OBJECTS_SQL}
SELECT year, month, count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'ERROR') AS errors, bool_or(is_raw_file) AS raw_present,
    CASE WHEN raw_present THEN if(successes > 0, 'OK', 'UNLOGGED')
        ELSE if(successes > 0, 'LOST', 'NEVER_LOADED') END AS finding
FROM (
    SELECT year, month, status, false AS is_raw_file FROM ingest_log
    UNION ALL
    SELECT year, month, NULL, true FROM month_objects WHERE is_raw_file)
GROUP BY year, month"""


def chunk_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each curated month for gaps in chunk numbering and empty chunk files."""
    return inventory.chunk_gap_audit(_read_lake_objects(spark, data_dir))


CHUNK_GAP_AUDIT_SQL = rf"""
WITH {_MONTH_OBJECTS_SQL}
SELECT year, month, count(DISTINCT n) AS chunks, coalesce(max(n) + 1, 0) - chunks AS missing_chunks,
    count(n) FILTER (size_bytes = 0) AS empty_chunks, count(*) - count(n) AS other_objects,
    chunks = 0 OR missing_chunks > 0 OR empty_chunks > 0 AS suspect
FROM (
    SELECT *, try_cast(regexp_extract(rest, '^chunk_(\d{{2,18}})\.parquet$', 1) AS BIGINT) AS n
    FROM month_objects WHERE layer = 'processed')
GROUP BY year, month"""


def superseded_mart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale mart files from earlier runs, each with the file that supersedes it."""
    return inventory.superseded_mart_files(_read_lake_objects(spark, data_dir))


SUPERSEDED_MART_FILES_SQL = """
SELECT *, split_part(object_key, '/', 2) AS mart,
    first_value(object_key) OVER (PARTITION BY mart ORDER BY last_modified DESC, object_key DESC)
        AS current_key
FROM lake_objects
WHERE object_key LIKE 'output/%/%.parquet'
    AND mart IN ('platform_by_year', 'demand_by_hour', 'borough_stats', 'top_zones_by_month')
QUALIFY object_key <> current_key"""
