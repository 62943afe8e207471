"""Queries over monthly load requests and the ingest log."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import load_log, requests
from ridelake.sources.ingest_log import parse_log_files
from ridelake.sources.tables import read_table

# Common table expressions for use in a WITH clause.
TIMED_LOG_SQL = "timed_log AS (SELECT *, try_cast(ingested_at AS TIMESTAMP) AS loaded_at FROM ingest_log)"

PUBLISHED_SQL = r"""published AS (
    SELECT try_cast(filename[16:19] AS INT) AS year, try_cast(filename[21:22] AS INT) AS month, filename,
        content_length / 1048576 AS size_mb
    FROM source_files
    WHERE http_status = 200
        AND regexp_full_match(filename, 'fhvhv_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet'))"""


def validate_period_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-entered period request and report whether it was confirmed."""
    return requests.validate_periods(read_table(spark, data_dir, "period_requests"))


VALIDATE_PERIOD_REQUESTS_SQL = r"""
WITH typed AS (
    SELECT *,
        regexp_extract(year_text, '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS y,
        regexp_extract(month_text, '^[ \t]*([+-]?\d+)[ \t]*$', 1) AS m
    FROM period_requests)
SELECT request_id,
    CASE WHEN coalesce(y, '') = '' OR coalesce(m, '') = '' THEN 'NOT_INTEGER'
        WHEN (try_cast(y AS INT) BETWEEN 2021 AND 2026) IS NOT TRUE THEN 'YEAR_OUT_OF_RANGE'
        WHEN (try_cast(m AS INT) BETWEEN 1 AND 12) IS NOT TRUE THEN 'MONTH_OUT_OF_RANGE'
        WHEN make_date(y::INT, m::INT, 1) > requested_at THEN 'FUTURE'
        ELSE 'OK' END AS verdict,
    CASE WHEN verdict = 'OK' THEN y::INT END AS year,
    CASE WHEN verdict = 'OK' THEN m::INT END AS month,
    regexp_full_match(confirm_text, '[ \t]*[sS][ \t]*') IS TRUE AS confirmed
FROM typed"""


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published months that have a valid request, with their download sizes."""
    requested_periods = requests.requested_periods(
        validate_period_requests(spark, data_dir)
    )
    return requests.available_periods(
        requested_periods, read_table(spark, data_dir, "source_files")
    )


AVAILABLE_PERIODS_SQL = f"""
WITH {PUBLISHED_SQL}
SELECT year, month, filename, count(*) AS requests, coalesce(max(p.size_mb), 0) AS size_mb
FROM ({VALIDATE_PERIOD_REQUESTS_SQL}) JOIN published p USING (year, month) GROUP BY ALL"""


def ingest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of load attempts, successes and errors, and the total logged size in GB."""
    return load_log.ingest_kpis(read_table(spark, data_dir, "ingest_log"))


INGEST_KPIS_SQL = """
SELECT count(*) AS entries, count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'ERROR') AS errors,
    coalesce(sum(file_size_mb) FILTER (NOT isnan(file_size_mb)), 0) / 1024 AS total_gb
FROM ingest_log HAVING count(*) > 0"""


def ingest_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load attempts, formatted for display and ranked newest first."""
    return load_log.ingest_report(read_table(spark, data_dir, "ingest_log"))


INGEST_HISTORY_REPORT_SQL = f"""
WITH {TIMED_LOG_SQL}
SELECT filename AS archivo, year AS ano, month AS mes,
    printf('%.1f MB', if(isnan(file_size_mb), NULL, file_size_mb)) AS tamano,
    printf('%.1f s', if(isnan(duration_s), NULL, duration_s)) AS duracion,
    status AS estado, loaded_at AS fecha, rank() OVER (ORDER BY loaded_at DESC NULLS LAST) AS recency_rank
FROM timed_log"""


def ingest_size_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total logged size in MB and the earliest load time per month and status."""
    return load_log.ingest_size_by_period(read_table(spark, data_dir, "ingest_log"))


INGEST_SIZE_BY_PERIOD_SQL = f"""
WITH {TIMED_LOG_SQL}
SELECT printf('%d-%02d', year, month) AS label, status, count(*) AS entries,
    coalesce(sum(file_size_mb) FILTER (NOT isnan(file_size_mb)), 0) AS size_mb,
    min(loaded_at) AS first_loaded_at
FROM timed_log GROUP BY ALL"""


def load_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive load failures per period, with the recovery time if any."""
    return load_log.failure_streaks(read_table(spark, data_dir, "ingest_log"))


LOAD_FAILURE_STREAKS_SQL = f"""
WITH {TIMED_LOG_SQL}
SELECT year, month, min(loaded_at) AS first_error_at, max(loaded_at) AS last_error_at, count(*) AS errors,
    recovered_at
FROM (
    SELECT *, (
        SELECT min(s.loaded_at) FROM timed_log s
        WHERE s.status = 'SUCCESS' AND s.year = e.year AND s.month = e.month AND s.loaded_at >= e.loaded_at
    ) AS recovered_at
    FROM timed_log e WHERE status = 'ERROR' AND loaded_at IS NOT NULL)
GROUP BY ALL"""


def read_ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON and JSON Lines logs from other loaders into a single typed DataFrame."""
    return parse_log_files(read_table(spark, data_dir, "ingest_log_files"))


READ_INGEST_LOG_FILES_SQL = """
WITH items AS (
    SELECT log_path, try_cast(unnest(string_split(log_text, chr(10))) AS JSON) AS e
    FROM ingest_log_files WHERE log_path LIKE '%.jsonl'
    UNION ALL
    SELECT log_path, unnest(json_extract(try_cast(log_text AS JSON), '$[*]'))
    FROM ingest_log_files WHERE log_path NOT LIKE '%.jsonl')
SELECT log_path,
    CASE WHEN json_type(e, 'filename') = 'VARCHAR' THEN e ->> 'filename' END AS filename,
    CASE WHEN json_type(e, 'year') LIKE '%BIGINT' THEN try_cast(e ->> 'year' AS INT) END AS year,
    CASE WHEN json_type(e, 'month') LIKE '%BIGINT' THEN try_cast(e ->> 'month' AS INT) END AS month,
    CASE WHEN json_type(e, 'file_size_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> 'file_size_mb')::DOUBLE END AS file_size_mb,
    CASE WHEN json_type(e, 'duration_s') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (e ->> 'duration_s')::DOUBLE END AS duration_s,
    CASE WHEN json_type(e, 'status') = 'VARCHAR' THEN e ->> 'status' END AS status,
    CASE WHEN json_type(e, 'ingested_at') = 'VARCHAR' THEN e ->> 'ingested_at' END AS ingested_at
FROM items WHERE json_type(e) = 'OBJECT'"""
