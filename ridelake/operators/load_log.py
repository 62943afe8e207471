"""Ingestion metrics and reports derived from the load log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.display import format_measure, convert_size
from ridelake.functions.periods import period_label
from ridelake.functions.text import parse_ingested_at
from ridelake.functions.trips import nan_to_null
from ridelake.operators.skew import running_totals
from ridelake.schemas import PERIOD_COLUMNS

SUCCESS = "SUCCESS"
ERROR = "ERROR"


def with_load_time(log: DataFrame) -> DataFrame:
    """Parse ``ingested_at`` into a ``loaded_at`` timestamp column."""
    return log.withColumn("loaded_at", parse_ingested_at(F.col("ingested_at")))


def outcome_counts() -> list[Column]:
    """Return the ``successes`` and ``errors`` aggregate expressions. Only exact status matches are counted."""
    status = F.col("status")
    return [
        F.count_if(status == SUCCESS).alias("successes"),
        F.count_if(status == ERROR).alias("errors"),
    ]


def ingest_kpis(log: DataFrame) -> DataFrame:
    """Return one row of attempts, successes, errors and GB across all statuses, or no rows for an empty log."""
    total_gb = convert_size(_total_mb(), "GB", given_in="MB").alias("total_gb")
    return log.agg(F.count("*").alias("entries"), *outcome_counts(), total_gb).filter(
        F.col("entries") > 0
    )


def ingest_size_by_period(log: DataFrame) -> DataFrame:
    """Aggregate attempts and MB by month label and status, with the first load time as the chart's sort key."""
    grouped = with_load_time(log).groupBy(*PERIOD_COLUMNS, "status")
    sizes = grouped.agg(
        F.count("*").alias("entries"),
        _total_mb().alias("size_mb"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return sizes.select(
        period_label().alias("label"), "status", "entries", "size_mb", "first_loaded_at"
    )


def ingest_history(log: DataFrame) -> DataFrame:
    """Add ``loaded_at`` and ``recency_rank``, where the latest attempts rank 1 and null timestamps rank last.

    Distinct timestamps are ranked in parallel by range, which avoids a single-partition sort of the log.
    """
    attempts = with_load_time(log)
    counts = attempts.groupBy(F.col("loaded_at").alias("moment")).agg(
        F.count("*").alias("attempts")
    )
    cumulative = running_totals(counts, [], F.desc_nulls_last("moment"), ["attempts"])
    ranks = cumulative.select(
        "moment", (F.col("attempts_before") + 1).alias("recency_rank")
    )
    return attempts.join(ranks, F.col("loaded_at").eqNullSafe(F.col("moment"))).drop(
        "moment"
    )


def ingest_report(log: DataFrame) -> DataFrame:
    """Format the load history's values and column headers for display, most recent first."""
    report = ingest_history(log).select(
        F.col("filename").alias("archivo"),
        F.col("year").alias("ano"),
        F.col("month").alias("mes"),
        format_measure(F.col("file_size_mb"), "megabytes").alias("tamano"),
        format_measure(F.col("duration_s"), "seconds").alias("duracion"),
        F.col("status").alias("estado"),
        F.col("loaded_at").alias("fecha"),
        "recency_rank",
    )
    # Break ties by input partition ID to avoid a skewed sort when many attempts share a rank.
    return (
        report.withColumn("_tie", F.spark_partition_id())
        .orderBy("recency_rank", "_tie")
        .drop("_tie")
    )


def load_status(log: DataFrame) -> DataFrame:
    """Return each month's attempt count, error count and latest status, regardless of arrival order.

    Timestamp ties resolve to ``SUCCESS``. Also supports streaming input, with one state row per month.
    """
    status = F.col("status")
    loaded_at = F.col("loaded_at")
    last_attempt = F.max(F.when(status.isin(SUCCESS, ERROR), loaded_at))
    last_success = F.max(F.when(status == SUCCESS, loaded_at))
    last_status = F.when(last_success == last_attempt, SUCCESS).when(
        last_attempt.isNotNull(), ERROR
    )
    by_month = with_load_time(log).groupBy(*PERIOD_COLUMNS)
    return by_month.agg(
        F.count("*").alias("attempts"),
        F.count_if(status == ERROR).alias("errors"),
        last_status.alias("last_status"),
        last_attempt.alias("last_attempt_at"),
        last_success.alias("last_success_at"),
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed attempts per month, with its recovery time, if any.

    Errors are grouped into streaks by the number of strictly earlier successes (gaps and islands).
    """
    loaded_at = F.col("loaded_at")
    attempts = with_load_time(log).filter(
        loaded_at.isNotNull() & F.col("status").isin(SUCCESS, ERROR)
    )
    counts = attempts.groupBy(*PERIOD_COLUMNS, "loaded_at").agg(*outcome_counts())
    cumulative = running_totals(counts, PERIOD_COLUMNS, loaded_at, ["successes"])
    failed_at = F.when(F.col("errors") > 0, loaded_at)
    streaks = cumulative.groupBy(*PERIOD_COLUMNS, "successes_before").agg(
        F.min(failed_at).alias("first_error_at"),
        F.max(failed_at).alias("last_error_at"),
        F.sum("errors").alias("errors"),
        F.max(F.when(F.col("successes") > 0, loaded_at)).alias("recovered_at"),
    )
    return streaks.filter(F.col("first_error_at").isNotNull()).drop("successes_before")


def _total_mb() -> Column:
    return F.coalesce(F.sum(nan_to_null(F.col("file_size_mb"))), F.lit(0.0))
