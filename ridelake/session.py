"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

import math
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same stages for every month, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE sizes shuffle partitions and output files, and splits partitions for skewed join keys and months.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Tune GC for batch throughput rather than short pause times.
_JVM_GC_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:InitialRAMPercentage=6"
# Without its native library, Hadoop spawns a chmod process for every local file and folder that it creates.
_JVM_VFORK_OPTION = (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the library's jobs.

    Without ``local_cores``, the master and resource settings come from ``spark-submit``. With it, the session
    runs in local mode with 1 GB per core. Partitions are then sized so that small inputs still use all cores
    and the tasks for a large month fit in memory.
    """
    options = dict(_SETTINGS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": f"{max(local_cores, 2)}g",
            "spark.driver.defaultJavaOptions": _JVM_GC_OPTIONS + _JVM_VFORK_OPTION,
            # Every aggregation and sort allocates a full memory page up front, regardless of row count.
            "spark.buffer.pageSize": "2m",
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.files.maxPartitionBytes": "32m",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                max(local_cores, 24)
            ),
        }
    options.update(settings or {})
    return SparkSession.builder.appName("ridelake").config(map=options).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply config overrides without affecting the caller's jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def clone_session_for_input_size(
    spark: SparkSession, input_bytes: int, task_bytes: int
) -> SparkSession:
    """Clone the session so that each task processes about ``task_bytes`` of input, before and after a shuffle.

    Smaller partition sizes and higher shuffle partition counts already set on the session are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_tasks = math.ceil(input_bytes / task_bytes)
    sizes = {
        key: min(parse_bytes(spark.conf.get(key)), task_bytes)
        for key in _PARTITION_SIZE_KEYS
    }
    counts = {
        key: max(int(count), num_tasks)
        for key in _SHUFFLE_PARTITION_KEYS
        if (count := spark.conf.get(key))
    }
    return clone_session(spark, sizes | counts)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelize compute-heavy steps with few input rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the auto-broadcast threshold, so that joining to it needs no shuffle."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 16,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
