"""SparkSession setup for the CLI, and configuration helpers that work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT_CONF = "spark.tillhouse.broadcastLimitBytes"
MAX_GROUP_ROWS_CONF = "spark.tillhouse.maxGroupRows"
MERGE_PERIOD_CONF = "spark.tillhouse.mergePeriod"
TASK_INPUT_BYTES_CONF = "spark.tillhouse.taskInputBytes"

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Performance tuning only: these settings do not affect job results.
_TUNING_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_TUNING_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_limit(spark: SparkSession, grows_with_data: bool = True) -> int:
    """Return the broadcast threshold, in bytes, for a table's measured size.

    If automatic broadcast joins are disabled, tables that grow with data volume are not broadcast by default.
    """
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_LIMIT_CONF,
            "-1" if auto_broadcast_disabled and grows_with_data else str(64 << 20),
        )
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a window sorts in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "200000"))


def merge_period(spark: SparkSession) -> str:
    """Return the partition granularity of upserted fact tables: ``day``, or ``month`` for small datasets."""
    period = spark.conf.get(MERGE_PERIOD_CONF, "day")
    if period not in ("month", "day"):
        raise ValueError(f"{MERGE_PERIOD_CONF} must be month or day")
    return period


def shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_parallelism(spark: SparkSession, input_bytes: int) -> None:
    """Scale partition counts with input size to keep tasks small, for the rest of the session.

    Purchase lines take about 15x their Parquet size in memory, so Spark's default splits are too large for sorts and
    aggregations. An explicitly configured split size remains the upper bound, while the minimum split count grows
    with the input. AQE coalesces small shuffle partitions. Set ``TASK_INPUT_BYTES_CONF`` to 0 to disable this
    tuning.
    """
    task_bytes = int(spark.conf.get(TASK_INPUT_BYTES_CONF, str(16 << 20)))
    if task_bytes <= 0 or input_bytes <= task_bytes:
        return
    if spark.conf.get(_MAX_PARTITION_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, str(task_bytes))
    min_splits = int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    if (num_splits := input_bytes // task_bytes) > min_splits:
        spark.conf.set(_MIN_PARTITIONS_CONF, str(num_splits))
    if (num_partitions := 2 * input_bytes // task_bytes) > shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, str(num_partitions))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
