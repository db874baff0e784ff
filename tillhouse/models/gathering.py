"""Cluster purchase lines by the output partition of their orders.

With its four hash keys, an order row is three times the shuffle size of its purchase line. The lines are therefore
shuffled first, and the orders are derived from them in the write task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_label, month_label
from tillhouse.functions.keys import unpack_key
from tillhouse.models.staging import (
    deduplicate_packed_lines,
    deduplicate_transactions,
    with_packed_ids,
)
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import HOT_KEY_SAMPLE_FRACTION
from tillhouse.session import max_group_rows, merge_period


def period_label(column: str, period: str) -> Column:
    return {"day": day_label, "month": month_label}[period](column)


def cluster_lines_by_period(lines: DataFrame, period: str) -> DataFrame:
    """Repartition and sort the lines by purchase day or month. Large periods are split across several tasks."""
    label = period_label("purchase_date", period)
    rebalanced = (
        with_packed_ids(lines)
        .withColumn("_period", label)
        .hint("rebalance", "_period")
        .drop("_period")
    )
    return rebalanced.sortWithinPartitions(label).withColumn(
        "transaction_id", unpack_key("transaction_id")
    )


def cluster_transactions_by_period(lines: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_transactions``, clustered by the session's merge period.

    All duplicates of a transaction share a ``key_date``, so one shuffle on that date both clusters and deduplicates
    them. Periods are assigned to tasks based on a sample. If the column is missing, or one transaction's duplicates
    would exceed the per-task row limit, the lines are deduplicated first and clustered afterwards.
    """
    spark = lines.sparkSession
    period = merge_period(spark)
    max_rows = max_group_rows(spark)
    if "key_date" not in lines.columns:
        return cluster_lines_by_period(deduplicate_transactions(lines), period)

    label = period_label("key_date", period).alias("_period")
    sample_counts = (
        lines.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(label, "transaction_id")
        .count()
    )
    estimated_tasks = F.col("count") / (HOT_KEY_SAMPLE_FRACTION * max_rows)
    period_sizes = (
        sample_counts.groupBy("_period")
        .agg(
            F.sum(estimated_tasks).alias("tasks"),
            F.max(estimated_tasks).alias("largest"),
        )
        .collect()
    )
    if any(size.largest > 1 for size in period_sizes):
        return cluster_lines_by_period(deduplicate_transactions(lines), period)

    total_tasks = sum(size.tasks for size in period_sizes)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_tasks), parallelism)
    assignments = []
    cumulative_tasks = 0.0
    for period_value, period_tasks, _ in sorted(period_sizes):
        assignments.append(
            (
                period_value,
                int(num_partitions * cumulative_tasks / total_tasks),
                math.ceil(period_tasks),
            )
        )
        cumulative_tasks += period_tasks
    assignments_df = F.broadcast(
        literal_frame(spark, assignments, "_period string, _first long, _parts long")
    )
    partition_key = F.coalesce(
        F.col("_first") + F.pmod(F.xxhash64("transaction_id"), "_parts"),
        F.xxhash64("_period"),
    )
    joined = (
        with_packed_ids(lines)
        .select("*", label)
        .join(assignments_df, "_period", "left")
    )
    assigned_lines = joined.withColumn(
        "_task", F.pmod(partition_key, num_partitions).cast("int")
    )
    return deduplicate_packed_lines(
        assigned_lines.repartitionById(num_partitions, "_task"), "_task", "key_date"
    )
