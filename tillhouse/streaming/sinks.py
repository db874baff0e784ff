"""Streaming sinks that write to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.changelog import log_upserts
from tillhouse.operators.scratch import scratch_scope
from tillhouse.session import overridden
from tillhouse.sources.tables import Table

# Keys are never evicted, so keep state on disk and checkpoint only its changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and state store settings for a streaming query.

    With an ``interval`` such as '5 minutes' the query keeps running; otherwise it processes available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None


def start(
    df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    config: Pace,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch of new or updated rows. A restart may replay the last batch.

    The checkpoint is stored in the table's folder, so that the two are moved, copied and dropped together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    spark_conf = dict(_ROCKSDB_STATE_STORE_CONF)
    if config.state_partitions:
        spark_conf["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with overridden(df.sparkSession, spark_conf):
        return writer.option("checkpointLocation", f"{table.path}/checkpoint").start()


def start_upserts(
    updates_df: DataFrame, table: Table, key: str, config: Pace
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate, keeping the table's ``current_rows`` in sync with it.

    Each batch contains complete rows, so replaying it is idempotent.
    """
    return start(
        updates_df, table, lambda batch_df, _: log_upserts(table, batch_df, key), config
    )


def compact_batches(table: Table, most: int = 200) -> None:
    """Compact a table's older batches into one once there are at least ``most``, so that it stays quick to open.

    The latest batch is excluded because a restart may replay it. Each row is compacted at most once.
    """
    batch_ids = sorted((key for key in table.folders() if key.isdigit()), key=int)[:-1]
    if len(batch_ids) >= most:
        table.append(
            table.read(batch_ids),
            f"{batch_ids[0]}..{batch_ids[-1]}",
            instead_of=batch_ids,
        )
