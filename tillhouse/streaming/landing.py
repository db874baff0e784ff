"""Streaming ingestion of CSV exports from the landing folder."""

import logging
import time
from collections.abc import Callable
from functools import partial
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup
from tillhouse.operators.routing import Destination, route_rows
from tillhouse.operators.scratch import cached
from tillhouse.sources.exports import audit_files, audit_report, parse_records
from tillhouse.sources.inputs import PURCHASES, SCHEMAS, watch_options
from tillhouse.sources.landing import REJECTED_COLUMNS, rejected_text
from tillhouse.sources.text_files import (
    copy_unreadable,
    read_csv_lines,
    add_line_numbers,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import Pace, compact_batches, start

log = logging.getLogger(__name__)

STREAMED_RAW_TABLE = "live.raw_ecommerce_data"
STREAMED_REJECTS_TABLE = "live.rejected_lines"
STREAMED_FILES_TABLE = "live.landed_files"


def watch_landing_folder(
    warehouse: Warehouse,
    landing_dir: str,
    config: Pace = Pace(),
    deliveries_df: DataFrame | None = None,
    files_per_batch: int = 1000,
    poll_seconds: float = 30,
) -> StreamingQuery:
    """Append the records of each new CSV file to the raw table exactly once. Files must arrive atomically.

    A file's load time is the latest ``arrived_at`` for its ``file_name`` in the delivery log ``deliveries_df``,
    falling back to its modification time in UTC. Files whose names Spark cannot read are polled for at startup and
    then every ``poll_seconds``, and are read from copies in the raw table's folder.
    """
    raw, rejects, audit = map(
        warehouse.table,
        (STREAMED_RAW_TABLE, STREAMED_REJECTS_TABLE, STREAMED_FILES_TABLE),
    )
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modified_at").cast("timestamp_ntz")
    )

    def with_load_time(df: DataFrame) -> DataFrame:
        if deliveries_df is None:
            return df.withColumn("loaded_at", modified_at)
        arrivals_df = deliveries_df.groupBy("file_name").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        return lookup(df, arrivals_df, ["file_name"]).withColumn(
            "loaded_at", F.coalesce("arrived_at", modified_at)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = add_line_numbers(batch_df)
        with cached(audit_files(lines_df)) as files_df:
            audit.append(audit_report(files_df), str(batch_id))
            route_rows(
                with_load_time(parse_records(lines_df, files_df)).withColumn(
                    "line_text", rejected_text()
                ),
                F.col("reason").isNotNull(),
                good=Destination(raw, [*SCHEMAS[PURCHASES].names, "file_name"]),
                bad=Destination(rejects, REJECTED_COLUMNS),
                batch=str(batch_id),
            )
        for table in (raw, rejects, audit):
            compact_batches(table)

    spark = warehouse.spark
    copies_dir = f"{raw.path}/readable_copies"
    sync_copies = partial(copy_unreadable, spark, landing_dir, copies_dir)
    sync_copies()
    stream_df = read_csv_lines(
        lambda: spark.readStream.options(**watch_options(files_per_batch)),
        landing_dir,
        copies_dir,
    )
    query = start(stream_df, raw, process_batch, config)
    if config.interval:
        Thread(
            target=_poll_while_active,
            args=(query, sync_copies, poll_seconds),
            daemon=True,
        ).start()
    return query


def _poll_while_active(
    query: StreamingQuery, sweep: Callable[[], None], seconds: float
) -> None:
    while query.isActive:
        try:
            sweep()
        except (OSError, Py4JJavaError):
            log.exception(
                "could not copy a landed file; trying again in %s seconds", seconds
            )
        time.sleep(seconds)
