"""Named streaming jobs, each mapped to its source in a data folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.inputs import (
    DELETION_REQUESTS,
    LANDING_FOLDER,
    PURCHASES,
    RATES,
    STATUS_EVENTS,
    read_input,
    stream_input,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import landing, masters, metrics, statuses
from tillhouse.streaming.sinks import Pace

STREAMS = (
    "landing",
    "users",
    "orders",
    "daily_revenue",
    "load_quality",
    "order_status",
    "overdue_pending",
)


def start_stream(
    name: str, warehouse: Warehouse, data_dir: str, config: Pace = Pace()
) -> StreamingQuery:
    """Start or resume one of ``STREAMS``. Its source must be a folder that receives new files."""
    read = partial(read_input, warehouse.spark, data_dir)

    def read_stream(table_name: str) -> DataFrame:
        return stream_input(
            warehouse.spark, f"{data_dir}/{table_name}.parquet", table_name
        )

    launchers: dict[str, Callable[[], StreamingQuery]] = {
        "landing": lambda: landing.watch_landing_folder(
            warehouse, f"{data_dir}/{LANDING_FOLDER}", config
        ),
        "users": lambda: masters.maintain_users(
            warehouse, read_stream(PURCHASES), config
        ),
        "orders": lambda: masters.maintain_orders(
            warehouse,
            read_stream(PURCHASES),
            partial(read, RATES),
            partial(read, DELETION_REQUESTS),
            config,
        ),
        "daily_revenue": lambda: metrics.maintain_daily_revenue(
            warehouse, read_stream(PURCHASES), read(RATES), config
        ),
        "load_quality": lambda: metrics.maintain_load_quality(
            warehouse, read_stream(PURCHASES), config
        ),
        "order_status": lambda: statuses.maintain_order_status(
            warehouse, read_stream(STATUS_EVENTS), config
        ),
        "overdue_pending": lambda: statuses.maintain_overdue_alerts(
            warehouse, read_stream(STATUS_EVENTS), config
        ),
    }
    return launchers[name]()
