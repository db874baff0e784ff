"""Schemas and readers for the input tables. Schemas are always explicit, never inferred."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.session import tune_parallelism
from tillhouse.sources.files import Files
from tillhouse.sources.warehouse import Warehouse

RAW_NAMESPACE = "raw"

PURCHASES = "raw_ecommerce_data"
REGIONAL_PURCHASES = "raw_regional_data"
LANDING_LINES = "landing_lines"
UPLOAD_LINES = "upload_lines"
STATUS_EVENTS = "order_status_events"
REGIONAL_EVENTS = "regional_status_events"
DELETION_REQUESTS = "gdpr_deleted_users"
RATES = "exchange_rates"
MAPPINGS = "value_mappings"

# Locations of the shop's source files, relative to the input directory.
LANDING_FOLDER = "landing"
RATE_FILE = "exchange_rates.csv"

REPLACEMENT = "raw_replacement"

_TEXT = StringType()
_AMOUNT = DecimalType(18, 2)
_MOMENT = TimestampNTZType()

# Purchase line columns as exported by the shop.
EXPORT_COLUMNS: dict[str, DataType] = {
    "user_id": _TEXT,
    "product_id": _TEXT,
    "purchase_date": _TEXT,
    "category": _TEXT,
    "price_rs": _AMOUNT,
    "discount": DecimalType(5, 2),
    "final_price_rs": _AMOUNT,
    "payment_method": _TEXT,
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FILE_LINES_SCHEMA = _build_schema(
    file_name=_TEXT, line_no=LongType(), line_text=_TEXT, arrived_at=_MOMENT
)
_EVENT_ORDER_COLUMNS = {
    "user_id": _TEXT,
    "product_id": _TEXT,
    "purchase_date": _TEXT,
    "final_price_rs": _AMOUNT,
}
_EVENT_CHANGE_COLUMNS = {
    "order_status": _TEXT,
    "new_final_price": _AMOUNT,
    "changed_at": _MOMENT,
    "loaded_at": _MOMENT,
}

SCHEMAS = {
    PURCHASES: _build_schema(**EXPORT_COLUMNS, loaded_at=_MOMENT),
    REGIONAL_PURCHASES: _build_schema(
        **EXPORT_COLUMNS, currency=_TEXT, loaded_at=_MOMENT
    ),
    LANDING_LINES: _FILE_LINES_SCHEMA,
    UPLOAD_LINES: _FILE_LINES_SCHEMA,
    STATUS_EVENTS: _build_schema(
        event_id=LongType(), **_EVENT_ORDER_COLUMNS, **_EVENT_CHANGE_COLUMNS
    ),
    REGIONAL_EVENTS: _build_schema(
        event_id=LongType(),
        **_EVENT_ORDER_COLUMNS,
        currency=_TEXT,
        **_EVENT_CHANGE_COLUMNS,
    ),
    DELETION_REQUESTS: _build_schema(
        request_id=LongType(),
        user_id=_TEXT,
        requested_at=_MOMENT,
        deleted_reason=_TEXT,
        agent_note=_TEXT,
    ),
    RATES: _build_schema(
        currency_from=_TEXT,
        currency_to=_TEXT,
        rate=DecimalType(18, 6),
        effective_date=DateType(),
    ),
    MAPPINGS: _build_schema(field_name=_TEXT, source_value=_TEXT, standard_value=_TEXT),
}


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Files(spark, data_dir).exists(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Reads ``<data_dir>/<name>.parquet`` (file or directory), falling back to the raw warehouse table under ``data_dir``.
    """
    source = Files(spark, f"{data_dir}/{name}.parquet")
    if not source.exists():
        raw_table = Warehouse(spark, data_dir).table(f"{RAW_NAMESPACE}.{name}")
        if not raw_table.exists():
            raise FileNotFoundError(
                f"{data_dir} holds neither {name}.parquet nor the raw table {name}"
            )
        tune_parallelism(spark, raw_table.size(raw_table.folders()))
        return raw_table.read()
    tune_parallelism(spark, Files(spark, data_dir).size(f"{name}.parquet"))
    return spark.read.schema(SCHEMAS[name]).parquet(source.location())


def mark_as_replacement(raw_df: DataFrame) -> DataFrame:
    """Mark a DataFrame as a full refresh of a raw table, so incremental tables don't treat it as an append."""
    return raw_df.withMetadata("loaded_at", {REPLACEMENT: uuid4().hex})


def get_replacement_id(df: DataFrame) -> str | None:
    """Return the ID that ``mark_as_replacement`` assigned to this DataFrame or an upstream one, if any."""
    return df.schema["loaded_at"].metadata.get(REPLACEMENT)


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the input table ``name`` as a stream of Parquet files from ``folder``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**watch_options(files_per_batch))
        .parquet(folder)
    )


def watch_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options. Spark's default ``maxFileAge`` would skip files a week older than the newest."""
    return {
        "maxFilesPerTrigger": str(files_per_batch),
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
    }
