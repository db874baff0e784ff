"""Test helpers for building small input tables and comparing results with the reference SQL."""

import hashlib
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.keys import key_date
from tillhouse.models.staging import stage, deduplicate_transactions
from tillhouse.session import build_session
from tillhouse.sources.files import Files
from tillhouse.sources.inputs import SCHEMAS
from tillhouse.sources.tables import Table, partition_of

RUN_TIME = datetime(2025, 1, 1)

# The header of a CSV export and a typical record.
CSV_HEADER = "User_ID,Product_ID,Category,Price (Rs.),Discount (%),Final_Price(Rs.),Payment_Method,Purchase_Date"
CSV_RECORD = "u1,p1,Books,100.00,10,90.00,UPI,15-03-2024"

# Default row for each table. All values are synthetic.
_DEFAULT_ORDER = {
    "user_id": "u1",
    "product_id": "p1",
    "purchase_date": "15-03-2024",
    "final_price_rs": "90.00",
}
_DEFAULT_LINE = _DEFAULT_ORDER | {
    "category": "Books",
    "price_rs": "100.00",
    "discount": "10.00",
    "payment_method": "UPI",
    "loaded_at": "2024-03-15 10:00",
}
_DEFAULTS = {
    "raw_ecommerce_data": _DEFAULT_LINE,
    "raw_regional_data": _DEFAULT_LINE | {"currency": "EUR"},
    "order_status_events": _DEFAULT_ORDER
    | {
        "order_status": "PENDING",
        "changed_at": "2024-03-15 09:00",
        "loaded_at": "2024-03-15 10:00",
    },
    "regional_status_events": _DEFAULT_ORDER
    | {
        "order_status": "REFUNDED",
        "changed_at": "2024-03-15 09:00",
        "loaded_at": "2024-03-15 10:00",
    },
    "gdpr_deleted_users": {
        "requested_at": "2024-06-01",
        "deleted_reason": "USER_REQUEST",
    },
    "exchange_rates": {
        "currency_from": "USD",
        "currency_to": "GBP",
        "rate": "0.75",
        "effective_date": "2024-01-01",
    },
    "landing_lines": {"arrived_at": "2024-05-01 08:00"},
    "upload_lines": {"arrived_at": "2024-05-02 08:00"},
}
_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a Spark session with task retries and a DST time zone. Results must not depend on the time zone."""
    config = {
        "spark.driver.memory": "4g",
        # Use the C1 JIT compiler and skip checksum files to reduce overhead across thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*,2]", config)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.001."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from per-row overrides of the defaults, parsing strings to the schema's types."""

    def parse_value(field, value):
        parser = _PARSERS.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, (str, int)) else value

    merged_rows = [_DEFAULTS.get(name, {}) | dict(row) for row in rows]
    records = [
        {field.name: parse_value(field, row.get(field.name)) for field in SCHEMAS[name]}
        for row in merged_rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def staged(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return stage(frame(spark, "raw_ecommerce_data", *rows), RUN_TIME)


def make_staged_with_key_date(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return stage(
        frame(spark, "raw_ecommerce_data", *rows), RUN_TIME, extra=[key_date()]
    )


def make_transactions_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return deduplicate_transactions(staged(spark, *rows))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of relative paths to lines, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def write_shop_inputs(directory: Path, *records: str) -> str:
    """Create an input directory with one CSV export and a header-only exchange rates file."""
    rate_header = ",".join(SCHEMAS["exchange_rates"].names)
    return write_files(
        directory,
        {"landing/a.csv": [CSV_HEADER, *records], "exchange_rates.csv": [rate_header]},
    )


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a crash just before the table's commit becomes visible, and assert that the block fails."""
    original_move = Files.move

    def failing_move(files: Files, name: str, target: str) -> None:
        if target.endswith(".json") and files.location().endswith(
            table_name.replace(".", "/")
        ):
            raise InterruptedError("stopped for the test")
        original_move(files, name, target)

    with patch.object(Files, "move", failing_move), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def partitions_opened(table_name: str) -> Iterator[set[str]]:
    """Record which of the table's partitions the block reads, excluding directories the block wrote itself."""
    read_partitions = set()
    written_dirs = set()
    original_read = Table._read
    original_write = Table._write

    def spy_write(table: Table, *dfs: DataFrame) -> dict[str, str]:
        directories = original_write(table, *dfs)
        written_dirs.update(directories.values())
        return directories

    def spy_read(table: Table, schema, directories: Iterable[str]) -> DataFrame:
        if table.path.endswith(table_name.replace(".", "/")):
            read_partitions.update(
                partition_of(directory)[1]
                for directory in set(directories) - written_dirs
            )
        return original_read(table, schema, directories)

    with patch.object(Table, "_read", spy_read), patch.object(
        Table, "_write", spy_write
    ):
        yield read_partitions


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_inputs(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is specified."""
    rows = sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates. Doubles are compared with a rounding tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row}, expected {expected_row}"


@contextmanager
def results_in_background(
    spark: SparkSession, jobs: Mapping[str, Callable], data_dir: str
) -> Iterator[Mapping[str, Future]]:
    """Run jobs in a thread pool and yield their futures. On small tables, a single job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for name, job in jobs.items()
        }
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(
    request: pytest.FixtureRequest, param_name: str, **filters: str
) -> list[str]:
    """Return a parameter's values across the requesting module's selected tests whose parameters match ``filters``."""
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if _is_parametrised_in(item, request.module)
    ]
    return [
        params[param_name]
        for params in param_sets
        if param_name in params and filters.items() <= params.items()
    ]


def _is_parametrised_in(item: pytest.Item, module: object) -> bool:
    return hasattr(item, "callspec") and item.module is module


def _close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
