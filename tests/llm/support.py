"""Helpers for building and checking small corpus tables in tests."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.definitions import load_reference_sql
from tillhouse.operators.frames import literal_frame

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "name",
    "count",
    "block",
    "rate",
    "copies",
    "score",
    "toxic",
    "shard",
    "found",
    "_salt",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return literal_frame(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(
    rng: Random,
    num_words: int,
    syllables: Sequence[str] = tuple("ba ke li mo nu ra se ti vo zu".split()),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assert_matches_reference_sql(
    actual: pa.Table, data_dir: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql(query_name)).to_arrow_table()
    assert_same_rows(actual, expected)
