"""Helpers for constructing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets Spark optimise away the joins and unions that use it."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    if not rows:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=schema.names), schema
    )
