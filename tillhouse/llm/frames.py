"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import release_memory
from tillhouse.llm.words import BATCH_BYTES, split_batches, text_slices
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize
from tillhouse.operators.workers import ship_package

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def valid_text(col_name: str = "text") -> Column:
    """Replace invalid byte sequences in the column with U+FFFD, since Arrow requires valid UTF-8."""
    return F.make_valid_utf8(F.col(col_name)).alias(col_name)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and lower the Arrow batch size, unless the session already sets it.

    Each batch is held in several copies, off-heap in the executor and again in the Python worker. Spark's default
    limit suits short rows; with documents it costs an executor hundreds of megabytes per core.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches whose ``text`` column is capped at roughly ``limit`` bytes."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, split_batches(batches, limit))
        release_memory()

    return df.withColumn("text", valid_text()).mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
) -> Callable[[str], Column]:
    """Create a UDF wrapper that takes a text column name and applies ``func`` to slices of about ``limit`` bytes."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, limit)]
        )
        release_memory()
        return results

    return lambda col_name: apply_in_slices(valid_text(col_name))


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[col.alias(name) for name, col in extra_cols.items()]
    )


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, which replace input columns of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_docs``."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return unwrap_rows(
        lookup(
            wrap_rows(docs, doc_id=F.col("doc_id")), excluded_ids, ["doc_id"], "anti"
        )
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row whose text sorts last."""
    non_null_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        non_null_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return non_null_docs
    wrapped = wrap_rows(non_null_docs, doc_id=F.col("doc_id"))
    duplicate_ids = materialize(duplicate_ids)
    max_text_row = F.max(F.struct("row.text", "row"))["row"].alias("row")
    deduplicated = (
        lookup(wrapped, duplicate_ids, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unwrap_rows(
        lookup(wrapped, duplicate_ids, ["doc_id"], "anti").unionByName(deduplicated)
    )


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def compute_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count that bounds the size of each partition and keeps every core busy."""
    return max(
        spark.sparkContext.defaultParallelism, int(total_size // partition_size) + 1
    )
