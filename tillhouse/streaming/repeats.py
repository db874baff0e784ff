"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop duplicate rows, however far apart they arrive, comparing the ``key`` columns or all columns by default.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to one task. Deduplicating within each
    Arrow batch first avoids that skew, even if one row makes up most of the input.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key)
