"""Overwrite files in parallel on the executors."""

from collections.abc import Iterable, Iterator
from shutil import copyfileobj
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tillhouse.operators.workers import ship_package
from tillhouse.sources.files import Files


def overwrite_files(file_pairs_df: DataFrame) -> None:
    """Overwrite each existing ``target`` file with its ``source``. Both are URIs, as in ``_metadata.file_path``.

    Executors copy with PyArrow. Files that require the session's Hadoop configuration are copied on the driver.
    """
    spark = file_pairs_df.sparkSession
    ship_package(spark)
    repartitioned_df = file_pairs_df.select("source", "target").repartition(
        spark.sparkContext.defaultParallelism
    )
    for source, target in repartitioned_df.mapInArrow(
        _overwrite_batches, repartitioned_df.schema
    ).collect():
        folder, _, name = unquote(source).rpartition("/")
        Files(spark, folder).copy(name, unquote(target))


def _overwrite_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            pa.array(
                [not _try_overwrite(**pair) for pair in batch.to_pylist()], pa.bool_()
            )
        )


def _try_overwrite(source: str, target: str) -> bool:
    """Copy a file if PyArrow can access both paths, and return whether it was copied. The copy is idempotent."""
    try:
        (source_fs, source), (target_fs, target) = FileSystem.from_uri(
            source
        ), FileSystem.from_uri(target)
        path_pairs = [(source, target)]
        # Copy the .crc sidecar too, since Hadoop fails to read a local file on a checksum mismatch.
        if target_fs.get_file_info(_checksum_path(target)).is_file:
            path_pairs.append((_checksum_path(source), _checksum_path(target)))
        if not all(
            source_fs.get_file_info(src).is_file
            and target_fs.get_file_info(dst).is_file
            for src, dst in path_pairs
        ):
            return False
    except (pa.ArrowException, OSError):
        return False
    for src, dst in path_pairs:
        with source_fs.open_input_stream(
            src, None
        ) as reader, target_fs.open_output_stream(dst, None) as writer:
            copyfileobj(reader, writer)
    return True


def _checksum_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.crc"
