"""Scratch storage and caching for intermediate results that are computed once and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Files

# Hex-encoded hash keys dominate most tables. zstd halves their size; Spark's default codec doesn't compress them.
CODEC = "zstd"

_scoped_folders: ContextVar[list[Files]] = ContextVar("made_in_block")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a scratch directory under the shared directory and return its path.

    It is deleted when the application exits or, unless ``lasting`` is set, when the enclosing ``scratch_scope`` exits.
    """
    path = f"{shared_folder(spark).rstrip('/')}/tillhouse-{uuid4().hex}"
    files = Files(spark, path)
    files.make_temporary()
    if not lasting:
        _scoped_folders.get([]).append(files)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, so streaming jobs don't accumulate them."""
    scratch_dirs: list[Files] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for files in scratch_dirs:
            files.remove_temporary()


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to scratch storage and reading them back, optionally in another session."""
    spark = read_with or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
