"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed run loses the table, and a merge cannot read
the table that it replaces. Here Spark writes every change to a new folder, and a small versioned JSON manifest
then lists the folders that make up the table. Until the manifest is committed, readers see the previous version.
Writes never modify or delete existing files. A table supports one writer at a time; if two overlap, the second
to commit fails. Only this class needs to change to use a transactional table format.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import empty_frame
from tillhouse.operators.scratch import CODEC
from tillhouse.sources.files import Files

# Manifest key for the data written by the latest overwrite of an unpartitioned table.
UNPARTITIONED_KEY = "all"
# Each append to a partition adds one segment. The partition is compacted once it has this many.
MOST_PIECES = 32


class Partition(NamedTuple):
    """A partition spec: ``name`` is the partition column and ``label`` the non-null string expression for its value.

    Rows are rebalanced by partition value before writing, which coalesces small partitions into few files and splits
    large ones across tasks. Disable ``rebalance`` when a write touches too few partitions to justify the shuffle.
    """

    name: str
    label: Column
    rebalance: bool = True

    def gathered(self) -> "Partition":
        """Return this spec with rebalancing disabled, for rows already clustered by partition value."""
        return self._replace(rebalance=False)


class _TableState(NamedTuple):
    version: int
    schema: dict
    folders: dict[str, str]
    properties: dict


def _generate_data_path() -> str:
    return f"data/{uuid4().hex}"


def _get_version_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def partition_of(folder: str) -> tuple[str, str]:
    """Parse the partition column and value from one of a partitioned table's ``folders``."""
    name, _, value = folder.rpartition("/")[2].partition("=")
    return name, unquote(value)


def belongs_to_partition(segment: str, folder: str) -> bool:
    """Return whether an entry of ``folders`` is a partition segment rather than a batch or the whole table."""
    return partition_of(folder)[1] in (segment, segment.rpartition("+")[0] or segment)


class Table:
    """A versioned Parquet table. Extra keyword arguments to the write methods are saved as table properties."""

    def __init__(
        self, spark: SparkSession, path: str, partition: Partition | None = None
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._files = Files(spark, path)
        self._known = _TableState(0, {}, {}, {})

    def gathered(self) -> "Table":
        """Return this partitioned table with rebalancing disabled, for rows already clustered by partition value."""
        return Table(self.spark, self.path, self.partition.gathered())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._state().version > 0

    def properties(self) -> dict:
        """Return the table properties. Each persists until a later write overwrites it."""
        return dict(self._state().properties)

    def moment(self, name: str) -> datetime | None:
        """Return a timestamp property as a datetime, or None if it is unset."""
        value = self.properties().get(name)
        return datetime.fromisoformat(value) if value else None

    def folders(self) -> dict[str, str]:
        """Map each partition segment or appended batch to its current folder, relative to ``path``."""
        return dict(self._state().folders)

    def size(self, segments: Iterable[str]) -> int:
        """Return the total size in bytes of the given partition segments or batches."""
        folders = self.folders()
        return sum(self._files.size(folders[segment]) for segment in segments)

    def pieces(self, partitions: Iterable[str]) -> set[str]:
        """Return the segments (keys of ``folders``) that make up the given partitions or batches."""
        selected = set(partitions)
        return {
            key
            for key, folder in self.folders().items()
            if {key, partition_of(folder)[1]} & selected
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later writes don't affect the result."""
        return self.read_pieces(None if partitions is None else self.pieces(partitions))

    def read_pieces(self, segments: Iterable[str] | None) -> DataFrame:
        state = self._state()
        if not state.version:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        selected = state.folders if segments is None else segments
        return self._read(
            StructType.fromJson(state.schema),
            [state.folders[segment] for segment in selected],
        )

    def place_of_row(self) -> Column:
        """Return each row's location, for ``pieces_at``. Only valid directly on ``read`` of a partitioned table."""
        write_dir = F.regexp_extract(
            "_metadata.file_path", "/(data/[^/]+)/[^/]+/[^/]+$", 1
        )
        return F.struct(write_dir.alias("write"), self.partition.label.alias("label"))

    def pieces_at(self, locations: Collection[tuple[str, str]]) -> set[str]:
        folders = self.folders().items()
        return {
            key
            for key, folder in folders
            if (folder.rpartition("/")[0], partition_of(folder)[1]) in locations
        }

    def read_or_empty(
        self, schema: StructType, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table doesn't exist yet."""
        return (
            self.read(partitions) if self.exists() else empty_frame(self.spark, schema)
        )

    def replace(
        self,
        df: DataFrame,
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
        **properties,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data as written.

        ``pre_commit_hook`` receives the written data before the commit. If it raises, the table is unchanged.
        """
        state = self._state()
        new_folders = self._write(df)
        written_df = self._read(df.schema, new_folders.values())
        if pre_commit_hook:
            pre_commit_hook(written_df)
        self._publish(state, df.schema, new_folders, properties)
        return written_df

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        carried_over: DataFrame | None = None,
        **properties,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and ``carried_over``. ``df`` may also create new partitions."""
        self._require_partitioning()
        state = self._state()
        new_folders = self._write(df, carried_over)
        retained = {
            key: folder
            for key, folder in state.folders.items()
            if partition_of(folder)[1] not in partitions
        }
        if conflicts := sorted(
            {*map(partition_of, retained.values())}
            & {*map(partition_of, new_folders.values())}
        ):
            raise ValueError(
                f"rows fall into stored partitions that are not being replaced: {conflicts}"
            )
        self._publish(state, df.schema, retained | new_folders, properties)

    def add(
        self,
        df: DataFrame,
        instead_of: Collection[str] = (),
        carried_over: DataFrame | None = None,
        **properties,
    ) -> DataFrame:
        """Append ``df`` as new partition segments, replacing those in ``instead_of``, and return the written rows.

        ``carried_over`` holds rows to retain from the replaced segments. They are already clustered by partition,
        so they skip the shuffle that rebalances ``df``.
        """
        self._require_partitioning()
        state = self._state()
        new_folders = self._write(df, carried_over)
        folders = {
            key: folder
            for key, folder in state.folders.items()
            if key not in instead_of
        }
        for value, folder in new_folders.items():
            folders[f"{value}+{state.version}" if value in folders else value] = folder
        self._publish(state, df.schema, folders, properties)
        segment_counts = Counter(partition_of(folder)[1] for folder in folders.values())
        if partitions_to_compact := [
            value for value, count in segment_counts.items() if count >= MOST_PIECES
        ]:
            rebalanced_table = Table(
                self.spark, self.path, self.partition._replace(rebalance=True)
            )
            rebalanced_table.replace_partitions(
                self.read(partitions_to_compact), partitions_to_compact
            )
        return self._read(df.schema, new_folders.values())

    def append(
        self, df: DataFrame, batch: str, instead_of: Collection[str] = (), **properties
    ) -> None:
        """Idempotently append a named batch to an unpartitioned table, replacing any batches in ``instead_of``."""
        state = self._state()
        if batch not in state.folders:
            retained = {
                key: folder
                for key, folder in state.folders.items()
                if key not in instead_of
            }
            self._publish(
                state,
                df.schema,
                retained | {batch: self._write(df)[UNPARTITIONED_KEY]},
                properties,
            )

    def record(self, **properties) -> None:
        """Set properties on an existing table without changing its data."""
        state = self._state()
        self._publish(
            state, StructType.fromJson(state.schema), state.folders, properties
        )

    def take_over(
        self, folder: str, schema: StructType, batch: str | None = None
    ) -> None:
        """Commit a folder just written by the running job, either as an appended batch or as the whole table.

        A folder under ``new_path`` stays in place, since object stores rename by copying. Any other is moved in.
        A folder that doesn't exist, because no rows were written to it, is treated as empty.
        """
        state = self._state()
        if batch in state.folders:
            return
        self._files.make_folder(folder)
        target = folder.removeprefix(f"{self.path}/")
        if target == folder:
            target = _generate_data_path()
            self._files.make_folder("data")
            self._files.move(folder, target)
        self._publish(
            state,
            schema,
            state.folders | {batch: target} if batch else {UNPARTITIONED_KEY: target},
            {},
        )

    def new_path(self) -> str:
        """Return an unused path inside the table, for staging data to commit with ``take_over``."""
        return f"{self.path}/{_generate_data_path()}"

    def superseded_paths(self) -> list[str]:
        """List the paths orphaned by old versions and failed runs, for the storage retention job to delete.

        Call this only while the table isn't being written: a write in progress looks like a failed one.
        """
        active_folders = set(self.folders().values())
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        candidates = [
            f"versions/{name}" for name in self._files.names("versions/*.json")[:-1]
        ]
        for write_dir in (f"data/{name}" for name in self._files.names("data/*")):
            partition_dirs = (
                self._files.names(f"{write_dir}/*=*")
                if write_dir in active_parents
                else []
            )
            candidates += [
                f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs
            ] or [write_dir]
        return [
            f"{self.path}/{path}" for path in candidates if path not in active_folders
        ]

    def _require_partitioning(self) -> None:
        if self.partition is None:
            raise ValueError(f"{self.path} was opened without its partitioning")
        if other_cols := {
            partition_of(folder)[0] for folder in self.folders().values()
        } - {self.partition.name}:
            raise ValueError(
                f"{self.path} is partitioned by {other_cols.pop() or 'nothing'}, not by {self.partition.name}"
            )

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _write(
        self, df: DataFrame, carried_over: DataFrame | None = None
    ) -> dict[str, str]:
        folder = _generate_data_path()
        if self.partition is None:
            df.write.parquet(f"{self.path}/{folder}", compression=CODEC)
            return {UNPARTITIONED_KEY: folder}
        name, partition_expr, rebalance = self.partition
        output_df = df.withColumn(name, partition_expr)
        if rebalance:
            output_df = output_df.hint("rebalance", name)
        if carried_over is not None:
            output_df = output_df.unionByName(
                carried_over.withColumn(name, partition_expr)
            )
        output_df.write.partitionBy(name).parquet(
            f"{self.path}/{folder}", compression=CODEC
        )
        partition_dirs = self._files.names(f"{folder}/{name}=*")
        return {
            partition_of(partition_dir)[1]: f"{folder}/{partition_dir}"
            for partition_dir in partition_dirs
        }

    def _state(self) -> _TableState:
        """Return the latest state. Manifests are listed only if the cached version is missing or superseded."""
        cached_exists, next_exists = (
            self._files.exists(_get_version_path(self._known.version + i))
            for i in (0, 1)
        )
        if next_exists or not cached_exists:
            latest_manifest = self._files.last_name("versions/*.json")
            if latest_manifest is None:
                return _TableState(0, {}, {}, {})
            self._known = _TableState(
                **json.loads(self._files.read_text(f"versions/{latest_manifest}"))
            )
        return self._known

    def _publish(
        self,
        base: _TableState,
        schema: StructType,
        folders: dict[str, str],
        properties: dict,
    ) -> None:
        state = _TableState(
            base.version + 1, schema.jsonValue(), folders, base.properties | properties
        )
        temp_path = f"versions/{uuid4().hex}.draft"
        self._files.write_text(
            temp_path, json.dumps(state._asdict(), default=datetime.isoformat)
        )
        self._files.move(temp_path, _get_version_path(state.version))
