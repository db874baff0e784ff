"""Tests for atomic table writes and SQL access through the catalog."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import RUN_TIME, staged, stopped_before_publishing, values
from tillhouse.models.declarations import USERS
from tillhouse.models.users import build_users
from tillhouse.sources import tables
from tillhouse.sources.catalog import register_tables
from tillhouse.sources.tables import Partition
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import compact_batches


def partition_by_parity():
    return Partition(
        "parity", F.when(F.col("id") % 2 == 0, "even").otherwise("odd: 1/2")
    )


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table("test.numbers")
    numbers_table.replace(spark.range(3), source="first")
    return numbers_table


def test_failed_job_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "broken row").isNull()
            ),
            source="second",
        )
    assert values(table.read(), "id") == [0, 1, 2]
    assert table.properties() == {"source": "first"}


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    with stopped_before_publishing("test.numbers"):
        table.replace(spark.range(9))
    assert table.read().count() == 3
    assert table.replace(spark.range(9)).count() == 9


def test_retried_tasks_write_each_row_exactly_once(spark, table):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    assert values(
        table.replace(
            spark.range(50, numPartitions=4).mapInArrow(fail_once, "id long")
        ),
        "id",
    ) == [*range(50)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    before_df = table.read()
    after_df = table.replace(before_df.select((F.col("id") + 10).alias("id")))
    assert (values(before_df, "id"), values(after_df, "id")) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_concurrent_write_conflict_fails_second_commit(
    spark, table, warehouse, monkeypatch
):
    original_write = table._write

    def write_after_concurrent_commit(df):
        warehouse.table("test.numbers").replace(spark.range(1))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(7))
    assert table.read().count() == 1


def test_batch_append_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(3, 5), "monday")
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]


def test_compaction_preserves_rows_and_latest_batch_id(spark, warehouse):
    table = warehouse.table("test.batches")
    for batch_id in (8, 9, 10, 10):
        table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
        compact_batches(table, most=2)
    assert set(table.folders()) == {"8..9", "10"}
    assert values(table.read(), "id") == [8, 9, 10]


def test_partitions_are_read_and_replaced_by_value(spark, warehouse):
    table = warehouse.table("test.parts", partition_by_parity())
    table.replace(spark.range(4))
    assert values(table.read(["odd: 1/2", "absent"]), "id") == [1, 3]
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(spark.range(10, 12), ["even"])
    with pytest.raises(ValueError, match="without its partitioning"):
        warehouse.table("test.parts").replace_partitions(spark.range(10, 11), ["even"])
    table.replace_partitions(spark.range(10, 11), ["even"])
    assert values(table.read(), "id") == [1, 3, 10]


def test_appended_partition_fragments_are_compacted_at_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_PIECES", 3)
    table = warehouse.table("test.parts", partition_by_parity())
    folder_counts = []
    for row_id in (1, 3, 5, 7):
        table.add(spark.range(row_id, row_id + 1))
        folder_counts.append(len(table.folders()))
    assert (folder_counts, values(table.read(["odd: 1/2"]), "id")) == (
        [1, 2, 1, 2],
        [1, 3, 5, 7],
    )
    with pytest.raises(ValueError, match="partitioned by parity"):
        warehouse.table("test.parts", Partition("size", F.lit("small"))).add(
            spark.range(1)
        )


def test_catalog_tracks_added_dropped_and_fragmented_partitions(spark):
    warehouse = Warehouse(spark)
    table = warehouse.table("test.parts", partition_by_parity())
    writes = [
        (table.replace, 0, 4),
        (table.replace, 5, 6),
        (table.add, 6, 8),
        (table.replace, 0, 0),
    ]
    for write, start, end in writes:
        write(spark.range(start, end))
        catalog_df = spark.newSession().table(*register_tables(warehouse))
        assert values(catalog_df, "id") == values(table.read(), "id")


def test_superseded_paths_exclude_active_data_files(spark, warehouse):
    table = warehouse.table("test.parts", partition_by_parity())
    table.replace(spark.range(4))
    table.replace_partitions(spark.range(10, 11), ["even"])
    old_version, old_partition = (
        Path(urlparse(path).path) for path in table.superseded_paths()
    )
    assert (old_version.name, old_partition.name) == ("0000000001.json", "parity=even")
    assert not any(str(old_partition) in file for file in table.read().inputFiles())


def test_unwritten_table_is_not_listed(table, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("test.absent").read()
    assert warehouse.table_names() == ["test.numbers"]


def test_catalog_reflects_rebuild_and_includes_declared_metadata(spark, warehouse):
    try:
        for user_ids in (["u1"], ["u1", "u2"]):
            USERS.publish(
                warehouse,
                build_users(
                    staged(spark, *[{"user_id": user} for user in user_ids]), RUN_TIME
                ),
            )
            assert register_tables(warehouse) == ["master.master_users"]
            assert spark.table("master.master_users").count() == len(user_ids)
        properties = dict(values(spark.sql("SHOW TBLPROPERTIES master.master_users")))
        assert (
            properties["tillhouse.owner"],
            properties["tillhouse.contains_pii"],
        ) == ("data_engineering", "true")
        comments = {
            column.name: column.description
            for column in spark.catalog.listColumns("master.master_users")
        }
        assert comments == {
            name: field.meaning for name, field in USERS.columns.items()
        }
    finally:
        spark.sql("DROP DATABASE IF EXISTS master CASCADE")
