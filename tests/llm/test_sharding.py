from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, with_conflicting_columns
from tests.support import get_physical_plan, values
from tillhouse.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    shard_of,
    write_shards,
)
from tillhouse.operators.frames import literal_frame

NUM_KEYS = 40_000


def count_shard_assignments(spark, *trees):
    shard_cols = [
        shard_of(F.col("id"), tree).alias(f"tree_{i}") for i, tree in enumerate(trees)
    ]
    return Counter(values(spark.range(NUM_KEYS).select(shard_cols)))


def assert_contiguous_slots(assigned_df):
    actual = values(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in actual)
    assert actual == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 3, 7, 40, 41])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    counts = count_shard_assignments(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {after for before, after in counts if before != after} == {shards}
    assert {before for before, _ in counts} == set(range(shards))


def test_distribution_matches_weights_and_rebalancing_stays_within_subtree(spark):
    light = Node(0, 1, (Node(0, 1), Node(1, 3)))
    heavy = Node(1, 4, (Node(2),))
    left = Node(0, 1, (light, heavy))
    right = Node(1, 1, (Node(2, 1, (Node(3), Node(4))),))
    reweighted = replace(left, children=(replace(light, weight=4), heavy))
    counts = count_shard_assignments(
        spark, Node(0, children=(left, right)), Node(0, children=(reweighted, right))
    )
    shares = [
        sum(count for (before, _), count in counts.items() if before == shard)
        / NUM_KEYS
        for shard in range(5)
    ]
    assert shares == pytest.approx([0.025, 0.075, 0.4, 0.25, 0.25], abs=0.01)
    assert {pair for pair in counts if pair[0] != pair[1]} == {(2, 0), (2, 1)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, request, tmp_path):
    docs = spark.range(3000).toDF("doc_id")
    assigned_df = assign_shards(docs, build_balanced_tree(8))
    assert_contiguous_slots(assigned_df)
    assert not any(
        keyword in get_physical_plan(assigned_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = values(
        spark.read.parquet(str(tmp_path / "shards")), *assigned_df.columns
    )
    request.getfixturevalue("large_data_settings")
    assert (
        values(assign_shards(docs.repartition(5), build_balanced_tree(8)))
        == written_rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a"), (None, None), (7, ""), (7, ""), (-(2**63), "x" * 2_000_000)]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string")
    )
    assigned_df = assign_shards(docs, build_balanced_tree(40))
    assert_contiguous_slots(assigned_df)
    assert sorted(
        Counter(values(assigned_df, "doc_id", "shard", "block")).values()
    ) == [1, 2, 2]
    assert values(assign_shards(documents(spark, []), build_balanced_tree(40))) == []


def test_rejects_invalid_trees():
    for build_tree in (
        lambda: build_balanced_tree(0),
        lambda: Node(0, 0),
        lambda: Node(0, 1, (Node(1), Node(1))),
    ):
        with pytest.raises(ValueError):
            build_tree()
