"""Tests comparing the generic operators with brute force on both their small-data and large-data code paths."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, values
from tillhouse.operators.compare import count_differences
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import fits_broadcast, flag_key_exists, lookup
from tillhouse.operators.ordered import (
    agg_preceding,
    agg_following,
    prepare_ordered_groups,
    with_running_aggregates,
)
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.session import BROADCAST_LIMIT_CONF, overridden
from tillhouse.sources.files import Files
from tillhouse.sources.tables import Partition


@pytest.fixture
def facts(spark):
    """Return 30,000 skewed rows: a third have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 500
    )
    return spark.range(30_000, numPartitions=16).select("id", key.alias("key"))


@pytest.fixture
def dimension(spark):
    """Return a dimension of even keys with a duplicate of key 0."""
    return literal_frame(
        spark,
        [(key, "first") for key in range(0, 500, 2)] + [(0, "second")],
        "key long, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(facts, dimension, how, either_size):
    expected_df = facts.join(dimension, "key", how)
    assert values(
        lookup(facts, dimension, ["key"], how), *expected_df.columns
    ) == values(expected_df)


def test_lookup_broadcasts_only_when_measured_size_fits_limit(spark, facts, dimension):
    with overridden(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_CONF: "100000"},
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup(facts, dimension, ["key"])
        )
        assert not fits_broadcast(dimension.withColumn("name", F.repeat("name", 1000)))


def test_lookup_distributes_hot_key_across_tasks(
    spark, facts, dimension, large_data_settings
):
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = lookup(facts, dimension, ["key"], "semi").withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(values(joined_df, "task"))
    assert max(rows_per_task.values()) < 10_000 / 2


def test_flag_key_exists_preserves_rows(facts, dimension, either_size):
    expected = [
        (row_id, key, key is not None and key % 2 == 0) for row_id, key in values(facts)
    ]
    assert values(flag_key_exists(facts, dimension, "key", "known")) == expected


def test_flag_key_exists_skips_join_when_all_keys_match(
    spark, facts, large_data_settings
):
    flagged_df = flag_key_exists(facts, spark.range(500).toDF("key"), "key", "known")
    assert "Join" not in get_physical_plan(flagged_df)
    assert all(
        key_exists == (key is not None) for _, key, key_exists in values(flagged_df)
    )


def test_running_aggregates_match_brute_force(spark, either_size):
    rng = Random(3)
    rows = [
        (rng.choice("aaabcd"), step, rng.choice([None, *range(20)]))
        for step in range(120)
    ]
    groups_df = prepare_ordered_groups(
        literal_frame(spark, rows + rows[:9], "key string, step int, x int"),
        ["key"],
        ["step"],
    )
    aggregates = {
        "sum_before": agg_preceding(F.sum, "x"),
        "max_before": agg_preceding(F.max, "x"),
        "min_after": agg_following(F.min, "x"),
    }

    def compute_expected(key, step):
        preceding = [x for k, s, x in rows if k == key and s < step and x is not None]
        following = [x for k, s, x in rows if k == key and s > step and x is not None]
        return (
            step,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    actual = values(
        with_running_aggregates(groups_df, ["key"], ["step"], aggregates),
        "step",
        *aggregates,
    )
    assert actual == [compute_expected(key, step) for key, step, _ in rows]


def test_oversized_group_is_split_into_blocks(spark, large_data_settings):
    groups_df = prepare_ordered_groups(
        spark.range(200).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert max(Counter(values(groups_df, "_block")).values()) <= 8


def test_quantiles_are_exact(spark, either_size):
    rng = Random(4)
    data = {
        "wide": [rng.randrange(60) for _ in range(99)],
        "tied": [5, 5, 5, 9],
        "single": [7],
    }
    quantiles = {"fifth": Fraction(1, 5), "half": Fraction(1, 2), "all": Fraction(1)}
    df = literal_frame(
        spark,
        [(key, x) for key, xs in data.items() for x in [*xs, None]],
        "key string, x int",
    )
    expected = [
        (key, *[sorted(xs)[math.ceil(q * len(xs)) - 1] for q in quantiles.values()])
        for key, xs in data.items()
    ]
    assert values(exact_quantiles(df, ["key"], "x", quantiles)) == sorted(expected)


def items(spark, *rows):
    return literal_frame(spark, rows, "key int, shelf string, price int")


@pytest.fixture
def shelves(spark, warehouse):
    table = warehouse.table("test.items", Partition("on_shelf", F.col("shelf")))
    table.replace(items(spark, (1, "a", 10), (2, "b", 20), (3, "c", 30)))
    return table


def test_differences_are_counted_per_column(spark):
    stored_df = items(spark, (1, "a", None), (2, "a", 20), (3, "a", 30))
    expected_df = items(spark, (1, "a", None), (2, "a", None), (4, "b", 40))
    differences = values(
        count_differences(stored_df, expected_df, "key", ["shelf", "price"])
    )
    assert differences == [("key", 4, 2, 3), ("price", 4, 1, 2), ("shelf", 4, 0, None)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark, tmp_path):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark)
    Files(spark, str(tmp_path)).remove_temporary()
    assert [
        Files(spark, path).exists()
        for path in (unscoped_dir, scoped_dir, str(tmp_path))
    ] == [True, False, True]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
    assert run_concurrently(spark, lambda: "first", lambda: "second") == [
        "first",
        "second",
    ]
