from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import values
from tillhouse.llm.mixing import (
    mix_sources,
    compute_source_targets,
    with_copy_counts,
    word_counts,
)
from tillhouse.operators.frames import literal_frame

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def compute_expected_allocation(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, repeatedly capping sources above their limit and redistributing the rest."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / uncapped_weight
            for name, weight in weights.items()
            if name not in capped
        }
        newly_capped = {
            name: max_rate * sizes[name]
            for name in targets
            if targets[name] > max_rate * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_targets_match_iterative_redistribution(spark, either_size):
    rng = Random(1)
    names = [
        "",
        "B",
        "a",
        *(f"s{number:02d}" for number in range(20)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    sizes = {name: rng.choice([0, 10, 500, 3000]) for name in names}
    docs = literal_frame(
        spark,
        [(doc_id, *source) for doc_id, source in enumerate(sizes.items())],
        DOC_SIZE_SCHEMA,
    )
    actual = dict(
        values(compute_source_targets(docs, (5, 2, 1), 1.5, 2), "source", "target")
    )
    assert actual == pytest.approx(
        compute_expected_allocation(sizes, dict(zip(names, [5, 2, 1] * 9)), 1.5, 2)
    )


def test_copy_counts_use_stochastic_rounding_of_rate(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source")
    )
    targets = compute_source_targets(
        docs.withColumn("size", F.lit(1)),
        {"0": 23, "1": 7},
        budget=1.5,
        max_rate=4,
        seeds=[0],
    )
    copy_counts = values(with_copy_counts(docs, targets), "doc_id", "source", "copies")
    histogram = Counter((source, copies) for _, source, copies in copy_counts)
    assert histogram == pytest.approx(
        {("0", 2): 7000, ("0", 3): 3000, ("1", 0): 3000, ("1", 1): 7000}, abs=200
    )
    mixed_df = mix_sources(docs.repartition(3), targets)
    assert Counter(values(mixed_df, "doc_id")) == {
        doc_id: copies for doc_id, _, copies in copy_counts if copies
    }
    assert (
        values(
            with_copy_counts(docs, targets.withColumn("seed", F.lit(1))),
            "doc_id",
            "source",
            "copies",
        )
        != copy_counts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x " * 200_000),
        (1, "a", None),
        (None, None, "y\u00a0y z"),
        (2, "empty", " \t"),
        (3, "out", "w"),
    ]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, source string, text string")
    )
    targets = compute_source_targets(
        word_counts(docs), {"a": 1, None: 1, "empty": 1}, budget=9, max_rate=2
    )
    rates = values(targets, "source", "source_size", "rate")
    assert rates == [(None, 2, 2), ("a", 200_000, 2), ("empty", 0, 0), ("out", 1, 0)]
    mixed_df = mix_sources(docs, targets)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "copies")) == {
        (None, "extra"): 2,
        (1, "extra"): 4,
    }


def test_empty_input_returns_no_rows(spark):
    docs = literal_frame(spark, [], DOC_SIZE_SCHEMA)
    assert values(mix_sources(docs, compute_source_targets(docs, (1,), 1, 1))) == []
