"""Tests for deletion request handling. All users and requests are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import frame, md5, staged, values
from tillhouse.plans.refresh import refresh
from tillhouse.privacy import masking
from tillhouse.quality.gate import submit
from tillhouse.sources.inputs import (
    DELETION_REQUESTS,
    PURCHASES,
    REGIONAL_PURCHASES,
    STATUS_EVENTS,
)
from tillhouse.sources.tables import Table

LINES = [
    {"user_id": "u1"},
    {"user_id": " U1", "loaded_at": "2024-09-01"},
    {"user_id": "u2"},
    {"user_id": None},
]


@pytest.fixture
def requests(spark):
    return frame(
        spark,
        DELETION_REQUESTS,
        {"request_id": 1, "user_id": "u1", "requested_at": "2024-09-01"},
        {"request_id": 2, "user_id": "U1 ", "deleted_reason": "whim"},
        {"request_id": 3, "user_id": "u1"},
        {"request_id": 4, "user_id": "nobody"},
        {"request_id": 5, "user_id": None},
    )


@pytest.fixture
def sources(spark):
    return {
        PURCHASES: frame(spark, PURCHASES, *LINES),
        REGIONAL_PURCHASES: frame(spark, REGIONAL_PURCHASES, {"user_id": "u1\t"}),
        STATUS_EVENTS: frame(spark, STATUS_EVENTS, {"event_id": 1}),
    }


def test_masking_nulls_only_requested_user_ids(warehouse, sources, requests):
    assert values(masking.mask_sources(warehouse, sources, requests)) == [
        (1, 2, 0, 1, 0, "MASKED"),
        (2, 2, 0, 1, 1, "MASKED"),
        (3, 2, 0, 1, 1, "MASKED"),
        (4, 0, 0, 0, 0, "NOT_FOUND"),
        (5, 0, 0, 0, 0, "NO_USER_ID"),
    ]
    masked_dfs = {name: warehouse.table(f"masked.{name}").read() for name in sources}
    assert [values(df, "user_id") for df in masked_dfs.values()] == [
        [None, None, None, "u2"],
        ["u1\t"],
        [None],
    ]
    for name, df in masked_dfs.items():
        assert values(df.drop("user_id")) == values(sources[name].drop("user_id"))


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(0), lambda df: df.withColumn("user_id", F.lit("u1"))]
)
def test_invalid_masked_copy_is_not_published(
    warehouse, sources, requests, monkeypatch, damage
):
    original_write = Table._write
    monkeypatch.setattr(
        Table, "_write", lambda table, df: original_write(table, damage(df))
    )
    with pytest.raises(masking.IncompleteMaskingError):
        masking.mask_sources(warehouse, sources, requests)
    assert warehouse.table_names() == []
