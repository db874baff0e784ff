"""Tests for the physical plan properties that keep jobs fast at scale."""

import re

import pytest

from tests.support import RUN_TIME, get_physical_plan
from tillhouse.jobs import JOBS
from tillhouse.models.products import build_products
from tillhouse.models.staging import read_staged


@pytest.fixture
def plan_of(spark, data_dirs):
    return lambda job: get_physical_plan(JOBS[job](spark, data_dirs["sample"]))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_staging_pushes_down_filters_and_does_not_shuffle(plan_of):
    plan = plan_of("staging_transactions")
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(product_id), IsNotNull(purchase_date)"
        in plan
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_scan_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("volume_anomaly"))
    assert not {"category", "discount", "payment_method"} & set(
        re.findall(r"(\w+):", read_schema)
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(plan_of):
    plan = plan_of("distinct_transactions")
    assert count_shuffles(plan) == 1 and "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job", ["asof_conversion", "regional_orders_gbp", "revenue_by_reporting_currency"]
)
def test_asof_rate_lookup_uses_equi_join(plan_of, job):
    plan = plan_of(job)
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("top_products_by_category")
    )


def test_product_metrics_avoid_expand_operator(spark, data_dirs):
    assert "Expand" not in get_physical_plan(
        build_products(read_staged(spark, data_dirs["sample"]), RUN_TIME)
    )
