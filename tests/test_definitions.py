"""Tests that compare every deterministic job with its reference SQL."""

from pathlib import Path

import pytest

import tillhouse
from tests.conftest import LARGE_DATA_SETTINGS
from tests.support import (
    assert_matches_sql,
    results_in_background,
    get_selected_param_values,
)
from tillhouse.definitions import load_reference_sql
from tillhouse.jobs import JOBS
from tillhouse.session import overridden

JOBS_WITH_REFERENCE_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(tillhouse.__file__).parent.rglob("*.sql")}
)

# Maps each test case to its dataset and Spark config overrides.
CASES = {
    "sample": ("sample", {}),
    "awkward": ("awkward", {}),
    "empty": ("empty", {}),
    "awkward_as_if_large": (
        "awkward",
        LARGE_DATA_SETTINGS | {"spark.sql.ansi.enabled": "false"},
    ),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark, data_dirs):
    dataset, settings = CASES[request.param]
    jobs = {
        name: JOBS[name]
        for name in get_selected_param_values(request, "name", case=request.param)
    }
    with overridden(spark, settings), results_in_background(
        spark, jobs, data_dirs[dataset]
    ) as results:
        yield data_dirs[dataset], results


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(case, name):
    data_dir, results = case
    assert_matches_sql(results[name].result(), data_dir, load_reference_sql(name))


def test_only_approximate_ml_and_data_dictionary_jobs_lack_reference_sql():
    assert JOBS.keys() - set(JOBS_WITH_REFERENCE_SQL) == {
        "approx_hot_keys",
        "approx_price_quantiles",
        "approx_product_customers",
        "approx_rolling_buyers",
        "category_suggestions",
        "data_dictionary",
        "learned_user_segments",
        "repeat_purchase_scores",
    }
