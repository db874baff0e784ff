import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_data_dir, start_session, write_inputs
from tillhouse.session import BROADCAST_LIMIT_CONF, MAX_GROUP_ROWS_CONF, overridden
from tillhouse.sources.warehouse import Warehouse

# Simulate cluster-scale data: broadcasts are disabled and hot keys exceed the per-task row limit.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_CONF: "-1",
    MAX_GROUP_ROWS_CONF: "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: the smallest sample, edge-case data and empty tables."""
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_data_settings(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large_data_settings")
