"""Entry points that apply deletion requests to a directory of input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import loaded_before
from tillhouse.models.declarations import ORDERS, USERS
from tillhouse.models.masters import publish_masters
from tillhouse.models.orders import read_orders
from tillhouse.models.staging import read_staged
from tillhouse.models.users import build_users
from tillhouse.privacy.masking import EVIDENCE_COLUMNS, mask_sources
from tillhouse.schedule import ORDER_LOAD_RUNS, YEAR_END_RUN
from tillhouse.sources.inputs import DELETION_REQUESTS, RATES, read_input
from tillhouse.sources.warehouse import Warehouse


def gdpr_mask_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write masked copies of the raw tables and return the audit evidence for each deletion request."""
    sources = {name: read_input(spark, data_dir, name) for name in EVIDENCE_COLUMNS}
    return mask_sources(
        Warehouse(spark, output_dir),
        sources,
        read_input(spark, data_dir, DELETION_REQUESTS),
    )
