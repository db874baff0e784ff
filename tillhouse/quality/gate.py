"""Schema validation: publish a candidate table only if it matches its contract, and always report the findings."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.models.declarations import TableContract, SchemaDriftError
from tillhouse.operators.frames import literal_frame
from tillhouse.privacy.deletion import refuse_deleted
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "candidate string, column_name string, expected_type string, actual_type string, finding string,"
    " published boolean, rows_published bigint"
)


def submit(
    warehouse: Warehouse, contract: TableContract, df: DataFrame, candidate_name: str
) -> DataFrame:
    """Publish ``df`` if its schema matches the contract, and return one finding per column.

    On schema drift, the candidate is not evaluated and the published table is left unchanged.
    Raises ``DeletedUserExposed`` if the candidate would reintroduce a deleted user.
    """
    try:
        published, row_count = (
            True,
            contract.publish(warehouse, df, partial(refuse_deleted, warehouse)).count(),
        )
    except SchemaDriftError as exc:
        log.error("refused %s as %s", candidate_name, exc)
        published, row_count = False, 0
    findings = [
        (candidate_name, *c, c.finding, published, row_count)
        for c in contract.compare(df)
    ]
    return literal_frame(warehouse.spark, findings, _REPORT_SCHEMA)
