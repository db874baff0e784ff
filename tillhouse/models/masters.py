"""Build and publish the three master tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.currency.rates import get_latest_rate
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS
from tillhouse.models.orders import build_orders, by_order_month
from tillhouse.models.products import build_products
from tillhouse.models.repeats import build_duplicate_id_packer
from tillhouse.models.users import build_users
from tillhouse.operators.joins import sparse_lookup
from tillhouse.operators.parallel import run_concurrently
from tillhouse.privacy.deletion import (
    publish_masked_users,
    refuse_deleted,
    stored_deletions,
)
from tillhouse.sources.warehouse import Warehouse


def build_dimensions(staged: DataFrame, run_time: datetime) -> list[DataFrame]:
    """Build the user and product dimensions without publishing them. Both share one duplicate detection pass."""
    id_packer = build_duplicate_id_packer(staged)
    builders = [
        partial(build, staged, run_time, id_packer)
        for build in (build_users, build_products)
    ]
    return run_concurrently(staged.sparkSession, *builders)


def publish_masters(
    warehouse: Warehouse,
    staged: DataFrame,
    rates: DataFrame,
    run_time: datetime,
    deletion_requests: DataFrame | None = None,
    by_month: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild both dimensions, then the fact table, and return the stored tables by name.

    Users deleted by an earlier run or by ``deletion_requests`` are masked, and their orders are excluded. Each table
    is checked for deleted users before it is published. ``by_month`` partitions the fact table by order month.
    """
    new_users, new_products = build_dimensions(staged, run_time)
    users, products = run_concurrently(
        warehouse.spark,
        lambda: publish_masked_users(warehouse, new_users, deletion_requests, run_time),
        lambda: PRODUCTS.publish(warehouse, new_products),
    )
    orders = build_orders(
        staged, users, products, get_latest_rate(rates), run_time, by_month
    )
    if (deletions := stored_deletions(warehouse)) is not None:
        orders = sparse_lookup(
            orders, deletions.select("user_master_id"), ["user_master_id"], "anti"
        )
    partition = by_order_month().gathered() if by_month else None
    stored_orders = ORDERS.publish(
        warehouse, orders, partial(refuse_deleted, warehouse), partition
    )
    return {USERS.name: users, PRODUCTS.name: products, ORDERS.name: stored_orders}
