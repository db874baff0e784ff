"""Register staging as a persistent view and the masters as catalog tables, for SQL access from other sessions."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY_FIRST_PATTERN, month_label
from tillhouse.functions.keys import TRANSACTION_KEY_COLUMNS
from tillhouse.functions.money import total
from tillhouse.incremental.loads import append_new_loads
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS
from tillhouse.models.staging import (
    CATEGORY_CODES,
    OTHER_CATEGORY,
    PAYMENT_CODES,
    REQUIRED_COLUMNS,
    STAGING,
)
from tillhouse.operators.frames import union_all
from tillhouse.sources.catalog import (
    create_catalog_namespace,
    quote_sql_string,
    register_table,
)
from tillhouse.sources.landing import RAW_TABLE
from tillhouse.sources.warehouse import Warehouse

# For each model, the date column to group by and the amount column to sum.
_REPORT_COLUMNS = {
    STAGING: ("purchase_date", "final_price"),
    USERS.name: ("first_purchase_date", "lifetime_value"),
    PRODUCTS.name: ("first_sold_date", "avg_price"),
    ORDERS.name: ("order_date", "final_price_gbp"),
}


def append_raw(
    warehouse: Warehouse, raw: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Append new loads to the stored raw table and return it. Refresh its catalog entry if it is registered."""
    append_new_loads(warehouse.table(RAW_TABLE), raw, before)
    if warehouse.spark.catalog.tableExists(warehouse.catalog_name(RAW_TABLE)):
        register_table(warehouse, RAW_TABLE)
    return warehouse.table(RAW_TABLE).read()


def publish_staging_view(warehouse: Warehouse, run_time: datetime) -> str:
    """Register the raw table and a view equivalent to ``stage``, which must be written in SQL. Return the view name."""

    def build_case_expression(
        column: str, codes: Mapping[str, str], default_sql: str
    ) -> str:
        cases = " ".join(
            f"WHEN {quote_sql_string(source_value)} THEN {quote_sql_string(code)}"
            for source_value, code in codes.items()
        )
        return f"CASE {column} {cases} ELSE {default_sql} END"

    raw_table = register_table(warehouse, RAW_TABLE)
    view_name = warehouse.catalog_name(f"staging.{STAGING}")
    create_catalog_namespace(warehouse, "staging")
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {view_name} AS
        SELECT md5(concat_ws('-', {", ".join(TRANSACTION_KEY_COLUMNS)})) AS transaction_id,
               trim(upper(user_id)) AS user_id,
               trim(upper(product_id)) AS product_id,
               {build_case_expression("category", CATEGORY_CODES, quote_sql_string(OTHER_CATEGORY))} AS category,
               CASE WHEN purchase_date RLIKE {quote_sql_string(DAY_FIRST_PATTERN)}
                    THEN try_cast(array_join(reverse(split(purchase_date, '-')), '-') AS DATE) END AS purchase_date,
               {build_case_expression("payment_method", PAYMENT_CODES, "trim(upper(payment_method))")} AS payment_method,
               price_rs AS price,
               discount AS discount_percentage,
               final_price_rs AS final_price,
               loaded_at,
               TIMESTAMP_NTZ {quote_sql_string(run_time.isoformat())} AS dbt_processed_at
        FROM {raw_table}
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)}
    """)
    return view_name


def publish_for_sql(warehouse: Warehouse, run_time: datetime) -> dict[str, str]:
    """Register the staging view and the stored master tables, and return each model's catalog name."""
    masters = {
        model.name: register_table(warehouse, f"master.{model.name}")
        for model in (USERS, PRODUCTS, ORDERS)
    }
    return {STAGING: publish_staging_view(warehouse, run_time)} | masters


def summarise_models_by_month(
    spark: SparkSession, catalog_names: Mapping[str, str]
) -> DataFrame:
    """Return the row count and total amount per model and month, reading each model by its catalog name."""

    def summarise_model(model: str, catalog_name: str) -> DataFrame:
        date_col, amount_col = _REPORT_COLUMNS[model]
        table_type = (
            "VIEW"
            if spark.catalog.getTable(catalog_name).tableType == "VIEW"
            else "TABLE"
        )
        group_keys = {
            "model": F.lit(model),
            "kind": F.lit(table_type),
            "month": month_label(date_col),
        }
        by_month = spark.table(catalog_name).groupBy(
            [value.alias(key) for key, value in group_keys.items()]
        )
        return by_month.agg(
            F.count("*").alias("row_count"), total(amount_col).alias("amount_total")
        )

    return union_all(
        summarise_model(model, catalog_name)
        for model, catalog_name in catalog_names.items()
    )
