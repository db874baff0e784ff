"""Schema contracts for the master tables, enforced at publish time."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Partition, Table
from tillhouse.sources.warehouse import Warehouse

SOURCE_SYSTEM = "RAW_ECOMMERCE_DATA"


class ColumnSpec(NamedTuple):
    data_type: str
    meaning: str


class ColumnTypeComparison(NamedTuple):
    """A column's expected and actual types. A type is None if the column is absent from that schema."""

    column_name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def finding(self) -> str:
        if self.actual_type is None:
            return "MISSING"
        if self.expected_type is None:
            return "UNEXPECTED"
        return "OK" if self.expected_type == self.actual_type else "WRONG_TYPE"


class SchemaDriftError(ValueError):
    """Raised when a DataFrame's schema does not match its contract. Nothing is published."""


@dataclass(frozen=True)
class TableContract:
    """A master table's ordered schema and the metadata stored with it."""

    name: str
    grain: str
    contains_pii: bool
    columns: Mapping[str, ColumnSpec]
    owner: str = "data_engineering"
    latest_version: int = 1

    def table(self, warehouse: Warehouse, partition: Partition | None = None) -> Table:
        return warehouse.table(f"master.{self.name}", partition)

    def compare(self, df: DataFrame) -> list[ColumnTypeComparison]:
        """Compare all declared and actual columns, ignoring order and nullability. No data is read."""
        expected = {name: spec.data_type for name, spec in self.columns.items()}
        actual = dict(df.dtypes)
        return [
            ColumnTypeComparison(name, expected.get(name), actual.get(name))
            for name in expected | actual
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the columns in declared order, or raise ``SchemaDriftError`` on a schema mismatch."""
        if drift := [
            f"{c.column_name} {c.finding}"
            for c in self.compare(df)
            if c.finding != "OK"
        ]:
            raise SchemaDriftError(f"{self.name}: {', '.join(drift)}")
        return df.select(*self.columns)

    def publish(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        partition: Partition | None = None,
    ) -> DataFrame:
        """Validate the schema, then overwrite and return the table. Any failure, even in ``verify``, leaves it intact."""
        return self.table(warehouse, partition).replace(
            self.conform(df),
            verify,
            owner=self.owner,
            grain=self.grain,
            contains_pii=self.contains_pii,
            latest_version=self.latest_version,
            column_comments={name: spec.meaning for name, spec in self.columns.items()},
        )


_SOURCE_COLUMNS = {
    "source_system": ColumnSpec("string", "The system that the row came from")
}
_VALIDITY_COLUMNS = {
    "dbt_valid_from": ColumnSpec("timestamp_ntz", "The run that opened this version"),
    "dbt_valid_to": ColumnSpec(
        "timestamp_ntz", "The run that closed this version; null while it is open"
    ),
    "is_current": ColumnSpec("boolean", "Whether this version is open"),
}

USERS = TableContract(
    "master_users",
    grain="one row per user",
    contains_pii=True,
    columns={
        "user_master_id": ColumnSpec("string", "MD5 of the cleaned user id"),
        "source_user_id": ColumnSpec(
            "string", "The shop's user id, cleaned; null once the user is deleted"
        ),
        "first_purchase_date": ColumnSpec("date", "Earliest readable purchase date"),
        "last_purchase_date": ColumnSpec("date", "Latest readable purchase date"),
        "total_orders": ColumnSpec("bigint", "Distinct transactions"),
        "lifetime_value": ColumnSpec(
            "decimal(18,2)", "USD paid over all delivered lines, repeats included"
        ),
        "customer_segment": ColumnSpec(
            "string", "VIP from 10 orders, LOYAL from 5, REPEAT from 2, else NEW"
        ),
        **_SOURCE_COLUMNS,
        "last_loaded_at": ColumnSpec(
            "timestamp_ntz", "The newest load with a line of this user"
        ),
        **_VALIDITY_COLUMNS,
        "is_deleted": ColumnSpec(
            "boolean", "Whether a deletion request has been carried out"
        ),
        "deleted_at": ColumnSpec("timestamp_ntz", "The run that carried it out"),
        "deleted_reason": ColumnSpec(
            "string", "The reason given in the user's earliest request"
        ),
    },
)

PRODUCTS = TableContract(
    "master_products",
    grain="one row per product",
    contains_pii=False,
    columns={
        "product_master_id": ColumnSpec("string", "MD5 of the cleaned product id"),
        "source_product_id": ColumnSpec("string", "The shop's product id, cleaned"),
        "category": ColumnSpec(
            "string",
            "Standard category; a product sold under several has a row for each",
        ),
        "times_sold": ColumnSpec("bigint", "Distinct transactions"),
        "unique_customers": ColumnSpec("bigint", "Distinct buyers"),
        "avg_price": ColumnSpec("decimal(18,2)", "Mean list price in USD"),
        "avg_discount_pct": ColumnSpec(
            "bigint", "Mean discount in whole percent; 0 if none is known"
        ),
        "first_sold_date": ColumnSpec("date", "Earliest readable purchase date"),
        "last_sold_date": ColumnSpec("date", "Latest readable purchase date"),
        **_SOURCE_COLUMNS,
        **_VALIDITY_COLUMNS,
    },
)

ORDERS = TableContract(
    "master_orders",
    grain="one row per transaction",
    contains_pii=False,
    columns={
        "order_master_id": ColumnSpec("string", "MD5 of the transaction id"),
        "source_transaction_id": ColumnSpec(
            "string", "MD5 of the raw user, product, date and price paid"
        ),
        "user_master_id": ColumnSpec(
            "string", "The buyer in master_users; null if missing there"
        ),
        "product_master_id": ColumnSpec(
            "string", "The product in master_products; null if missing there"
        ),
        "order_date": ColumnSpec("date", "Day of purchase; null if unreadable"),
        "payment_method": ColumnSpec("string", "Standard payment method"),
        "product_category": ColumnSpec(
            "string", "Category of the product's row in master_products"
        ),
        "original_price": ColumnSpec("decimal(18,2)", "List price in USD"),
        "original_final_price": ColumnSpec("decimal(18,2)", "Price paid in USD"),
        "discount_percentage": ColumnSpec("decimal(5,2)", "Percent off the list price"),
        "price_gbp": ColumnSpec(
            "decimal(18,2)", "List price in GBP at the latest rate"
        ),
        "final_price_gbp": ColumnSpec(
            "decimal(18,2)", "Price paid in GBP at the latest rate"
        ),
        "discount_amount_gbp": ColumnSpec(
            "decimal(18,2)", "The gap between the two GBP prices"
        ),
        "reporting_currency": ColumnSpec(
            "string", "The currency of the converted amounts"
        ),
        "order_status": ColumnSpec(
            "string", "COMPLETED until a status event says otherwise"
        ),
        **_SOURCE_COLUMNS,
        "source_loaded_at": ColumnSpec(
            "timestamp_ntz", "The load that brought the line"
        ),
        "dbt_processed_at": ColumnSpec(
            "timestamp_ntz", "The run that first stored the row"
        ),
        "dbt_updated_at": ColumnSpec("timestamp_ntz", "The last change to the row"),
    },
)
