"""Standard data quality checks for each model."""

from datetime import date

from tillhouse.currency.rates import REPORTING_CURRENCY
from tillhouse.functions.grading import WARN
from tillhouse.models.declarations import (
    ORDERS,
    PRODUCTS,
    SOURCE_SYSTEM,
    USERS,
    TableContract,
)
from tillhouse.models.orders import ORDER_STATUSES
from tillhouse.models.staging import (
    CATEGORY_CODES,
    OTHER_CATEGORY,
    PAYMENT_CODES,
    REQUIRED_COLUMNS,
    STAGING,
)
from tillhouse.models.users import SEGMENT_MIN_ORDERS
from tillhouse.quality.checks import (
    AcceptedValues,
    Condition,
    Relationship,
    Suite,
    Unique,
    non_negative,
    not_null,
    percent_range,
    positive,
)
from tillhouse.sources.inputs import PURCHASES, RATES, SCHEMAS

# Accepted reasons for deleting a user's data.
DELETION_REASONS = (
    "USER_REQUEST",
    "ACCOUNT_CLOSURE",
    "REGULATORY_REQUIREMENT",
    "DATA_RETENTION_POLICY",
    "LEGAL_OBLIGATION",
)

KNOWN_PAYMENT_METHOD = AcceptedValues(
    "payment_method", tuple(PAYMENT_CODES.values()), severity=WARN
)
KNOWN_ORDER_STATUS = AcceptedValues("order_status", ORDER_STATUSES)
KNOWN_DELETION_REASON = AcceptedValues(
    "deleted_reason", DELETION_REASONS, severity=WARN, where="is_deleted"
)

_KNOWN_SOURCE = AcceptedValues("source_system", [SOURCE_SYSTEM])


def _not_null_checks(contract: TableContract, *, optional: set[str]) -> list[Condition]:
    return not_null(*[name for name in contract.columns if name not in optional])


def _boolean_check(column: str) -> AcceptedValues:
    return AcceptedValues(column, [True, False])


def _date_order_check(column: str, start_date_col: str) -> Condition:
    return Condition(column, f"{column} >= {start_date_col}", name="date_order")


def _within_price_check(column: str, price_col: str) -> Condition:
    return Condition(column, f"{column} <= {price_col}", name="within_price")


def standard_suite(run_date: date) -> Suite:
    """Return the standard checks keyed by model. Dates after ``run_date`` count as future dates."""

    def not_future(column: str) -> Condition:
        return Condition(
            column, f"{column} <= DATE '{run_date.isoformat()}'", name="not_future"
        )

    return {
        PURCHASES: not_null(*REQUIRED_COLUMNS, "loaded_at"),
        RATES: [
            *not_null(*SCHEMAS[RATES].names),
            Unique("currency_from,currency_to,effective_date"),
        ],
        STAGING: [
            *not_null(
                "transaction_id",
                "user_id",
                "product_id",
                "purchase_date",
                "price",
                "final_price",
            ),
            *not_null("loaded_at", "dbt_processed_at"),
            Unique("transaction_id"),
            AcceptedValues("category", [*CATEGORY_CODES.values(), OTHER_CATEGORY]),
            KNOWN_PAYMENT_METHOD,
            positive("price"),
            non_negative("final_price"),
            percent_range("discount_percentage", WARN),
        ],
        USERS.name: [
            *_not_null_checks(
                USERS,
                optional={
                    "source_user_id",
                    "dbt_valid_to",
                    "deleted_at",
                    "deleted_reason",
                },
            ),
            Condition(
                "source_user_id",
                "source_user_id IS NOT NULL",
                name="not_null",
                where="is_deleted IS NOT TRUE",
            ),
            Unique("user_master_id"),
            Unique("source_user_id"),
            not_future("first_purchase_date"),
            not_future("last_purchase_date"),
            _date_order_check("last_purchase_date", "first_purchase_date"),
            positive("total_orders"),
            non_negative("lifetime_value"),
            AcceptedValues("customer_segment", list(SEGMENT_MIN_ORDERS)),
            _KNOWN_SOURCE,
            _boolean_check("is_current"),
            _boolean_check("is_deleted"),
            KNOWN_DELETION_REASON,
        ],
        PRODUCTS.name: [
            *_not_null_checks(PRODUCTS, optional={"avg_discount_pct", "dbt_valid_to"}),
            Unique("product_master_id"),
            Unique("source_product_id"),
            non_negative("times_sold"),
            Condition(
                "unique_customers",
                "unique_customers BETWEEN 0 AND times_sold",
                name="within_times_sold",
            ),
            positive("avg_price"),
            percent_range("avg_discount_pct", WARN),
            _date_order_check("last_sold_date", "first_sold_date"),
            _KNOWN_SOURCE,
            _boolean_check("is_current"),
        ],
        ORDERS.name: [
            *_not_null_checks(
                ORDERS,
                optional={"payment_method", "product_category", "discount_percentage"},
            ),
            Unique("order_master_id"),
            Unique("source_transaction_id"),
            Relationship("user_master_id", USERS.name),
            Relationship("product_master_id", PRODUCTS.name),
            not_future("order_date"),
            *map(
                positive,
                [
                    "original_price",
                    "original_final_price",
                    "price_gbp",
                    "final_price_gbp",
                ],
            ),
            _within_price_check("original_final_price", "original_price"),
            _within_price_check("final_price_gbp", "price_gbp"),
            percent_range("discount_percentage"),
            non_negative("discount_amount_gbp"),
            AcceptedValues("reporting_currency", [REPORTING_CURRENCY]),
            KNOWN_ORDER_STATUS,
            _KNOWN_SOURCE,
        ],
    }
