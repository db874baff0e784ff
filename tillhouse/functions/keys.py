"""Deterministic hash keys: the same source values give the same key in every run and on every cluster."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_day_first

# Placeholder for nulls in the hash input, so that null and the empty string give different keys.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Raw columns that form a line item's natural key, in hash order.
TRANSACTION_KEY_COLUMNS = ("user_id", "product_id", "purchase_date", "final_price_rs")


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the dash-joined parts. Pass decimals, not doubles, whose string form varies."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.md5(
        F.concat_ws(
            "-", *[F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in columns]
        )
    )


def pack_key(key: Column | str) -> Column:
    """Pack a hash key into 16 bytes, preserving sort order. A shuffle cannot compress the 32 hex digits."""
    return F.unhex(key)


def unpack_key(key: Column | str) -> Column:
    return F.lower(F.hex(key))


def encode_distinct_key(text: Column) -> Column:
    """Encode a string as binary without collisions. Hash keys use ``pack_key``; other values get a 17-byte prefix."""
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), pack_key(text)).otherwise(
        F.concat(F.lit(bytes(17)), text.cast("binary"))
    )


def transaction_key() -> Column:
    """Return a line item's surrogate key. It hashes the raw values, so apply it before any cleaning."""
    return surrogate_key(*TRANSACTION_KEY_COLUMNS)


def key_date() -> Column:
    """Return the only purchase date possible for rows sharing this raw row's transaction ID, or null.

    This is nearly always the row's own date. However, IDs containing dashes can make different rows concatenate
    to the same hash input, so one row of a key may have a valid date while another does not. The date is
    therefore parsed from the concatenated string.
    """
    hash_input = F.concat_ws("-", *TRANSACTION_KEY_COLUMNS)
    date_text = F.regexp_extract(
        F.right(hash_input, F.lit(32)), r"(\d\d-\d\d-\d{4})--?[\d.]+\z", 1
    )
    return parse_day_first(date_text).alias("key_date")
