"""Cleaning and mapping of text values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise(text: Column | str) -> Column:
    """Convert to upper case and trim spaces. Tabs and non-breaking spaces are kept, as they are part of an ID."""
    return F.trim(F.upper(text))


def remove_invisible_chars(text: Column | str) -> Column:
    """Remove all Unicode whitespace, control and format characters."""
    return F.regexp_replace(text, r"[\p{Z}\p{Cc}\p{Cf}]", "")


def lookup_code(text: Column, codes: Mapping[str, str]) -> Column:
    """Map a string to its code by exact match, returning null if there is no match."""
    return F.coalesce(
        *[F.when(text == source_value, code) for source_value, code in codes.items()]
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def shape(text: Column | str) -> Column:
    """Return a string's format mask, replacing each ASCII digit with 9 and each ASCII letter with A."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "A")


def most_frequent(text: Column | str, count_column: str) -> Column:
    """Aggregate to the non-null string with the highest count. Ties go to the one that sorts first."""
    text = F.col(text) if isinstance(text, str) else text
    return F.min(
        F.when(text.isNotNull(), F.struct(-F.col(count_column), text.alias("text")))
    )["text"]
