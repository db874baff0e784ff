"""PII identifier formats: how each is detected, validated and pseudonymized using a digit permutation.

Every rewrite is format-preserving: the result has the same length and punctuation, and is still valid.
"""

from collections.abc import Callable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.feistel import let

# Takes an array of digits and an array of their radices, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]

_EPOCH_DATE = date(1900, 1, 1)
# The years 1900 to 2099 have 17 x 4297 days.
_DAY_RADICES = [17, 4297]
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


class IdentifierFormat(NamedTuple):
    """``pattern`` is a Java regex without capturing groups. ``rewrite`` is only applied to valid values."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    rewrite: Callable[[Column, Permutation], Column]


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_matches(
    value: Column, replacements: Column, pattern: str = "[0-9]"
) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = F.zip_with(
        F.split(value, pattern, -1),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(parts, "")


def _permute_digits(numbers: Column, permutation: Permutation) -> Column:
    return let(
        numbers, lambda arr: permutation(arr, F.array_repeat(F.lit(10), F.size(arr)))
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, n: acc + n)


def _luhn_remainder(numbers: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(numbers), lambda n, i: F.when(i % 2 == 1, doubled[n]).otherwise(n)
    )
    return _array_sum(terms) % 10


def _rewrite_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""
    numbers = _extract_numbers(value)
    payload = F.concat(
        F.slice(numbers, 1, 2),
        _permute_digits(F.slice(numbers, 3, F.size(numbers) - 3), permutation),
    )
    with_check_digit = let(
        payload,
        lambda arr: F.array_append(
            arr, (10 - _luhn_remainder(F.array_append(arr, 0))) % 10
        ),
    )
    return _replace_matches(value, with_check_digit)


def _iban_remainder(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & F.substring(value, 3, 2).between("02", "98")


def _rewrite_iban(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and bank code letters and recomputing the check digits."""
    permuted_bban = _replace_matches(
        F.substr(value, F.lit(5)),
        _permute_digits(_extract_numbers(F.substr(value, F.lit(5))), permutation),
    )

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - _iban_remainder(
            F.concat(F.left(value, F.lit(2)), F.lit("00"), bban)
        )
        return F.concat(
            F.left(value, F.lit(2)), F.format_string("%02d", check_digits), bban
        )

    return let(permuted_bban, build_iban)


def _rewrite_social_security(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group 01-99 and serial 0001-9999."""
    parts = _extract_numbers(value, "[0-9]+")
    ranks = F.array(
        parts[0] - F.when(parts[0] > 666, 2).otherwise(1), parts[1] - 1, parts[2] - 1
    )

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return let(permutation(ranks, F.lit([898, 99, 9999])), format_ssn)


def _rewrite_phone(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the country code so its international and national forms still match."""
    country_code = F.regexp_extract(
        value, r"^\+(?:[17]|[0-9]{2,3}(?![0-9])|[0-9]{2})", 0
    )
    national_number = F.substr(value, F.length(country_code) + 1)
    return F.concat(
        country_code,
        _replace_matches(
            national_number,
            _permute_digits(_extract_numbers(national_number), permutation),
        ),
    )


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        _extract_numbers(value, "[0-9]+"), lambda octet: octet < 256
    ) & ~value.rlike(r"\b0[0-9]")


def _rewrite_ipv4(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count: 0-9, 10-99 or 100-255."""
    octets = _extract_numbers(value, "[0-9]+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    ranks = permutation(
        F.zip_with(octets, lower_bounds, lambda octet, lower: octet - lower), radices
    )
    return F.concat_ws(
        ".",
        F.zip_with(
            ranks, lower_bounds, lambda rank, lower: (rank + lower).cast("string")
        ),
    )


def _apply_date_format(value: Column, func: Callable[[str], Column]) -> Column:
    day_first = F.when(value.rlike("^[0-9]{2}-"), func("dd-MM-yyyy"))
    other_formats = [
        F.when(value.contains(separator), func(fmt))
        for separator, fmt in _DATE_FORMATS.items()
    ]
    return day_first.otherwise(F.coalesce(*other_formats))


def _days_since_epoch(value: Column) -> Column:
    """Return the number of days since ``_EPOCH_DATE``, or null for an invalid date."""
    normalized = F.regexp_replace(value, "^(..)/(..)/(....)$", "$3-$1-$2")
    return F.datediff(
        F.regexp_replace(normalized, "^(..)[.-](..)[.-](....)$", "$3-$2-$1").try_cast(
            "date"
        ),
        F.lit(_EPOCH_DATE),
    )


def _rewrite_date(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a date. A given date maps to the same output date regardless of its format."""
    low_radix = _DAY_RADICES[1]
    day_digits = let(
        _days_since_epoch(value),
        lambda days: F.array(F.floor(days / low_radix), days % low_radix),
    )
    permuted = permutation(day_digits, F.lit(_DAY_RADICES))
    new_date = let(
        permuted,
        lambda arr: F.date_add(F.lit(_EPOCH_DATE), arr[0] * low_radix + arr[1]),
    )
    return let(
        new_date,
        lambda date_col: _apply_date_format(
            value, lambda fmt: F.date_format(date_col, fmt)
        ),
    )


def _rewrite_email(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize the local part, mapping letters to same-case letters and digits to digits. The domain is unchanged."""
    local_part = F.substring_index(value, "@", 1)
    chars = F.regexp_extract_all(local_part, F.lit("[A-Za-z0-9]"), 0)
    alphabets = F.transform(
        chars,
        lambda char: F.when(char <= "9", digits)
        .when(char <= "Z", ascii_uppercase)
        .otherwise(ascii_lowercase),
    )
    ranks = F.zip_with(
        chars, alphabets, lambda char, alphabet: F.ascii(char) - F.ascii(alphabet)
    )
    permuted = permutation(
        ranks, F.transform(alphabets, lambda alphabet: F.length(alphabet))
    )
    replacements = F.zip_with(
        permuted,
        alphabets,
        lambda rank, alphabet: F.substr(alphabet, rank + 1, F.lit(1)),
    )
    return F.concat_ws(
        "@",
        _replace_matches(local_part, replacements, "[A-Za-z0-9]"),
        F.substring_index(value, "@", -1),
    )


# If several formats match at the same position, the first one listed takes precedence.
FORMATS = (
    IdentifierFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        lambda value: ~value.contains(".."),
        _rewrite_email,
    ),
    IdentifierFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)",
        _is_iban,
        _rewrite_iban,
    ),
    IdentifierFormat(
        "card",
        "[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        lambda value: _luhn_remainder(_extract_numbers(value)) == 0,
        _rewrite_card,
    ),
    IdentifierFormat(
        "social_security",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        _rewrite_social_security,
    ),
    IdentifierFormat(
        "ip_address", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _is_ipv4, _rewrite_ipv4
    ),
    IdentifierFormat(
        "date",
        r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:-[0-9]{2}-|\.[0-9]{2}\.|/[0-9]{2}/)(?:19|20)[0-9]{2}",
        lambda value: _days_since_epoch(value).isNotNull(),
        _rewrite_date,
    ),
    IdentifierFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+[1-9](?:[ -]?[0-9]){7,14}",
        lambda value: F.size(_extract_numbers(value)).between(8, 15),
        _rewrite_phone,
    ),
)
