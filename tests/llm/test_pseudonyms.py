import re
from datetime import datetime
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, with_conflicting_columns
from tests.support import get_physical_plan, values
from tillhouse.llm.feistel import permute
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.operators.frames import literal_frame

# The secret and all identifiers are synthetic or are examples published by their issuers.
SECRET = "made-up secret"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "social_security",
    "192.0.2.44": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "29-02-2024": "date",
    "02/29/2024": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doe7@mail.example.com": "email",
}
INVALID_IDENTIFIERS = "4111111111111112 DE00370400440532013000 666-45-6789 300.1.1.1 1.2.3.4.5 2023-02-29 x4111111111111111 v4.0 1999"


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    return [
        row[1:]
        for row in values(pseudonymize(documents(spark, texts), secret, **options))
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = pseudonymize_texts(
        spark, [f"😀 see {value}." for value in VALID_IDENTIFIERS]
    )
    expected = [
        [{"kind": kind, "start": 6, "end": 6 + len(value)}]
        for value, kind in VALID_IDENTIFIERS.items()
    ]
    assert [spans for _, spans in results] == expected
    return {value: text[6:-1] for value, (text, _) in zip(VALID_IDENTIFIERS, results)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_feistel_network_is_invertible_permutation(spark):
    domain = sorted(map(list, product(range(3), range(10), range(7))))
    radices = F.lit([3, 10, 7])
    key = F.lit("key")
    df = literal_frame(spark, [(value,) for value in domain], "value array<int>")
    permuted_df = df.withColumn("image", permute(F.col("value"), radices, key))
    rows = values(
        permuted_df.withColumn(
            "back", permute(F.col("image"), radices, key, inverse=True)
        )
    )
    assert (
        sorted(permuted for _, permuted, _ in rows)
        == [restored for _, _, restored in rows]
        == domain
    )
    assert sum(value == permuted for value, permuted, _ in rows) < 10


def test_pseudonymization_changes_values_and_preserves_format(pseudonyms):
    def to_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    assert all(
        value != pseudonym and to_mask(value) == to_mask(pseudonym)
        for value, pseudonym in pseudonyms.items()
    )
    card_digits = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonyms["DE89370400440532013000"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(pseudonyms["192.0.2.44"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "29-02-2024": "%d-%m-%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date_str], fmt)
                for date_str, fmt in formats.items()
            }
        )
        == 1
    )


def test_restore_requires_original_secret(spark, pseudonyms):
    text = " ".join([*VALID_IDENTIFIERS, INVALID_IDENTIFIERS])
    ((pseudonymized, spans),) = pseudonymize_texts(spark, [text])
    assert pseudonymized == " ".join([*pseudonyms.values(), INVALID_IDENTIFIERS])
    assert [text[span["start"] : span["end"]] for span in spans] == list(
        VALID_IDENTIFIERS
    )
    assert pseudonymize_texts(spark, [pseudonymized], restore=True) == [(text, spans)]
    assert (
        pseudonymize_texts(spark, [pseudonymized], "another", restore=True)[0][0]
        != text
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, pseudonyms):
    long_text = "x" * 1_000_000 + " 192.0.2.44" * 2000 + " " + "7" * 100_000
    df = pseudonymize(
        with_conflicting_columns(
            documents(spark, [None, "", INVALID_IDENTIFIERS, long_text, long_text])
        ),
        SECRET,
    )
    expected = long_text.replace("192.0.2.44", pseudonyms["192.0.2.44"])
    assert values(df.select("doc_id", "text", F.size("identifiers"), "found")) == [
        (doc_id, text, count, "extra")
        for doc_id, (text, count) in enumerate(
            [
                (None, 0),
                ("", 0),
                (INVALID_IDENTIFIERS, 0),
                (expected, 2000),
                (expected, 2000),
            ]
        )
    ]
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Arrow", "Exchange")
    )
    assert pseudonymize_texts(spark, []) == []
