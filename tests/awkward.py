"""A small synthetic e-commerce dataset that combines many edge cases, including deliberately malformed values.

Values are sampled from short lists, so ties, duplicates and collisions are common. The data is skewed: one user,
one product and one order each account for about a third of their table.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import CSV_HEADER, CSV_RECORD

USER_IDS = [
    "u1",
    "U1",
    " u1 ",
    "u1\t",
    "u2",
    "U2",
    "é3",
    "u\u00a04",
    "",
    " ",
    "x" * 300,
    None,
]
USER_IDS += [f"n{number}" for number in range(25)]
PRODUCT_IDS = [
    "p1",
    "P1 ",
    "p2",
    "p3",
    "ö4",
    "\U0001f4e6",
    "ａ",
    "",
    None,
    *[f"q{number}" for number in range(12)],
]
DATES = [
    "15-03-2024",
    "10-03-2024",
    "29-02-2024",
    "01-01-2024",
    "14-05-2024",
    "15-05-2024",
    "30-06-2024",
]
DATES += [
    "01-07-2024",
    "01-10-2024",
    "03-11-2024",
    "31-12-2024",
    "01-01-2025",
    "02-01-2025",
    "01-01-1970",
]
EDGE_CASE_DATES = [
    "29-02-2023",
    "1-2-2024",
    "2024-03-15",
    "2024-02-30",
    "15/03/2024",
    "15-03-2024 00:00",
    "15-03-2024\n",
]
EDGE_CASE_DATES += [
    "01-01-0000",
    "01-01-0001",
    "10-10-1582",
    "31-12-9999",
    "١٥-٠٣-٢٠٢٤",
    " 15-03-2024",
    "",
    "soon",
    None,
]
CATEGORIES = [
    "Books",
    "Books",
    "Toys",
    "Home & Kitchen",
    "Beauty",
    "beauty",
    "Books ",
    "Bücher",
    "",
    None,
]
PAYMENT_METHODS = [
    "UPI",
    "upi ",
    "Credit Card",
    "credit card",
    "Cash on Delivery",
    "Chèque",
    "",
    None,
]
PRICES = ["10.00"] * 6 + [
    "10.01",
    "9.99",
    "0.01",
    "0.02",
    "0.00",
    "-5.00",
    "-0.01",
    "1000.00",
    "99999999.99",
    None,
]
DISCOUNTS = [
    "0.00",
    "0.00",
    "12.49",
    "12.50",
    "100.00",
    "100.01",
    "-0.50",
    "999.99",
    None,
]
CURRENCIES = ["EUR", "eur ", "GBP", "gbp", "SEK", "NOK", "XXX", "€", "", " ", None]
STATUSES = [
    "PENDING",
    "PENDING",
    " pending",
    "COMPLETED",
    "CANCELLED",
    "REFUNDED",
    "ON_HOLD",
    "",
    None,
]
DELETION_REASONS = [
    "USER_REQUEST",
    "LEGAL_OBLIGATION",
    "user_request",
    "WHIM",
    "",
    None,
]

# Timestamps at and around run boundaries, in DST gaps and overlaps, and outside the year.
LOAD_TIMESTAMPS = [
    "2023-12-30 12:00",
    "2024-01-01 01:00",
    "2024-03-10 02:30",
    "2024-03-15 18:59:59.999999",
    "2024-03-15 19:00",
]
LOAD_TIMESTAMPS += [
    "2024-03-31 23:59:59.999999",
    "2024-04-01",
    "2024-06-30 23:00",
    "2024-07-01",
    "2024-10-01",
    "2025-01-02",
]
LOAD_TIMESTAMPS += [
    "2024-11-03 01:30",
    "2024-11-30 21:00",
    "2024-12-01",
    "2024-12-10 20:00",
    "2024-12-16",
    "2025-01-01",
]
LOAD_TIMESTAMPS += [f"2024-08-{day:02d} 10:00:00.5" for day in range(1, 12)]

# Each pair's keys concatenate to the same string, so their transaction IDs collide even if only one has a valid date.
KEY_COLLISION_ROWS = [
    {"user_id": "a-b", "product_id": "c", "loaded_at": "2024-03-15 19:00"},
    {"user_id": "a", "product_id": "b-c", "loaded_at": "2024-03-15 19:00"},
    {"user_id": "d", "product_id": "e-f", "loaded_at": "2024-03-15 19:00"},
    {
        "user_id": "d",
        "product_id": "e",
        "purchase_date": "f-15-03-2024",
        "loaded_at": "2024-12-16",
    },
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    purchases = _generate_purchases(rng, 700)
    tables = {
        "raw_ecommerce_data": purchases,
        "raw_regional_data": [
            row | {"currency": rng.choice(CURRENCIES)}
            for row in _generate_purchases(rng, 150)
        ],
        "order_status_events": _generate_status_events(rng, purchases),
        "gdpr_deleted_users": _generate_deletion_requests(rng),
        "exchange_rates": _build_exchange_rates(),
        "value_mappings": _build_value_mappings(),
        "landing_lines": _generate_landing_lines(rng),
    }
    regional_events = _generate_status_events(rng, tables["raw_regional_data"])
    return tables | {
        "regional_status_events": [
            row | {"currency": CURRENCIES[row["event_id"] % 11]}
            for row in regional_events
        ],
        "upload_lines": _generate_upload_lines(rng, tables["landing_lines"]),
    }


def _generate_purchases(rng: Random, count: int) -> list[dict]:
    def generate_attributes() -> dict:
        return {
            "category": rng.choice(CATEGORIES),
            "price_rs": rng.choice(PRICES),
            "discount": rng.choice(DISCOUNTS),
            "payment_method": rng.choice(PAYMENT_METHODS),
            "loaded_at": rng.choice(LOAD_TIMESTAMPS),
        }

    def generate_row() -> dict:
        return generate_attributes() | {
            "user_id": "guest" if rng.random() < 1 / 3 else rng.choice(USER_IDS),
            "product_id": "hit" if rng.random() < 1 / 3 else rng.choice(PRODUCT_IDS),
            "purchase_date": rng.choice(
                EDGE_CASE_DATES if rng.random() < 0.2 else DATES
            ),
            "final_price_rs": rng.choice(PRICES),
        }

    rows = [generate_row() for _ in range(count)]
    duplicates = rng.choices(rows, k=count // 10)
    corrections = [
        row | generate_attributes() for row in rng.choices(rows[:40], k=count // 4)
    ]
    late_arrivals = [
        generate_row()
        | {
            "user_id": f"late{n % 7}",
            "product_id": f"new{n % 5}",
            "loaded_at": rng.choice(LOAD_TIMESTAMPS[12:17]),
        }
        for n in range(20)
    ]
    return [*rows, *duplicates, *corrections, *late_arrivals, *KEY_COLLISION_ROWS]


def _generate_status_events(rng: Random, purchases: list[dict]) -> list[dict]:
    key_columns = ("user_id", "product_id", "purchase_date", "final_price_rs")
    orders = [{name: row[name] for name in key_columns} for row in purchases[:30]] + [
        {"user_id": "never bought"}
    ]
    hot_key = next(order for order in orders if None not in order.values())
    events = [
        (hot_key if rng.random() < 1 / 3 else rng.choice(orders))
        | {
            "event_id": event_id,
            "order_status": rng.choice(STATUSES),
            "new_final_price": rng.choice(PRICES),
            "changed_at": datetime(2024, 3, 8, 2, 30)
            + timedelta(hours=24 * rng.randrange(9))
            + _random_jitter(rng),
            "loaded_at": rng.choice(LOAD_TIMESTAMPS),
        }
        for event_id in rng.sample(range(-50, 1000), 200)
    ]
    return events + rng.choices(events, k=30)


def _random_jitter(rng: Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))


def _generate_deletion_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "user_id": rng.choice(
                ["u2", " U2", "É3", "", "n1", "n2", "late1", "nobody", None]
            ),
            "requested_at": rng.choice(LOAD_TIMESTAMPS[4:9]),
            "deleted_reason": rng.choice(DELETION_REASONS),
        }
        for request_id in rng.sample(range(100), 30)
    ]


def _build_exchange_rates() -> list[dict]:
    quotes = [
        ("USD", "GBP", "0.750000", "2024-02-29"),
        ("USD", "GBP", "0.750000", "2024-02-29"),
        ("USD", "GBP", "0.499999", "2024-07-01"),
        ("USD", "GBP", "0.500000", "2024-07-01"),
        ("USD", "GBP", "0.812345", "2031-01-01"),
        ("USD", "GBP", None, "2032-01-01"),
        ("USD", "GBP", "9.000000", None),
        ("usd", "GBP", "8.000000", "2033-01-01"),
        ("USD", "GBP ", "7.000000", "2024-10-01"),
        ("USD", "JPY", "-150.000000", "1969-12-31"),
        ("USD", "CHF", "0.000000", "2024-11-03"),
        ("EUR", "GBP", "0.850000", "2024-03-15"),
        ("GBP", "EUR", "1.180000", "2024-01-01"),
        ("GBP", "GBP", "2.000000", "2024-01-01"),
        ("SEK", "USD", "0.095000", "2024-01-01"),
        ("SEK", "EUR", "0.087000", "2024-01-01"),
        ("NOK", "DKK", "0.640000", "2024-01-01"),
        ("DKK", "NOK", "1.560000", "2024-01-01"),
        ("DKK", "SEK", "1.520000", "2024-01-01"),
        ("XXX", "XXX", "1.000000", "2024-01-01"),
        ("", 'a "b", c', "1.000000", "2024-01-01"),
        (None, None, None, None),
    ]
    return [
        dict(zip(("currency_from", "currency_to", "rate", "effective_date"), quote))
        for quote in quotes
    ]


def _build_value_mappings() -> list[dict]:
    entries = [
        ("category", "Books", "BOOKS"),
        ("category", "Books", "BOOKS"),
        ("category", "Beauty", "COSMETICS"),
        ("category", "Beauty", "BEAUTY"),
        ("category", "Toys", None),
        ("category", "", "BLANK"),
        ("Category", "Bücher", "BOOKS"),
        ("payment_method", "Home & Kitchen", "MISPLACED"),
        ("payment_method", "UPI", "UPI"),
        ("payment_method", "Credit Card", "CREDIT_CARD"),
        (None, "Chèque", "CHEQUE"),
    ]
    return [
        dict(zip(("field_name", "source_value", "standard_value"), entry))
        for entry in entries
    ]


def _generate_landing_lines(rng: Random) -> list[dict]:
    texts = [
        "u1",
        " u2 ",
        '"u,3"',
        '"say ""hi"""',
        '""',
        "",
        'a"b',
        '"open',
        '"a"b',
        "é",
        "a\rb",
        "\\",
        "#",
    ]
    amounts = ["1", "1.5", "-0.25", "007", "", '"4.20"'] * 3 + [
        "1.234",
        "$4.20",
        '"4,20"',
        "1e3",
        " 1",
        "1.",
        "1000",
    ]

    def generate_records(count: int) -> list[str]:
        field_choices = (
            texts,
            texts[:5],
            ["Books", "Toys", ""],
            amounts,
            amounts,
            amounts,
            texts[:6],
            DATES,
        )
        return [
            ",".join(rng.choice(choices) for choices in field_choices)
            for _ in range(count)
        ]

    files = {
        "plain.csv": [
            CSV_HEADER,
            *generate_records(150),
            "",
            " ",
            CSV_HEADER,
            CSV_RECORD + ",",
            "u1,p1",
            CSV_RECORD,
            CSV_RECORD,
        ],
        "with mark & space+.csv": [
            "\ufeff" + CSV_HEADER.lower(),
            *generate_records(40),
        ],
        "_reordered.csv": [
            ",".join(f'"{name}"' for name in CSV_HEADER.split(",")[::-1]),
            "01-01-2024,UPI,9,0,9,Toys,p,u",
        ],
        "unreadable.csv": [CSV_HEADER, "no fields"],
        "header_only.csv": [CSV_HEADER, ""],
        "blank_header.csv": ["", CSV_HEADER, CSV_RECORD],
        "collision.csv": [CSV_HEADER + ",user id", CSV_RECORD + ",u1"],
        "wrong.csv": [CSV_HEADER.replace("Category", "Kind"), CSV_RECORD],
        "upper.CSV": [CSV_HEADER, CSV_RECORD],
        "partial.csv.tmp": [CSV_HEADER, CSV_RECORD],
    }
    lines = [
        {
            "file_name": name,
            "line_no": 3 * i - 1,
            "line_text": text,
            "arrived_at": rng.choice(LOAD_TIMESTAMPS),
        }
        for name, file_lines in files.items()
        for i, text in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))


def _generate_upload_lines(rng: Random, landing_lines: list[dict]) -> list[dict]:
    """Generate re-uploads of landed files: with the same name, renamed to sort first, and mixed with new records."""
    reuploaded = [
        line | {"arrived_at": rng.choice(LOAD_TIMESTAMPS)}
        for line in landing_lines
        if line["file_name"] != "plain.csv"
    ]
    renamed = [
        line | {"file_name": f".copy of {line['file_name']}"} for line in landing_lines
    ]
    texts = [
        CSV_HEADER,
        CSV_RECORD.replace("100.00", '"100"'),
        CSV_RECORD.replace("u1", "U1"),
        CSV_RECORD.replace("u1", "U1"),
    ]
    late_file = {"file_name": "z 10:30.csv", "arrived_at": "2026-01-01"}
    mixed = [
        late_file | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    return [*reuploaded, *renamed, *mixed]
