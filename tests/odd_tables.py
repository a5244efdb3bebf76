"""Generate small input tables with a high proportion of edge cases.

All names, phone numbers, emails and malformed strings are synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import day, write_tables

PRICES = [
    -10,
    0,
    0.5,
    49.99,
    50,
    99.99,
    100,
    100.5,
    1400.25,
    9999.99,
    10000,
    20000,
    20000.01,
    49999.99,
    50000,
]
LARGE_PRICES = [50000.01, 60000, 150000, 150000.01, 1000000, 1000000.01]
PRICE_TEXTS = [
    *(
        "",
        "  ",
        "0,70",
        " 0,5",
        "0.70",
        "-0,005",
        "00,5",
        "49,995",
        "49,9949999",
        " 120 ",
        "1e3",
        "NaN",
        "+100",
    ),
    *(
        "100,",
        ",5",
        "1 000,5",
        '"100"',
        "1;2",
        "100\n",
        "a\r\nb",
        "\t100",
        "１００",
        "100 руб.",
        "\\",
        "#1",
    ),
    *("999999999999,995", "999999999999,995", "1000000000000", "75," + "4" * 60),
]
DATE_TEXTS = [
    *(
        "",
        " ",
        "00.00.0000",
        " 00.00.0000 ",
        "29.02.2016",
        "29.02.2017",
        "31.04.2017",
        "1.1.2017",
        " 5.3.2016 ",
    ),
    *(
        "2016-03-05",
        "05.03.16",
        "05.03.2016 14:05",
        "05.03.2016\n",
        "001.03.2016",
        "05.13.2016",
        "01.01.0000",
    ),
    *(
        "0.1.2016",
        "22.08.2019",
        "31.12.2012",
        "05.10.1582",
        "уточняется",
        "2018 или 2014",
        "٠٥.٠٣.٢٠١٦",
    ),
]
PROPERTY_TEXTS = [
    "2.5",
    " 10 ",
    "0",
    "0.000001",
    "999999999.999999",
    "2,5",
    "-1",
    "1.",
    "3 кг",
    "",
    " ",
    "5\n",
]
COLOURS = ["красный", "Красный", " red ", "😀", "ﬁ"]
EMAILS = [
    *(
        "",
        " ",
        "a_b@example.org",
        "a@example.org\n",
        "a@b",
        "ёж@example.org",
        "aб@example.org",
        ".a@example.org",
    ),
    *(
        "иван@example.org",
        "ИВАН@EXAMPLE.ORG",
        "a@@example.org",
        "a@example..org",
        "x" * 101,
    ),
    *(
        f"{local}@example.org"
        for local in ("a" * 32, "a" * 33, "a" * 31 + ".", "a" * 30 + "-")
    ),
]
STATUSES = [
    "новый",
    "в работе",
    "завершён",
    "отменён",
    "Новый",
    "новый ",
    "завершен",
    "завершён",
    "",
]
LONG_TEXTS = ["", 'a;"b"\n', "я" * 32767 + "a", "я" * 32768]


class _RandomDataGenerator(random.Random):
    def pick(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.2
    ) -> object:
        """Return a random edge case or null with probability ``edge_case_rate``, otherwise ``default``."""
        return (
            self.choice([*edge_cases, None])
            if self.random() < edge_case_rate
            else default
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _orders(
    rng: _RandomDataGenerator, count: int, start_date: str, num_days: int
) -> list[tuple]:
    """Generate orders concentrated around month boundaries and price thresholds."""
    rows = []
    for order_id in range(count):
        order_date = day(start_date, int(num_days * math.sqrt(rng.random())))
        if rng.random() < 0.5:
            order_date = order_date.replace(day=1) - timedelta(days=rng.randrange(3))
        rows.append(
            (
                rng.pick(order_id, [0, 1, -5, 2**40], 0.1),
                rng.pick(rng.randrange(count // 3), [0, -1, 2**62], 0.06),
                rng.pick(
                    rng.randrange(5000, 900000) / 100, PRICES + LARGE_PRICES * 2, 0.6
                ),
                rng.pick(order_date, [day("2019-08-22"), day("2015-12-31")], 0.04),
            )
        )
    return rows


def _order_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def to_raw_date(order_date: object) -> str | None:
        return rng.pick(order_date and f"{order_date:%d.%m.%Y}", DATE_TEXTS)

    at_bulk_limit = [(9000, 7000, 100, day("2016-01-01", n % 700)) for n in range(2000)]
    above_bulk_limit = [(9001, 7001, 100, day("2017-05-01"))] * 2000 + [
        (9002, 7001, 100, day("2019-01-01"))
    ]
    export = [
        (
            order_id,
            user_id,
            rng.pick(f"{price or 0:.3f}".replace(".", ","), PRICE_TEXTS),
            to_raw_date(order_date),
        )
        for order_id, user_id, price, order_date in _orders(rng, 900, "2016-01-01", 760)
    ]
    archive = [
        (
            order_id,
            user_id,
            rng.pick(price, [math.nan, math.inf, -math.inf, 1e30, 49.996, -0.0], 0.05),
            to_raw_date(order_date),
        )
        for order_id, user_id, price, order_date in _orders(
            rng, 1500, "2012-12-01", 2215
        )
    ]
    return {
        "order_log": rng.with_copies(_orders(rng, 900, "2016-01-01", 760))
        + at_bulk_limit
        + above_bulk_limit,
        "order_export": rng.with_copies(export)
        + [(7, 7, "999999999999,999", "01.02.2016")] * 2,
        "order_archive": rng.with_copies(archive)
        + [(1155915, 3, p, "03.03.2016") for p in (-2086.0, None)],
    }


def _card_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    transactions = [
        (
            txn_id,
            rng.choice([3, rng.randrange(70)]),
            rng.pick(
                20170701 + rng.randrange(3),
                [0, 170701, 20170229, 20171301, 100000101, -20170701, 2**62],
            ),
            rng.pick(
                rng.choice([0, 5, 959, 2359]), [-1, 60, 2400, 1275, 120000, 2**62]
            ),
            rng.pick(rng.choice([704, 705, 1, 100]), [0, -704, -1, 10**12]),
        )
        for txn_id in range(300)
    ]
    accounts = [
        (account_id, rng.pick(1000, [0, -1000, 1, 2**62], 0.3))
        for account_id in range(-5, 60)
    ]
    return {"card_accounts": accounts, "card_transactions": transactions}


def _basket_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    lines = [
        (
            n,
            rng.pick(rng.randrange(300), [0, 9001, -77]),
            rng.pick(rng.randrange(45), [1]),
            rng.pick(rng.randrange(1, 5), [0, -4, 2**31 - 1]),
            rng.pick(19.99, [math.nan, -1.0]),
        )
        for n in range(600)
    ]
    values = [
        (
            n,
            rng.pick(rng.randrange(40), [1]),
            rng.pick(rng.choice([1, 1, 2, 3]), [0, 9]),
            rng.pick(rng.choice(["2.5", "5", "0.4"]), PROPERTY_TEXTS + COLOURS, 0.7),
        )
        for n in range(200)
    ]
    return {
        "basket_lines": rng.with_copies(lines),
        "product_values": rng.with_copies(values),
    }


def _traveller_details(rng: _RandomDataGenerator) -> tuple:
    return (
        rng.pick("Анна", ["", "я" * 100, "😀" * 101]),
        rng.pick("Тестова", ["тестова", "x" * 101]),
        rng.pick(
            70000000000 + rng.randrange(200), [0, -7000000000, 9999999999, 100000000000]
        ),
        rng.pick(
            rng.choice(["u{}@example.org", "U{}@Example.org"]).format(
                rng.randrange(200)
            ),
            EMAILS,
            0.4,
        ),
        rng.pick("ул. Примерная, 1", LONG_TEXTS, 0.05),
        rng.pick(None, LONG_TEXTS, 0.05),
        rng.pick(rng.choice([1, 7, 7]), [0, 99]),
    )


def _travel_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    start = datetime(2018, 1, 1)

    def random_id(count: int) -> int | None:
        return rng.pick(rng.randrange(count), [-1, 4294967295, 4294967296], 0.06)

    def random_timestamp() -> datetime:
        return start + timedelta(hours=12 * rng.randrange(6))

    travellers = [
        (n, *_traveller_details(rng), start, rng.pick(None, [start]))
        for n in range(-2, 120)
    ]
    edits = []
    for edit_id in range(200):
        traveller = rng.choice(travellers[:50])
        details = rng.choice(
            [
                traveller[1:8],
                traveller[1:8],
                travellers[0][1:8],
                _traveller_details(rng),
            ]
        )
        edits.append(
            (edit_id, random_timestamp(), rng.pick(traveller[0], [999, None]), *details)
        )
    hotels = [
        (
            n,
            rng.pick("Отель", ["x" * 301]),
            rng.pick(n % 9, [-1]),
            rng.pick("пляж", LONG_TEXTS),
            rng.pick("***", ["not category", "******", "", "*** "]),
            random_id(4),
            random_id(4),
            rng.pick(None, LONG_TEXTS),
        )
        for n in range(40)
    ]
    tickets = [
        (
            n,
            rng.pick(1, [2]),
            rng.pick(random_timestamp(), []),
            rng.pick(random_timestamp(), [], 0.05),
            rng.pick(random_id(125), [5]),
            random_id(5),
            random_id(5),
            rng.pick(None, [1, -1]),
            rng.pick("yes", ["no", "Yes", ""]),
            rng.pick(None, LONG_TEXTS, 0.03),
            "отдых",
            random_id(33),
            rng.pick(1000.5, [0, -5, 99999999.99, 100000000, -100000000]),
            rng.pick(None, [1, 2]),
            random_id(3),
        )
        for n in range(300)
    ]
    statuses = [
        (rng.pick(rng.randrange(320), [4]), rng.pick(rng.choice(STATUSES), []))
        for _ in range(200)
    ]
    return {
        "travellers": travellers,
        "traveller_edits": rng.with_copies(edits),
        "hotels": hotels,
        "tickets": rng.with_copies(tickets),
        "ticket_statuses": rng.with_copies(statuses),
    }


def _auxiliary_travel_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    """Generate the travel schema's lookup and link tables, plus ID change and delete requests."""

    def build_rows(table: str, count: int, **upper_bounds: int) -> list[dict]:
        return [
            {"table_name": table, "id": row_id, "name": "x"}
            | {
                column: rng.pick(rng.randrange(bound), [-1, 999], 0.1)
                for column, bound in upper_bounds.items()
            }
            for row_id in range(count)
        ]

    row_counts = {
        "channels": 8,
        "countries": 5,
        "airports": 5,
        "payment_methods": 3,
        "bonus_programs": 3,
        "cities": 8,
    }
    row_counts |= {"food_types": 4, "room_counts": 3, "tours": 4, "photos": 3}
    lookups = [
        row for table, count in row_counts.items() for row in build_rows(table, count)
    ]
    lookups += build_rows("room_types", 4, number_of_rooms=3) + build_rows(
        "tour_photos", 5, id_photo_bank=3, id_tour=4
    )
    lookups += build_rows("country_airports", 2, id_countries=5, id_airport_name=5)
    lookups += build_rows(
        "transfers", 1, transfer_in_the_country=5, transfer_in_the_airport=5
    )
    lookups += [
        {"table_name": "cities", "id": invalid_id} for invalid_id in (None, 2**31)
    ] + [{"table_name": "Channels", "id": 99}]
    links = build_rows("traveller_groups", 6, id_group=4) + build_rows(
        "group_members", 25, id_group=4, id_client=60
    )
    links += build_rows("ticket_payments", 40, id_ticket=300, id_payment_methods=3)
    links += build_rows("ticket_bonuses", 40, id_ticket=300, id_bonus_program=3)

    row_counts |= {"travellers": 120, "hotels": 40, "room_types": 4}
    changes = [
        (
            request_id,
            rng.pick(table, [f"{table} ", "tickets"], 0.05),
            rng.pick(rng.randrange(row_counts[table]), [-1, 999]),
            rng.pick(
                1000 + rng.randrange(80),
                [1, -5, 2**31 - 1, 2**31, 2**32 - 1, 2**32, -(2**31) - 1],
                0.4,
            ),
        )
        for request_id, table in enumerate(
            rng.choices([*row_counts, *["travellers"] * 6], k=200)
        )
    ]
    deletes = [
        (request_id, table, rng.pick(rng.randrange(120), [999]))
        for request_id, table in enumerate(
            rng.choices(["travellers", "travellers", "tickets", "Tickets", None], k=60)
        )
    ]
    tables = {
        "travel_lookups": lookups,
        "travel_links": links,
        "travel_id_changes": changes,
        "travel_deletes": deletes,
    }
    return {name: rng.with_copies(table) for name, table in tables.items()}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``. The data is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _order_tables(rng)
        | _card_tables(rng)
        | _basket_tables(rng)
        | _travel_tables(rng)
    )
    tables |= _auxiliary_travel_tables(rng)
    duplicate_txns = [
        (-txn_id, *row[1:])
        for txn_id, row in enumerate(tables["card_transactions"][:40], start=1000)
    ]
    tables["card_transactions"] += duplicate_txns
    return write_tables(output_dir, **tables)
