"""Generate small exports full of edge cases: nulls, duplicates, ties, hot keys and boundary timestamps.

All names, addresses and malformed strings are synthetic test data.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Load times, report dates and a timestamp in a daylight saving time gap.
_BOUNDARIES = [
    *[
        datetime(year, month, 1)
        for year, month in (
            (2022, 1),
            (2024, 1),
            (2024, 7),
            (2025, 1),
            (2025, 7),
            (2026, 1),
        )
    ],
    datetime(2024, 3, 10, 2, 30),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(days=7),
    timedelta(days=28),
]
_NAMES = [
    "mARY-ann",
    "Mary-ann",
    "d'ORVESK",
    " two  BLANKS ",
    "",
    "éLODIE",
    "ИВАН петров",
    "tab\tbed",
    "no\xa0break",
]
_STATES = ["north vale", "NORTH VALE", "Southmoor", "", " eastfold"]
_BRANDS = ["Acorn", "ACORN", " Acorn", "Birch", ""]
_AMOUNTS = [
    0.0,
    0.01,
    0.05,
    0.15,
    1.05,
    2.5,
    3.0,
    7.5,
    9.99,
    10.0,
    12.0,
    30.0,
    -3.0,
    -0.05,
    1234.5,
    99_999_999.99,
]
_RESCUED_DATA = [
    '{"quantity":" 3 ","_file_path":"a"}',
    '{"total_amount":"12.5","total_amount ":"1","Quantity":"2"}',
    '{"quantity":4,"total_amount":null,"note":{"quantity":"5"}}',
    '{"quantity":"1234567890","total_amount":"1.234"}',
    '{"quantity":"7"} trailing',
    '{"quantity":"7","total_am',
    "{'quantity':'7'}",
    '[{"quantity":"7"}]',
    '{"_file_path":"a"}',
    "{}",
    "null",
    "",
]
_DATE_STRINGS = [
    "2024-02-29",
    " 2024-03-10 02:30:00 ",
    "2023-02-29",
    "1899-12-31",
    "2024-01-01 24:00:00",
    "1.2.24",
    "",
]
_NUMBER_STRINGS = [
    "7",
    " -007 ",
    "1234567890",
    "1.5",
    "1.234",
    "1,50",
    "+1",
    "NaN",
    "1e3",
    "\t2",
    "3\n",
    "٣",
    "",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.08) -> object:
        return None if self.random() < null_rate else value

    def one_of(self, values: list, null_rate: float = 0.08) -> object:
        return self.maybe(self.choice(values), null_rate)

    def key(self, max_id: int) -> int | None:
        """Return a nullable ID from 0 to ``max_id``, skewed so that about a third go to hot key 1."""
        return self.maybe(1 if self.random() < 1 / 3 else self.randint(0, max_id), 0.04)

    def time(self) -> datetime:
        if self.random() < 0.4:
            return self.choice(_BOUNDARIES) + self.choice((-1, 1)) * self.choice(
                _TIME_OFFSETS
            )
        return datetime(2022, 1, 1) + timedelta(hours=self.randrange(4 * 365 * 24))

    def person(self) -> list:
        email = f"user{self.randrange(200)}@{self.choice(['a.example', 'A.EXAMPLE', 'b.example '])}"
        if self.random() < 0.2:
            email = self.one_of(
                ["no-at.example", "a@", "@b.example", "a@b@c.example", ""], 0.2
            )
        return [
            self.one_of(_NAMES),
            self.one_of(_NAMES[:2]),
            email,
            self.one_of(_NAMES[:2]),
            self.one_of(_STATES),
        ]

    def product(self, max_id: int) -> list:
        return [
            self.key(max_id),
            self.one_of(["Lamp", "Lamp", ""]),
            self.one_of(_BRANDS),
            self.one_of(_AMOUNTS),
        ]

    def order(self) -> list:
        order_date = self.one_of(
            [*[self.time()] * 20, datetime(1970, 1, 1), datetime(2099, 12, 31)]
        )
        ids = [self.key(700), self.key(70), self.key(90), self.key(6)]
        return [
            *ids,
            order_date,
            self.one_of([1, 1, 2, 3, 8, 0, -2], 0.15),
            self.one_of(_AMOUNTS, 0.15),
            self.rescued(),
        ]

    def reseller_order(self) -> list:
        field_choices = [
            _DATE_STRINGS,
            _NUMBER_STRINGS,
            _NUMBER_STRINGS,
            ["web", ""],
            ['say "hi"\n🎁'],
        ]
        return [
            self.key(100),
            self.key(70),
            self.key(90),
            *[self.one_of(values, 0.4) for values in field_choices],
        ]

    def rescued(self) -> str | None:
        return self.one_of(_RESCUED_DATA, 0.6)

    def feed(self, count: int, make_payload: Callable[[], list]) -> list[list]:
        """Generate timestamped records, including resent payloads, exact duplicates and one heavily repeated record."""
        payloads = [make_payload() for _ in range(count)]
        payloads += self.choices(payloads, k=count // 5)
        self.shuffle(payloads)
        records = [
            [record_id, *values, self.time()]
            for record_id, values in enumerate(payloads)
        ]
        return (
            records + self.choices(records, k=count // 10) + records[:1] * (count // 4)
        )


def write_edge_case_exports(output_dir: Path, seed: int = 1) -> None:
    rng = _RandomDataGenerator(seed)
    bulk_checkouts = [
        [
            10_000 + i,
            10_000 + i,
            1,
            i // 2,
            2,
            _BOUNDARIES[i % 2],
            1,
            2.5,
            None,
            rng.time(),
        ]
        for i in range(150)
    ]
    legacy_keys = rng.sample(range(1, 2**40), 60)
    tables = {
        "raw_orders": rng.feed(900, rng.order) + bulk_checkouts,
        "raw_customers": rng.feed(
            220, lambda: [rng.key(60), *rng.person(), rng.time(), rng.rescued()]
        ),
        "raw_products": rng.feed(
            300, lambda: [*rng.product(80), rng.time(), rng.rescued()]
        ),
        "raw_regions": rng.feed(
            8, lambda: [rng.key(4), rng.one_of(_STATES, 0.2), rng.rescued()]
        ),
        "reseller_orders": rng.feed(120, rng.reseller_order),
        "reseller_products": rng.feed(
            60, lambda: [*rng.product(160), rng.maybe("Home"), 1.25, rng.time()]
        ),
        "legacy_customers": [
            [key, rng.key(80), *rng.person(), rng.time(), rng.time()]
            for key in legacy_keys
        ],
    }
    for name, rows in (tables | _generate_corrupt_star(rng)).items():
        rng.shuffle(rows)
        write_export(output_dir, name, rows)


def _generate_corrupt_star(rng: _RandomDataGenerator) -> dict[str, list[list]]:
    """Generate a star schema whose low-cardinality keys often collide. Some fact rows are correct by chance."""
    labels = ["Low", "Medium", "High", "HIGH"]

    def generate_measures() -> list:
        return [rng.maybe(rng.time()), rng.one_of([1, 2]), rng.one_of(_AMOUNTS)]

    orders = [
        [
            rng.key(400),
            rng.key(30),
            rng.key(12),
            *generate_measures(),
            rng.one_of(labels),
        ]
        for _ in range(400)
    ]
    fact_rows = [
        [*order[:3], rng.key(3), *order[3:6]] for order in rng.choices(orders, k=350)
    ]
    fact_rows += [
        [rng.key(600), rng.key(90), rng.key(20), rng.key(9), *generate_measures()]
        for _ in range(60)
    ]
    customer_keys = [[key, key] for key in range(1, 15)] + [
        [rng.key(40), rng.key(26)] for _ in range(40)
    ]
    versions = [
        [rng.key(10) or 1, *rng.product(0)[1:], rng.time(), rng.maybe(rng.time())]
        for _ in range(120)
    ]
    tables = {
        "star_silver_orders": orders,
        "star_fact_orders": fact_rows,
        "star_dim_customers": [[*keys, *rng.person()] for keys in customer_keys],
        "star_dim_products": [
            [*version, rng.one_of([True, False])] for version in versions
        ],
        "star_dim_categories": [
            [1, "Low"],
            [2, "Medium"],
            [2, "High"],
            [5, "Low"],
            [None, "High"],
            [7, None],
        ],
    }
    return {
        name: [[row_id, *row] for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }


def write_export(output_dir: Path, table_name: str, rows: list[list]) -> None:
    fields = map(str.split, TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )
