"""Small input tables sampled from low-cardinality value pools to produce many ties, duplicates and edge cases.

All names, addresses and corrupted text are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from tests.support import make_input_df
from trustmart.sources.inputs import ORDER_FIELDS, PRODUCT_FIELDS, SCHEMAS

BLANKS = [None, "", " "]
EDGE_CASE_QUANTITIES = [
    "0",
    "-1",
    " 3 ",
    "+2",
    "2.5",
    "1e2",
    "x",
    "2147483648",
    "007",
    "4\t",
    "4\n",
    "1000000",
]
EDGE_CASE_PRICES = [
    "0",
    "-0.01",
    "1.005",
    "0.125",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "12,50",
    "$4",
    "0.0049999",
    "999999.99",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30",
    "2025-03-01 24:00:00",
    "13/01/2025 10:00",
    "2025-03-01T10:00:00Z",
    "2025-03-01 10:00",
    "25-03-01",
    "2025",
    "2025-03-09 02:30:00",
    "2025-09-01 23:59:59",
    "2025-09-02",
    "2027-01-15 08:00:00",
    "2023-12-30",
    "2025-06-01\n",
]
NAMES = [
    "Ann",
    "ann ",
    "Anna",
    "An",
    "Ánn",
    "Nan",
    "Annn",
    "A",
    "B",
    "Жук",
    "Жуки",
    "😀a",
    "😀",
    "ｚa",
]
LIST_PRICES = [
    "99.00",
    "101.00",
    "$120.00",
    "$1,234.50",
    "12.00",
    "$12.00",
    " 7.5 ",
    "free",
    "0",
]
EXTRACT_DATES = [
    date(2024, 6, 30),
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 8, 31),
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases=(), rate=0.15):
        return self.choice([*edge_cases, *BLANKS]) if self.random() < rate else default

    def key(self, prefix: str, cardinality: int):
        """Return a skewed id from a small pool, where the first id is a hot key with about a third of the samples."""
        value = f"{prefix}-{0 if self.random() < 0.33 else self.randrange(cardinality)}"
        return self.mostly(value, [f" {value}", f"{value} ", value.lower()], 0.08)

    def moment(self) -> datetime:
        days_back = self.choice(
            [self.randrange(30), self.randrange(130), 15 * self.randrange(40)]
        )
        return datetime(2025, 8, 31, self.choice([0, 0, 9])) - timedelta(days_back)

    def order(self) -> tuple:
        ts = self.moment()
        formatted_ts = self.choice(
            [f"{ts}", f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:00", f" {ts.date()} "]
        )
        return (
            self.key("L", 1500),
            self.key("O", 60),
            self.key("C", 130),
            self.key("P", 30),
            self.mostly(str(self.randint(1, 3)), EDGE_CASE_QUANTITIES),
            self.mostly(
                self.choice(["10.00", "19.99", "99.00", "0.35"]), EDGE_CASE_PRICES
            ),
            self.mostly(
                self.choice(["USD", "usd", " Eur", "GBP"]), ["cad", "JPY", "€"]
            ),
            self.mostly(
                self.choice(["completed", "COMPLETED ", "Completed", "refunded"]),
                ["pending", "completed\t"],
            ),
            self.mostly(formatted_ts, EDGE_CASE_TIMESTAMPS),
            min(
                ts.date() + timedelta(self.choice([0, 0, 0, 1, 2, 3, 45])),
                date(2025, 8, 31),
            ),
        )

    def account(self, customer_number: int) -> tuple:
        stable_rng = _RandomDataGenerator(customer_number)
        rng = stable_rng if self.random() < 0.7 else self
        email = rng.choice(
            [
                f"é{customer_number}@x.test",
                f" É{customer_number}@X.test",
                f"é{customer_number + 1}@x.test",
                None,
            ]
        )
        return (
            f"C-{customer_number}",
            rng.mostly(rng.choice(NAMES), rate=0.05),
            rng.mostly(rng.choice(NAMES[:5]), rate=0.05),
            rng.mostly(email, ["nobody@x.test"] * 3),
            rng.mostly(rng.choice(["US", "US", " US", "us", "DE"])),
            rng.mostly(rng.choice(["2023-01-01", "2023-1-2"]), ["2023-02-30", "soon"]),
            self.mostly(f"{self.moment()}", ["2025-01-01 00:00:00", "2025-01-01"]),
        )

    def product(self) -> tuple:
        return (
            self.key("P", 28),
            self.mostly(self.choice(["K1", " K1", "K2"])),
            self.mostly(
                self.choice(
                    [
                        "Red lamp",
                        ' 12" mug, blue',
                        "A\\B",
                        "two\nlines",
                        "a\r\nb",
                        "🎁",
                        "ｚ",
                    ]
                )
            ),
            self.mostly(self.choice(["Home", " Home", "Paper, Pens & Ink"])),
            self.mostly(self.choice(LIST_PRICES)),
        )

    def rate(self) -> tuple:
        fx_rate = self.choice(
            [None, Decimal("1.004999"), Decimal("0.006900"), Decimal("1.250000")]
        )
        return (
            self.moment().date(),
            self.choice(["EUR", " eur", "GBP", "CAD", "USD"]),
            fx_rate,
            self.moment(),
        )

    def delivered_file(self, file_name: str) -> list[tuple]:
        feed, fields, generate_row = self.choice(
            [
                ("orders", ORDER_FIELDS, self.order),
                ("products", PRODUCT_FIELDS, self.product),
            ]
        )
        header = self.sample(fields, len(fields) - (self.random() < 0.1)) + self.choice(
            [[], [""], ["status", "note"]]
        )

        def make_csv_line(values) -> str:
            cells = [
                (
                    '"' + v.replace('"', '""') + '"'
                    if set(v) & set('",') or self.random() < 0.1
                    else v
                )
                for v in values
            ]
            text = ",".join(cells)
            raw_line = (
                self.mostly(
                    text,
                    [text[:-9], f"{text},", f'"{text}', f'{text}"x', f' "a",{text}'],
                    0.12,
                )
                or ""
            )
            return (
                self.choice(["", "", chr(0xFEFF)]) + raw_line + self.choice(["", "\r"])
            )

        records = [
            dict(zip(fields, generate_row(), strict=False))
            for _ in range(self.randrange(6))
        ]
        lines = [
            make_csv_line(header),
            *[
                make_csv_line([(r.get(f) or "").replace("\n", "") for f in header])
                for r in records
            ],
        ]
        return [
            (file_name, line_no, feed, text)
            for line_no, text in enumerate(lines, 1)
            if self.random() < 0.95
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return self.sample(rows, len(rows)) + self.sample(rows, len(rows) // 10)


def write_edge_case_tables(spark: SparkSession, output_dir: str, seed: int) -> None:
    rng = _RandomDataGenerator(seed)
    customer_extracts = [
        (*rng.account(n), day)
        for day in EXTRACT_DATES
        for n in range(120)
        if rng.random() < 0.8
    ]
    catalog_syncs = [
        (*rng.product(), rng.moment(), rng.moment().date()) for _ in range(400)
    ]
    tables = {
        "raw_orders": rng.with_copies([rng.order() for _ in range(2500)]),
        "raw_customers": [
            rng.account(n) for n in range(125) if n == 0 or rng.random() < 0.9
        ],
        "customer_extracts": rng.with_copies(customer_extracts),
        "raw_products": rng.with_copies([rng.product() for _ in range(100)]),
        "catalog_syncs": rng.with_copies(catalog_syncs),
        "fx_rates": rng.with_copies([rng.rate() for _ in range(400)]),
        "extract_lines": rng.with_copies(
            [row for n in range(150) for row in rng.delivered_file(f"{n}.csv")]
        ),
    }
    write_tables(spark, output_dir, tables)


def write_tables(
    spark: SparkSession, output_dir: str, tables: dict[str, list[tuple]]
) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        make_input_df(spark, name, tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
