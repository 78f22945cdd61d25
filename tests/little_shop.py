"""A synthetic shop dataset small enough to verify by hand. Inline comments give each row's expected outcome."""

from datetime import date

from pyspark.sql import SparkSession

from tests.support import account, make_input_df, item, order
from trustmart.models.shop import Shop
from trustmart.sources.extracts import extract_path, write_extract
from trustmart.sources.inputs import EXTRACT_FIELDS

TODAY = date(2024, 3, 5)

DIRTY_TABLES = {
    "raw_customers": [
        account("C1", " Ann ", email="ann@example.com"),  # kept
        account(
            "C2", email=" ANN@example.com ", signup="2024-02-01"
        ),  # dropped as a duplicate of C1
        account("C3", "Bo", "Ray", None, " ", "2024-01-05"),  # kept, country unknown
        account("C4", "Cy", "Poe", " ", "DE", "2024-01-06"),  # kept, has no orders
        account(
            "C0", email="ann@example.com", signup=None
        ),  # dropped as a duplicate: null signup dates sort last
    ],
    "raw_products": [
        item("P1", price="99.00"),  # kept when prices are compared as strings
        item("P1", price="101.00"),  # kept when prices are compared numerically
        item("P2", " ", "Desk", None, "$1,250.50"),
        item(
            "P3", "K3", "Mug", price="$12.00"
        ),  # kept when prices are compared numerically
        item(
            "P3", "K3", "Mug", price="11.00"
        ),  # kept when prices are compared as strings
        item(None),  # dropped
    ],
    "raw_orders": [
        order("L1", "O1", "C1", "P1", "2", "10.00", "usd", "Completed"),  # 20.00
        order(
            "L1", "O1", "C1", "P1", "2", "10.00", "usd", "Completed"
        ),  # exact duplicate
        order(
            "L2", "O1", "C1", "P2", "1", "100.00", "Eur", "COMPLETED", "3/1/2024 10:05"
        ),  # 108.00
        order("L3", "O2", "C3", "P3", "3", "10.00", "GBP", at="2024-03-01"),  # 38.10
        order(
            "L4", "O3", None, price="5.00", at="2024-03-04"
        ),  # orphan: no matching customer
        order(
            "L5", "O4", "C2", "P9", price="7.00", at="2024-03-04"
        ),  # orphan with an unknown product
        order(
            "L6", "O5", price="50.00", status="refunded", at="2024-03-04"
        ),  # excluded from both marts
        order(
            "L7", "O6", currency="JPY", at="2024-03-04"
        ),  # counted, but contributes no revenue
        order("L8", "O7", at="2024-03-02"),  # superseded by the next row
        order(
            "L8", "O7", quantity="-1", at="2024-03-03"
        ),  # survives deduplication, then rejected
        order("L9", "O8", at="2024-02-30"),  # rejected
        order("L10", " ", at="2024-03-04"),  # rejected
        order("L11", "O9", price="-1.00", at="2024-03-04"),  # rejected
        order(
            "L12", "O1", price="0.00", at="2024-03-04"
        ),  # zero price; O1 now spans two days
        order("L13", "O10", quantity="0", at="2024-03-04"),  # rejected
    ],
}

# A dataset that passes every data test and health check.
CLEAN_TABLES = {
    "raw_customers": [account("C1", email="ann@example.com")],
    "raw_products": [item("P1")],
    "raw_orders": [
        order("L1", "O1", at="2024-03-03"),
        order("L2", "O2", at="2024-03-04"),
    ],
}


def make_shop(
    spark: SparkSession, tables: dict[str, list[tuple]], today: date = TODAY
) -> Shop:
    return Shop(lambda name: make_input_df(spark, name, tables[name]), today)


def write_extracts(
    spark: SparkSession, output_dir, tables: dict[str, list[tuple]]
) -> str:
    for name, fields in EXTRACT_FIELDS.items():
        write_extract(
            make_input_df(spark, name, tables[name]).select(*fields),
            extract_path(str(output_dir), name),
        )
    return str(output_dir)
