"""Test parsing and money arithmetic against hand-computed values and Python's decimal and csv modules."""

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trustmart.functions import parsing
from trustmart.functions.csv_fields import split_fields
from trustmart.functions.money import RATE_TYPE, average_amount, line_amount
from trustmart.functions.text import email_key, nonblank
from trustmart.session import create_small_df

DECIMAL_CONTEXT = Context(prec=120, rounding=ROUND_HALF_UP)
CENT = Decimal("0.01")


def apply_to_texts(spark, function, texts) -> dict:
    df = create_small_df(spark, zip(texts), "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def feed_time(text):
    return parsing.read_timestamp(text, parsing.FEED_TIMESTAMP_FORMATS)


# The unparseable values are synthetic test data.
@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (nonblank, {" a b ": "a b", "a\t": "a\t"}, []),
        (email_key, {" ÉVA@Example.COM ": "éva@example.com"}, []),
        (
            parsing.read_int,
            {" 7 ": 7, "-007": -7, "+2147483647": 2**31 - 1},
            ["2.5", "2147483648", "1e2", "4\t", "4\n"],
        ),
        (
            parsing.read_decimal,
            {
                "1.005": 1.005,
                " -.5": -0.5,
                "5.": 5,
                "1234567890123456.5": 1234567890123456.5,
                "1" + "0" * 40: 1e40,
            },
            ["1e3", "NaN", "Infinity", "12,50", "$4", ".", "1d"],
        ),
        (
            parsing.decimal_digits,
            {
                "+010.500": "10.5",
                " -0.25": "-.25",
                "100": "100",
                "-0.00": "0",
                "1." + "3" * 50: "1." + "3" * 50,
            },
            ["1e3", "-", ".", "0.0.0", "1-"],
        ),
        (
            parsing.read_money,
            {"$1,234,567.50": Decimal("1234567.5"), "$ 5": 5},
            ["$", "5 USD"],
        ),
        (
            parsing.read_date,
            {" 2024-2-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-02-01 10:00:00", "0000-01-01"],
        ),
        (
            feed_time,
            {
                "2024-03-01 9:5:7": datetime(2024, 3, 1, 9, 5, 7),
                " 3/1/2024 09:05 ": datetime(2024, 3, 1, 9, 5),
                "2024-03-01": datetime(2024, 3, 1),
            },
            [
                "2024-03-01T09:05:00Z",
                "2024-03-01 09:05",
                "2024-03-01 24:00:00",
                "13/1/2024 9:05",
                "24-03-01",
                "epoch",
            ],
        ),
    ],
)
def test_parsers_accept_supported_formats_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None, "", "  "])
    assert apply_to_texts(spark, function, expected) == expected


def test_timestamps_in_dst_gap_are_preserved_regardless_of_session_timezone(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert apply_to_texts(spark, feed_time, ["3/10/2024 2:30"]) == {
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30)
    }


def test_line_amounts_are_rounded_once(spark):
    rng = random.Random(1)
    cases = [
        (1, "1.005", "1"),
        (1, "-1.005", "1"),
        (1, "0.01", "0.499999"),
        (2**31 - 1, "9999999999999.99", "1.27"),
    ]
    cases += [
        (rng.randint(1, 99), f"{rng.uniform(0, 999):.3f}", f"{rng.uniform(0, 2):.6f}")
        for _ in range(2000)
    ]
    cases += [
        (1, "0.0049999999996", "1"),
        (3, "0.001" + "6" * 60, "1"),
        (3, "-0.001" + "6" * 60 + "7", "1"),
    ]
    cases += [(7, "12345678901234567", "-1.08"), (1, "9" * 26 + ".994", "1")]
    cases += [
        (rng.randint(1, 99), f"{rng.uniform(0, 999):.30f}", f"{rng.uniform(0, 2):.6f}")
        for _ in range(2000)
    ]
    df = create_small_df(
        spark,
        [(q, p, Decimal(r)) for q, p, r in cases],
        f"q int, price string, rate {RATE_TYPE}",
    )
    amounts_df = df.select(
        "*", line_amount(df.q, parsing.decimal_digits(df.price), df.rate)
    )
    for quantity, price, rate, amount in amounts_df.collect():
        assert amount == DECIMAL_CONTEXT.quantize(
            DECIMAL_CONTEXT.multiply(
                quantity, DECIMAL_CONTEXT.multiply(Decimal(price), rate)
            ),
            CENT,
        )


@pytest.mark.parametrize("digits", [27, 31, 36, 400])
def test_line_amount_raises_on_overflow(spark, digits):
    with pytest.raises(Exception, match="too large to hold"):
        apply_to_texts(
            spark, lambda price: line_amount(F.lit(1), price), ["9" * digits]
        )


def test_averages_just_under_a_half_cent_round_down(spark):
    cases = [
        ("0.03", 2),
        ("-0.03", 2),
        ("10.00", 3),
        ("5000000.00", 1_000_000_001),
        ("5000000.00", 1_000_000_000),
    ]
    df = create_small_df(
        spark,
        [(Decimal(total), count) for total, count in cases],
        "total decimal(38,2), n long",
    )
    averages = [
        str(row[0]) for row in df.select(average_amount(df.total, df.n)).collect()
    ]
    assert averages == ["0.02", "-0.02", "3.33", "0.00", "0.01"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab," \\é😀', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply_to_texts(spark, split_fields, lines) == dict(
        zip(lines, records, strict=True)
    )


def test_split_fields_rejects_malformed_quoting_and_handles_long_lines(spark):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        'a,"b',
        'a"b,c',
        '"a"b,c',
        ' "a",b',
        '"a" ,b',
        '"""',
        '"' + "x," * 100_000,
    ]
    long_lines = {
        '"' + '""x' * 100_000 + '"': ['"x' * 100_000],
        '"",' * 100_000: [""] * 100_001,
    }
    expected = dict.fromkeys(malformed_lines) | long_lines
    assert apply_to_texts(spark, split_fields, expected) == expected
