"""Test column expressions on synthetic and deliberately malformed values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from leadtrail.functions import numbers, text, times
from leadtrail.functions.payloads import json_field
from tests.compare import create_df


def evaluate(spark, schema, expression, inputs):
    return [
        row[0] for row in create_df(spark, schema, inputs).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (text.normalize_ad_key, {"_A-\v b%": "a b%", "--": "", "a\xa0B": "a\xa0b"}),
        (text.normalize_email, {" A b\t ": "a b\t"}),
        (
            text.scrub_email,
            {
                " A\r\n\N{ZERO WIDTH NON-JOINER}b\N{ZERO WIDTH NO-BREAK SPACE}": "ab",
                "space:\N{ZERO WIDTH SPACE}": "space:\N{ZERO WIDTH SPACE}",
            },
        ),
        (
            lambda raw: text.phone_suffix(raw, 10),
            {"55500-00003 ": "5500-00003", "n/a": "n/a"},
        ),
        (
            lambda raw: text.phone_digits(raw, 10),
            {"+1 55500-00003": "5550000003", "n/a 1": "1"},
        ),
        (
            lambda raw: json_field(raw, "id"),
            {
                ' {"inner": {"id": 1}, "id": 20} ': "20",
                '{"id": null}': None,
                '{"id": "1", "cut": "of': None,
                '{"id": "1"} and more': None,
                "{'id': '1'}": None,
                '[{"id": "1"}]': None,
                '{"id": "1"},"x":1': None,
                '{"id": 01}': None,
                '{"id": 12345678.0}': "12345678.0",
                '{"id" : -1.50e3, "note": "\\"id\\": 2"}': "-1.50e3",
            },
        ),
    ],
)
def test_text_functions(spark, clean, expected):
    inputs = [(raw,) for raw in [*expected, None]]
    assert evaluate(spark, "raw string", clean("raw"), inputs) == [
        *expected.values(),
        None,
    ]


def test_ratios_round_half_away_from_zero(spark):
    inputs = [
        (Decimal(amount), count)
        for amount, count in [("2.01", 2), ("-2.01", 2), ("1", 0)]
    ]
    ratio = numbers.rounded_ratio("amount", "count", places=2)
    actual = evaluate(spark, "amount decimal(18,2), count bigint", ratio, inputs)
    assert actual == [Decimal("1.01"), Decimal("-1.01"), None]


def test_percentages_have_two_decimal_places(spark):
    inputs = [(1, 40), (0, 5), (1, 20_000), (1, 0), (1, None)]
    actual = evaluate(
        spark, "a bigint, b bigint", numbers.format_percent("a", "b"), inputs
    )
    assert actual == ["2.50%", "0.00%", "0.01%", None, None]


def test_time_functions_ignore_session_timezone_dst(spark):
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 4, 0, 0, 360_000))],
    )
    actual = df.select(times.hour_start("a"), times.hours_between("a", "b")).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2), pytest.approx(1.5001))
