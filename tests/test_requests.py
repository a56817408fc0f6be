from __future__ import annotations

from datetime import date

from leadtrail.plans.requests import report_windows
from tests.compare import collect_sorted

CASES = [
    (("\tFEBRUARY\n", " 2024", "+01", "0000000000029"), "ok"),
    (("December", "9999", "31", "31"), "ok"),
    (("January", None, "x", "1"), "missing"),
    (("", "2024", "1", "1"), "missing"),
    ((" ", "2024", "1", "1"), "bad_month"),
    (("Jan", "x", "1", "1"), "bad_month"),
    (("January\N{NO-BREAK SPACE}", "2024", "1", "1"), "bad_month"),
    (("January", "2024", " ", "1"), "bad_number"),
    (("January", "2024", "1.0", "1"), "bad_number"),
    (("January", "2024", "\N{DEVANAGARI DIGIT ONE}", "1"), "bad_number"),
    (("February", "2023", "29", "1"), "bad_date"),
    (("January", "0", "1", "1"), "bad_date"),
    (("January", "10000", "1", "1"), "bad_date"),
    (("January", "2024", "-1", "1"), "bad_date"),
    (("January", "2024", "1", "101"), "bad_date"),
    (("January", "2024", "1", "9" * 40), "bad_date"),
    (("January", "2024", "2", "1"), "reversed"),
]


def test_report_windows_returns_dates_or_first_validation_error(spark, tables):
    requests = [
        {
            "request_id": request_id,
            **dict(zip(["month", "year", "start_day", "end_day"], values)),
        }
        for request_id, (values, _) in enumerate(CASES)
    ]
    actual = collect_sorted(report_windows(spark, tables(report_control=requests)))
    assert [row[1] for row in actual] == [status for _, status in CASES]
    assert actual[0][2:] == (date(2024, 2, 1), date(2024, 2, 29))
    assert {row[2:] for row in actual[2:]} == {(None, None)}
