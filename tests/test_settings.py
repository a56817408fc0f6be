from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from leadtrail import DateRange, ReportWindow, Settings
from leadtrail.errors import InvalidSettingsError


def load(tmp_path, overrides):
    (tmp_path / "settings.json").write_text(json.dumps(overrides))
    return Settings.from_json(tmp_path / "settings.json")


def test_date_range_expands_to_whole_months():
    months = DateRange(date(2023, 12, 9), date(2024, 2, 3)).whole_months
    assert months == DateRange(date(2023, 12, 1), date(2024, 2, 29))


def test_overrides_are_parsed_to_field_types(tmp_path):
    overrides = {
        "window": ["2025-03-02", "2025-03-09"],
        "campaigns": ["spring"],
        "score_from": "2025-01-01",
        "synced_at": "2025-03-10 03:00",
    }
    assert load(tmp_path, overrides) == Settings(
        window=ReportWindow(date(2025, 3, 2), date(2025, 3, 9)),
        campaigns=("spring",),
        score_from=date(2025, 1, 1),
        synced_at=datetime(2025, 3, 10, 3),
    )


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ({"campains": []}, "campains"),
        ({"campaigns": "spring"}, "campaigns"),
        ({"score_from": "soon"}, "score_from"),
        ({"window": ["2024-01-02", "2024-01-01"]}, "ends before it starts"),
        ({"window": ["2024-01-31", "2024-02-01"]}, "more than one month"),
    ],
)
def test_invalid_overrides_are_rejected(tmp_path, overrides, complaint):
    with pytest.raises(InvalidSettingsError, match=complaint):
        load(tmp_path, overrides)
