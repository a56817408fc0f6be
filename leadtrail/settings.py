"""Job settings: the report window and business constants."""

from __future__ import annotations

import calendar
import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path

from leadtrail.errors import InvalidSettingsError


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates from ``from_date`` to ``to_date``."""

    from_date: date
    to_date: date

    def __post_init__(self) -> None:
        if self.from_date > self.to_date:
            raise InvalidSettingsError(f"{self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.from_date} to {self.to_date}"

    @property
    def ranges(self) -> tuple[DateRange, ...]:
        return (self,)

    def widened(self, days: int) -> DateRange:
        start = max(self.from_date.toordinal() - days, date.min.toordinal())
        end = min(self.to_date.toordinal() + days, date.max.toordinal())
        return DateRange(date.fromordinal(start), date.fromordinal(end))

    @property
    def whole_months(self) -> DateRange:
        """This range, expanded to full calendar months."""
        _, last_day = calendar.monthrange(self.to_date.year, self.to_date.month)
        return DateRange(
            self.from_date.replace(day=1), self.to_date.replace(day=last_day)
        )


@dataclass(frozen=True)
class DateRanges:
    """A collection of date ranges that need not be contiguous."""

    ranges: tuple[DateRange, ...]

    @classmethod
    def of_days(cls, days: Iterable[date]) -> DateRanges:
        """Merge ``days`` into the fewest contiguous ranges that cover exactly those dates."""
        ranges: list[DateRange] = []
        for day in sorted(days):
            is_contiguous = ranges and (day - ranges[-1].to_date).days <= 1
            ranges.append(
                DateRange(ranges.pop().from_date if is_contiguous else day, day)
            )
        return cls(tuple(ranges))


Dates = DateRange | DateRanges


@dataclass(frozen=True)
class ReportWindow(DateRange):
    """A report's date range, within one calendar month because enrollments are resolved monthly."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.from_date.replace(day=1) != self.to_date.replace(day=1):
            raise InvalidSettingsError(f"{self} spans more than one month")


@dataclass(frozen=True)
class Settings:
    """Business rules defining tracked spend, paid leads, qualified leads, sales and assignments.

    String comparisons are case- and whitespace-sensitive unless noted otherwise.
    """

    window: ReportWindow = ReportWindow(date(2024, 1, 1), date(2024, 1, 17))
    # Time zone for the event dates of forms and applications; the other feeds use UTC.
    local_zone: str = "Asia/Kolkata"
    # UTC sync timestamp of the published report. None uses the time of the run.
    synced_at: datetime | None = None
    # The UTC hour of the daily refresh. Rows loaded after a window's last refresh are late.
    refresh_hour: int = 3

    platform: str = "Social"
    campaigns: tuple[str, ...] = tuple(f"camp_{number}" for number in range(6))

    # Compared with the lower-cased utm_source.
    paid_sources: tuple[str, ...] = ("social_ads", "sa")
    signup_course: str = "gen"
    signup_marketing_slug: str = "gen-signup"
    inbound_forms: tuple[str, ...] = tuple(f"form_{number}" for number in range(12))
    application_courses: tuple[str, ...] = ("sde", "gen")
    # Length of a phone number without its country or trunk prefix.
    phone_length: int = 10

    inbound_expertise: str = "Software Developers"
    inbound_student_answers: tuple[str, ...] = ("student",)
    application_expertise: str = "Software Engineering"
    application_student_answers: tuple[str, ...] = ("college", "school")
    student_role: str = "Student"

    # Maps each cohort column suffix to its CRM product name.
    products: Mapping[str, str] = field(
        default_factory=lambda: {"sde": "SDE", "gen": "GEN"}
    )
    # Lags from lead creation to sale, in calendar months, that count as a conversion.
    cohort_lags: tuple[int, ...] = (0, 1)

    assignment_event: str = "LeadAssigned"
    stage_event: str = "StageChange"
    lead_stage: str = "Lead"
    prospect_stage: str = "Prospect"
    scheduled_stage: str = "Session Scheduled"
    done_stage: str = "Session Done"
    enrolled_stage: str = "Enrolled"
    roster_role: str = "Sales"
    roster_course: str = "AI"

    # Cutoff dates: models train on earlier data and predict from the cutoff date onward.
    score_from: date = date(2024, 1, 10)
    forecast_from: date = date(2024, 2, 1)

    @property
    def funnel_stages(self) -> tuple[str, str, str]:
        """The stages between assignment and sale, in expected funnel order."""
        return (self.prospect_stage, self.scheduled_stage, self.done_stage)

    @property
    def cohorts(self) -> dict[str, tuple[str, int]]:
        """A mapping from each cohort column name to its product and month lag."""
        return {
            f"m{lag}_{suffix}": (product, lag)
            for suffix, product in self.products.items()
            for lag in self.cohort_lags
        }

    @property
    def fingerprint(self) -> str:
        """A short hash of the non-default settings, excluding ``synced_at``."""
        defaults = vars(Settings(synced_at=self.synced_at))
        overrides = [
            (name, value)
            for name, value in vars(self).items()
            if value != defaults[name]
        ]
        return hashlib.sha256(repr(overrides).encode()).hexdigest()[:16]

    @classmethod
    def from_json(cls, path: str | Path) -> Settings:
        """Read a JSON object of overrides; ``window`` is a pair of ISO dates."""
        try:
            overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise InvalidSettingsError(f"{path} cannot be read: {error}") from error
        defaults, values = vars(cls()), {}
        for name, value in overrides.items():
            if name not in defaults:
                raise InvalidSettingsError(f"there is no setting {name}")
            try:
                values[name] = _parse_setting(defaults[name], value)
            except (TypeError, ValueError) as error:
                raise InvalidSettingsError(f"{name}: {error}") from error
        return cls(**values)


def _parse_setting(default: object, value: object) -> object:
    """Parse a JSON value into the type of ``default``. A None default implies a datetime."""
    if default is None:
        return value and datetime.fromisoformat(value)
    if isinstance(default, ReportWindow):
        return ReportWindow(*map(date.fromisoformat, value))
    if isinstance(default, date):
        return date.fromisoformat(value)
    parsed = tuple(value) if isinstance(value, list) else value
    if not isinstance(parsed, type(default)):
        raise TypeError(f"expected a value like {json.dumps(default)}")
    return parsed


# Used by queries that are called without settings.
DEFAULTS = Settings()
