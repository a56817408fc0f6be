"""Builders for test input tables. All people, contacts and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadtrail.sources.schemas import SCHEMAS

_TOUCH_DEFAULTS = {
    "utm_source": "social_ads",
    "utm_medium": "promo",
    "loaded_at": "2024-01-05 11:00",
}

# Defaults for columns a test omits, chosen to be valid under the default settings.
ROW_DEFAULTS = {
    "ads": {
        "ad_id": "a1",
        "ad_name": "Promo",
        "campaign_name": "camp_0",
        "platform": "Social",
        "date": "2024-01-05",
        "cost": "100.00",
        "impressions": 1000,
        "outbound_clicks": 10,
        "loaded_at": "2024-01-06 02:00",
    },
    "signups": {
        **_TOUCH_DEFAULTS,
        "date_joined": "2024-01-05 10:00",
        "course_slug": "gen",
        "marketing_slug": "gen-signup",
    },
    "inbound": {
        **_TOUCH_DEFAULTS,
        "form_created_at": "2024-01-05 10:00",
        "from_source": "form_0",
        "expertise": "Software Developers",
        "years_of_work_experience": "3",
    },
    "applications": {
        **_TOUCH_DEFAULTS,
        "course_user_apply_form_mapping_created_at": "2024-01-05 10:00",
        "coursestructure_slug": "sde",
        "area_of_expertise": "Software Engineering",
        "years_of_work_experience": "3",
    },
    "crm": {
        "prospect_id": "p1",
        "modified_on": "2024-01-06 09:00",
        "event": "LeadAssigned",
        "prospect_stage": "Lead",
        "lead_owner": "Owner 1",
        "lead_created_on": "2024-01-05",
        "loaded_at": "2024-01-06 10:00",
    },
    "roster": {
        "lead_owner": "owner 1",
        "effective_from": "2023-12-01",
        "user_role": "Sales",
        "course": "AI",
    },
    "aliases": {},
    "report_control": {
        "month": "January",
        "year": "2024",
        "start_day": "1",
        "end_day": "17",
    },
}


def sale_row(email: str | None, **overrides: str | None) -> dict:
    """Build a CRM row for a sale within the default report window."""
    enrollment = {"mx_course_enrolled": "SDE", "mx_enrolled_on_date": "2024-01-10"}
    return {
        "prospect_id": f"p-{email}",
        "prospect_email": email,
        **enrollment,
        **overrides,
    }


def stage_change_row(prospect_id: str, stage: str, modified_on: str | None) -> dict:
    """Build a CRM row for a stage change event."""
    change = {"event": "StageChange", "current_stage": stage}
    return {"prospect_id": prospect_id, "modified_on": modified_on, **change}


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file. Dates, timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    typed_rows = [
        {name: _parse(value, schema.field(name).type) for name, value in row.items()}
        for row in (ROW_DEFAULTS[table] | overrides for overrides in rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def _parse(value: object, data_type: pa.DataType) -> object:
    if not isinstance(value, str) or pa.types.is_string(data_type):
        return value
    if pa.types.is_decimal(data_type):
        return Decimal(value)
    timestamp = datetime.fromisoformat(value)
    return timestamp.date() if pa.types.is_date(data_type) else timestamp


EDGE_CASE_SEED = 7
AD_NAMES = [
    "Core-Reel",
    "core reel",
    "Core_Story",
    'Caf\N{LATIN CAPITAL LETTER E WITH ACUTE}, "Go"\N{ROCKET} ',
    "Line\r\nBreak\\",
    "--",
    *(f"Promo-Ad_{i}" for i in range(45)),
]
PAYLOADS = [
    None,
    "{}",
    "[]",
    '{"campaign_id":"c9","actions":[{"action_type":"lead","value":"7"}],"rea',
    '{"campaign_id":"c0","actions":[]} trailing',
    "{'campaign_id':'c0','actions':[]}",
    '{"campaign_id":null,"actions":{"action_type":"lead","value":1}}',
    '{"creative":{"campaign_id":"c1"},"campaign_id":42,"actions":[]}',
    '{"campaign_id":"c2", "actions": [{"value": 3, "action_type": "lead"}, 5, null, []]}',
    '{"actions":[{"action_type":"lead","value":"002"},{"action_type":"Lead","value":"4"}]}',
    '{"actions":[{"action_type":"lead","value":2.0},{"action_type":"lead","value":"1234567890"}]}',
    '{"actions":["{\\"action_type\\":\\"lead\\",\\"value\\":9}"]}',
    '{"actions":[{"action_type":"lead","value":-1}]}',
]
STAGES = ["Lead", "Prospect", "Session Scheduled", "Session Done", "Enrolled", "Lost"]
OWNERS = [f"Owner {i}" for i in range(8)]


class _EdgeCaseGenerator(random.Random):
    """Random row generator that samples small pools to force duplicate keys and timestamp ties."""

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random() < 0.85 else self.choice([None, *alternatives])

    def moment(self) -> datetime:
        day = self.choice(
            [self.randrange(-1, 18), self.randrange(4, 8), self.randrange(-40, 45)]
        )
        minute = self.choice([0, 0, 540, 545, 569, 570, 599, 629, 1109, 1110, 1439])
        microsecond = self.choice([0, 0, 0, 250_000])
        return datetime(2024, 1, 1) + timedelta(
            days=day, minutes=minute, microseconds=microsecond
        )

    def person(self) -> int:
        """Sample a person ID. ID 0 is a placeholder and a hot key, covering a third of all rows."""
        return self.choice([0, self.randrange(40), self.randrange(300)])

    def email(self, person_id: int) -> str | None:
        address = f"user{person_id}@example.com"
        with_zwj = address + "\N{ZERO WIDTH JOINER}"
        with_zwsp = address + "\N{ZERO WIDTH SPACE}"
        dirty = [
            f" {address.upper()} ",
            f"\t{address}\r\n",
            with_zwj,
            with_zwsp,
            f"x{address}",
        ]
        return self.mostly(
            address, None, "", " ", "na", "@a@", f"alt{person_id}@example.com", *dirty
        )

    def phone(self, person_id: int) -> str | None:
        number = f"55500{person_id:05d}"
        shared = f"55500{person_id + 1:05d}"
        return self.mostly(
            number, "", "na", "+999" + number, f"55500-{person_id:05d} ", shared
        )

    def touch(self) -> dict:
        person_id = self.person()
        name = self.choice([AD_NAMES[0], self.choice(AD_NAMES), self.choice(AD_NAMES)])
        utm_medium = self.mostly(
            name, "", name.upper(), name[1:], f"x{name}y", "old", "older"
        )
        return {
            "email": self.email(person_id),
            "phone": self.phone(person_id),
            "utm_source": self.mostly("social_ads", "SA", "sa", "sa ", "search"),
            "utm_medium": utm_medium,
            "loaded_at": self.moment(),
        }

    def signup(self) -> dict:
        return self.touch() | {
            "date_joined": self.mostly(self.moment(), datetime(2024, 1, 5)),
            "course_slug": self.mostly("gen", "gen", "sde"),
            "marketing_slug": self.mostly("gen-signup", "gen-signup", "Gen-Signup"),
        }

    def inbound(self) -> dict:
        row = self.touch()
        row["phone_number"] = row.pop("phone")
        expertise = "Software Developers"
        return row | {
            "form_created_at": self.mostly(self.moment(), datetime(2024, 1, 5)),
            "from_source": self.mostly(f"form_{self.randrange(13)}", "Form_0", ""),
            "expertise": self.mostly(
                expertise, f"{expertise}!", f"\N{ROCKET} {expertise}", "Design"
            ),
            "years_of_work_experience": self.mostly("3", "student", "Student", ""),
        }

    def application(self) -> dict:
        expertise = "Software Engineering"
        return self.touch() | {
            "course_user_apply_form_mapping_created_at": self.mostly(self.moment()),
            "source_last_updated_at": self.mostly(self.moment()),
            "coursestructure_slug": self.mostly("sde", "gen", "data"),
            "area_of_expertise": self.mostly(expertise, expertise.lower(), "Design"),
            "years_of_work_experience": self.mostly("3", "college", "school"),
            "best_describes_your_current_role": self.mostly(
                "Engineer", "Student", "student"
            ),
        }

    def delivery(self) -> dict:
        ad = self.choice([self.randrange(4), self.randrange(90)])
        name = AD_NAMES[ad] if ad < 42 else AD_NAMES[0]
        cost = Decimal(self.randrange(20_000)) / 100
        return {
            "ad_id": self.mostly(f"a{ad}", f"a{ad}", "TOTAL"),
            "ad_name": (
                None
                if ad == 7
                else self.mostly(name, name, self.choice(AD_NAMES[-6:-3]))
            ),
            "ad_group_id": None if ad % 20 == 0 else f"g{ad}",
            "ad_group_name": self.mostly(f"Group {ad % 5}", ""),
            "raw_payload": self.choice(PAYLOADS),
            "campaign_name": self.mostly(f"camp_{ad % 7}", " CAMP_1"),
            "platform": self.mostly("Social", "social", "Search"),
            "date": self.mostly(self.moment().date()),
            "cost": None if ad == 8 else self.mostly(cost, "0.00", -cost),
            "impressions": None if ad == 9 else self.mostly(self.randrange(5000), 0),
            "outbound_clicks": None if ad == 10 else self.mostly(self.randrange(60), 0),
            "loaded_at": self.moment(),
        }

    def activity(self) -> dict:
        person_id = self.person()
        is_enrolled = self.random() < 0.4
        alt_email = [None, "", f"alt{person_id}@example.com", self.email(person_id)][
            person_id % 4
        ]
        created_at = datetime(2024, 1, 25) - timedelta(
            days=person_id % 70, hours=person_id % 5
        )
        return {
            "prospect_id": self.mostly(f"p{person_id}", f"q{self.randrange(300)}", ""),
            "prospect_email": self.email(person_id),
            "mx_alternate_email_id": alt_email,
            "phone": self.phone(person_id),
            "modified_on": self.mostly(self.moment(), datetime(2024, 1, 10, 9)),
            "event": self.mostly(
                self.choice(["LeadAssigned", *["StageChange"] * 2]), "Note", ""
            ),
            "prospect_stage": self.mostly("Lead", "lead", "Prospect"),
            "current_stage": self.mostly(self.choice(STAGES), " prospect", ""),
            "lead_owner": self.mostly(self.choice(OWNERS), " OWNER 1 ", "Intake Queue"),
            "mx_course_enrolled": self.mostly(
                self.choice(["SDE", "GEN"]), "OTHER", "sde"
            ),
            "mx_enrolled_on_date": self.moment() if is_enrolled else None,
            "lead_created_on": self.mostly(created_at, self.moment()),
            "loaded_at": self.moment(),
        }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all input tables, duplicating 10% of each feed."""
    generator = _EdgeCaseGenerator(seed)
    feeds = {
        "ads": [generator.delivery() for _ in range(900)],
        "signups": [generator.signup() for _ in range(400)],
        "inbound": [generator.inbound() for _ in range(700)],
        "applications": [generator.application() for _ in range(400)],
        "crm": [generator.activity() for _ in range(1500)],
    }
    for rows in feeds.values():
        rows += rows[::20] + [
            row | {"loaded_at": generator.moment()} for row in rows[10::20]
        ]
    roster = [
        {},
        {},
        {"lead_owner": "Owner 1", "effective_from": "2024-01-05 09:30"},
        {"lead_owner": " owner 2", "effective_to": "2024-01-10 23:59:59"},
        {"lead_owner": "Owner 3", "effective_from": "2024-01-05 09:30"},
        {
            "lead_owner": "Owner 4",
            "effective_from": "2024-01-09",
            "effective_to": "2024-01-06",
        },
        {"lead_owner": "Owner 5", "user_role": "sales"},
        {"lead_owner": "Owner 6", "effective_from": None},
        {"lead_owner": "Owner 7", "course": None},
        {"lead_owner": "Idle Owner", "effective_from": "2024-01-17 12:00"},
        {"lead_owner": None},
    ]
    aliases = [
        {"utm_medium_variant": "OLD", "correct_ad_name": "Core-Story"},
        {"utm_medium_variant": "older_", "correct_ad_name": "old"},
    ]
    requests = [
        {"request_id": 1, "month": "december", "year": "2023", "end_day": "31"},
        {"request_id": 2, "start_day": "6", "end_day": "+07"},
        {"request_id": 3, "year": "2020"},
        {"request_id": 4},
        {"request_id": 5},
        {"request_id": 6, "month": "Jan"},
    ]
    return feeds | {"roster": roster, "aliases": aliases, "report_control": requests}
