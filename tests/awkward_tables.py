"""Generate small tables from a few edge-case values, so that ties and duplicates are common.

All data is synthetic, including the malformed timestamps, prices and payloads.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cartlens.schemas import ACTIVITY_COLUMNS, RAW_FIELDS

TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a\t",
    "\xa0b\N{EM SPACE}",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend",
    "lone\rreturn",
    "#hash",
    "Zoë",
    "\N{REPLACEMENT CHARACTER}",
    "\N{GRINNING FACE}",
    "null",
    '"',
    "\x1f",
]
AGENTS = [
    "",
    "bot",
    "Mozilla/5.0 (iPod; CPU iPhone OS like Mac OS X) Mobile Safari",
    " Opera Linux ",
    "Android Tablet Firefox",
    "iPad Android Firefox",
    "MSIE Windows CE",
    "Macintosh Chrome Safari",
]
TIME_TEXTS = [
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00.5",
    "2024-03-10",
    " 2024-11-03T01:30:00.123456\n",
    "2023-01-31T23:59:59",
    "2024-12-31T10:00:00",
    "0001-01-01",
    "1582-10-10T00:00:00",
]
BAD_TIME_TEXTS = [
    "",
    " ",
    "junk",
    "2024-02-30",
    "0000-01-01",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00",
    "2024",
    "2024-01-01T10:00:00Z",
    "2024-01-01T10:00:00.1234567",
    "2024-1-1",
    "2024-01-01T10:00:60",
]
NUMBER_TEXTS = [
    "12.5",
    "1.2e3",
    ".5",
    "5.",
    "+7",
    "30",
    "60",
    "120",
    "\t499.99 ",
    "1000.5",
    "0.125",
]
BAD_NUMBER_TEXTS = [
    "",
    " ",
    "0",
    "-0",
    "-3",
    "NaN",
    "inf",
    "1e999",
    "$5",
    "1,249.00",
    "1d",
    "0x1p3",
]
PRICES = [
    "-5",
    "0",
    "0.01",
    "1.01",
    "499.99",
    "500",
    "1000",
    "1000.50",
    "1001",
    "2500",
    "99999999.99",
]
MINUTES = [
    "-1",
    "0",
    "5",
    "5.01",
    "29.99",
    "30",
    "30.01",
    "30.02",
    "60",
    "120",
    "120.01",
]
STATUSES = (
    ["completed"] * 4
    + ["pending"] * 3
    + ["failed", "Completed", "pending ", "refunded"]
)
TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=168),
]
BASE_TIMESTAMPS = [
    datetime(2023, 11, 30, 23, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 0),
    datetime(2024, 4, 1, 12, 0, 0, 250000),
    datetime(2024, 11, 3, 1, 0),
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: list, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def moment(self, null_rate: float = 0.08, shift_days: int = 0) -> datetime | None:
        start = self.pick(BASE_TIMESTAMPS, null_rate)
        offset = sum(self.random.choices(TIME_DELTAS, k=3), timedelta(days=shift_days))
        return start and start + offset

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def raw_fields(self) -> dict:
        record = {name: self.pick(TEXTS) for name in RAW_FIELDS}
        for name in RAW_FIELDS:
            if name.endswith("_time") or name.startswith(("account_", "date_")):
                record[name] = self.pick(TIME_TEXTS * 10 + BAD_TIME_TEXTS)
        numbers = NUMBER_TEXTS * 6 + BAD_NUMBER_TEXTS
        return record | {
            "user_id": self.pick([f"u{i}" for i in range(150)] + TEXTS),
            "email": self.pick([f"m{i}@example.com" for i in range(500)] + TEXTS * 3),
            "is_active": self.pick(["1", "1", "1", "0", " 1", "yes", "2"]),
            "price": self.pick(numbers),
            "session_duration_minutes": self.pick(numbers),
            "purchase_status": self.pick(STATUSES),
            "user_agent": self.pick(AGENTS),
        }

    def activity(self, shift_days: int = 0) -> dict:
        login_time = self.moment(shift_days=shift_days)
        duration = self.pick(
            [
                *TIME_DELTAS,
                timedelta(minutes=-1),
                timedelta(minutes=3),
                timedelta(days=2),
            ]
        )
        user_id = self.pick(
            ["guest"] * 25 + [f"u{i}" for i in range(60)] + ["", "U1", "u1 "]
        )
        active_flags = (
            ["no", "Yes"]
            if user_id and user_id.endswith("7")
            else ["yes"] * 4 + ["no", "2"]
        )
        return {name: self.pick(TEXTS) for name in ACTIVITY_COLUMNS} | {
            "user_id": user_id,
            "date_of_birth": self.pick(
                [date(1, 1, 1), date(1582, 10, 10), date(1990, 5, 17)]
            ),
            "state": self.pick(["North", "South", ""], 0.7),
            "job_title": self.pick(["Baker", "baker", "Clerk"], 0.7),
            "is_active": self.pick(active_flags),
            "login_time": login_time,
            "logout_time": (
                self.moment()
                if None in (login_time, duration)
                else login_time + duration
            ),
            "account_created": self.moment(0.3),
            "account_updated": self.moment(shift_days=shift_days),
            "account_deleted": self.moment(0.85, self.random.choice([0, 300])),
            "session_duration_minutes": self.pick([*map(Decimal, MINUTES)]),
            "product_name": self.pick(
                ["Lamp", "lamp", "Desk", "Rug", "", "Vase", "Zoë"]
            ),
            "price": self.pick([*map(Decimal, PRICES)], 0.2),
            "purchase_status": self.pick(STATUSES),
            "user_agent": self.pick(AGENTS),
            "device_type": self.pick(["Desktop", "iPad"], 0.3),
            "os": self.pick(["Linux", "iOS"], 0.3),
            "browser": self.pick(["Opera", ""], 0.3),
        }

    def payload(self) -> str | None:
        record = self.raw_fields()
        if self.random.random() < 0.3:
            record |= {
                "is_active": 1,
                "price": self.pick([12.5, 7, -1, 1e3]),
                "extra": {"price": 1},
            }
        text = json.dumps(record, ensure_ascii=self.random.random() < 0.5)
        return self.pick(
            [text] * 40 + [text[:-1], text + "x", text * 2, f"[{text}]", "{}", "", "7"]
        )

    def tables(self) -> dict[str, list]:
        history = [self.activity() for _ in range(400)]
        history += [
            row | {"user_agent": self.pick(AGENTS), "address": "x"}
            for row in history[:40]
        ]
        loads = [
            self.activity(shift_days=week)
            | {"load_date": date(2025, 1, 1) + timedelta(weeks=week)}
            for week in self.random.choices([0, 1, 30, 31], k=160)
        ]
        messages = [(i, self.moment(0), self.payload()) for i in range(200)]
        timestamps = [
            "20240310_023000",
            "20240229_000000",
            "20240230_000000",
            "20241231_240000",
        ]
        report_names = ["lifecycle_analysis", "old_lifecycle_analysis", "a b", ""]
        return {
            "activity_raw": [
                self.raw_fields() | {"row_id": i}
                for i in self.random.sample(range(-5, 1000), 400)
            ],
            "user_activity": self.repeated(history) + [{}, {}],
            "activity_loads": self.repeated(loads),
            "api_messages": self.repeated(messages),
            "report_files": [
                (f"{name}_{timestamp}{suffix}", self.pick(TEXTS, 0))
                for name in report_names
                for timestamp in timestamps
                for suffix in (".csv", ".csv.tmp", ".CSV", ".csv\n")
            ],
        }
