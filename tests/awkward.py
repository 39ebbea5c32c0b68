"""A small edge-case dataset: ties, nulls, blanks, hot keys and malformed JSON.

All chats, phone numbers and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date
from random import Random
from tests.support import write_table

MISSING = object()

PAGES = ["p1", "p2"]
PSIDS = ["", "p1", "é", "Z", *(f"u{n}" for n in range(45))]
PHONES = ["", "0300000000", *(f"09000000{n:02d}" for n in range(60))]
ADS = ["", "a1", "a1", "a2", "a3", "a4", "a5", "(organic/unknown)"]
TEXTS = [
    *(
        "",
        " ",
        "GIÁ bao nhiêu?",
        "đặt lịch nách + tay",
        "địa chỉ cơ sở",
        "giá combo 😊" * 9,
    ),
    *(
        "sđt 0900000001",
        "+84 90 000 0002 nhé",
        "0900000003 2 bạn",
        "0123456789 / 090.000.0004",
    ),
    "xoa du lieu giup minh",
]
# Timestamps at and near the boundaries of local days, default periods and the lookback window.
BOUNDARY_TIMES = [
    "2026-03-31T17:00",
    "2026-04-30T17:00",
    "2026-05-20T00:00",
    "2026-05-31T17:00",
]
BOUNDARY_TIMES += ["2026-06-07T17:00", "2026-06-17T00:00", "2026-06-21T17:00"]
DAYS = [
    date(2026, 4, 30),
    date(2026, 5, 1),
    *(date(2026, 6, day) for day in (1, 7, 8, 21, 22, 23)),
]


def drop_missing_fields(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not MISSING}
