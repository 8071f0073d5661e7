"""Generate a snapshot with frequent ties, missing values and malformed records.

All data, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

from tests import build
from tests.build import ALDER, BIRCH, CEDAR, DATELINE, MIDWAY, NORTHCAP, timestamp_at

SKEWED_USER_ID = 7
USERS = [*range(-1, 40), 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
CHANNELS = [*range(-1, 14), 2**62]
BASE_POSITIONS = [ALDER, BIRCH, CEDAR, MIDWAY, DATELINE, NORTHCAP]
BOUNDARY_POSITIONS = [
    (90.0, 0.0),
    (90.0, 77.0),
    (-90.0, 180.0),
    (-16.5, 180.0),
    (-16.5, -180.0),
    (0.0, -0.0),
]
INVALID_POSITIONS = [
    (None, None),
    (None, 5.0),
    (math.nan, 5.0),
    (5.0, math.inf),
    (90.5, 0.0),
    (0.0, -181.0),
]

ID_TEXTS = [
    "",
    " ",
    " 7 ",
    "007",
    "-7",
    "+7",
    "7.0",
    "7\n",
    "\t7",
    "n/a",
    "٧",
    "9" * 18,
    "1" * 19,
]
TIME_TEXTS = [
    "",
    " 2022-03-05 10:11:12 ",
    "2022-03-05T10:11:12.5",
    "2022-03-13 02:30:00.000001",
    "2022-03-05 10:11:12.1234567",
    "2022-03-05 10:11:12.",
    "2022-03-05 10:11:12Z",
    "2022-03-05 10:11:12\n",
    "2022-03-05 24:00:00",
    "2022-03-05 23:59:60",
    "2022-02-29 10:11:12",
    "1899-12-31 23:59:59",
    "1900-01-01 00:00:00",
    "9999-12-31 23:59:59.999999",
    "2022-3-5 10:11:12",
    "2022-03-05",
]
MALFORMED_LINES = [
    "",
    "id;city;lat;lng;timezone",
    " id ;;;;",
    "id;city",
    "1;Too;1;2;Many;Fields",
    "1;Trailing;1;2;UTC;",
    ";No id;1;2;UTC",
    "-1;Negative;1;2;UTC",
    "900;Too far north;90,1;2;UTC",
    "900;Exponent;1e1;2;UTC",
    "900;Bare mark;1,;2;UTC",
    "900;No longitude;1;;UTC",
    " 0900 ;  ; -90 ; 180.0 ; ",
    "900;Repeat;1;2;UTC",
    '901;"Quoted" \\ Ünï\t;0;0;Not/AZone',
]
REQUESTS = [
    ("2022-03-31", "31"),
    ("2022-03-31", "0007"),
    ("2022-03-31", "0"),
    ("2022-04-20", "9999"),
    ("1900-01-01", "9999"),
    ("9999-12-31", "1"),
    ("1899-12-31", "1"),
    ("2022-02-29", "1"),
    ("2022-03-31 ", "1"),
    ("2022-03-30", "10000"),
    ("2022-03-30", "3\n"),
    (None, None),
]


def _random_position(rng: random.Random) -> tuple[float, float]:
    """Return coordinates at or a few kilometres from a preset position, covering the poles and antimeridian."""
    lat, lon = rng.choice(BASE_POSITIONS * 2 + BOUNDARY_POSITIONS)
    if rng.random() < 0.3:
        return lat, lon
    lat = max(-90.0, min(90.0, lat + rng.gauss(0, 0.02)))
    lon += rng.gauss(0, 0.02) if abs(lat) < 89.9 else rng.uniform(-180, 180)
    return round(lat, 5), round((lon + 180) % 360 - 180, 5)


def _random_event(rng: random.Random) -> dict:
    def sample_user_id() -> int | None:
        return rng.choices([SKEWED_USER_ID, rng.choice(USERS), None], [30, 67, 3])[0]

    # Half-hour steps on a few days produce many timestamp ties, including at DST transitions and month end.
    day_number = rng.choice([0, 12, 13, 14, 31, 32, 33, 34, rng.randint(-30, 48)])
    event_time = timestamp_at(day_number, "00:00") + dt.timedelta(
        minutes=30 * rng.randrange(48), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    partition_date = event_time.date() + dt.timedelta(
        days=rng.choice([0] * 8 + [-1, 1, 2, 3, 25])
    )
    event_time = None if rng.random() < 0.03 else event_time
    position = (
        rng.choice(INVALID_POSITIONS) if rng.random() < 0.1 else _random_position(rng)
    )
    sender = sample_user_id()
    receiver = rng.choice(
        [None, sample_user_id(), *USERS[USERS.index(sender or 0) - 2 :][:5]]
    )
    body = rng.choice(["", "é", None])
    candidate_events = [
        build.message(
            sender, event_time, position, receiver, filed=partition_date, message=body
        ),
        build.subscription(
            sender,
            rng.choice([*CHANNELS, None]),
            event_time,
            position,
            filed=partition_date,
        ),
        build.event("reaction", event_time, position, partition_date),
        build.event(
            rng.choice(["message", "subscription", "Message", "message ", "", None]),
            *(event_time, position, partition_date),
            **{
                "message_from": sender,
                "message_to": sample_user_id(),
                "user": sample_user_id(),
            },
            subscription_channel=rng.choice(CHANNELS),
        ),
        {**build.event("message", event_time, position, partition_date), "event": None},
    ]
    return rng.choices(candidate_events, [66, 18, 8, 7, 1])[0]


def _make_stay_events() -> list[dict]:
    """Build stays near the minimum home duration, a relocation, and two home stays ending on the same day."""
    stays = [
        (1, ALDER, 1, 27),
        (2, ALDER, 1, 28),
        (3, BIRCH, -30, 0),
        (3, ALDER, 2, 40),
        (4, CEDAR, 2, 31),
        (4, BIRCH, 2, 31),
    ]
    return [
        build.message(user_id, timestamp_at(day_number, f"05:{index:02}:07"), position)
        for index, (user_id, position, first_day, last_day) in enumerate(stays)
        for day_number in range(first_day, last_day + 1)
    ]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(1200)] + _make_stay_events()
    events += rng.choices(events, k=60)
    events += [
        {**row, "date": row["date"] + dt.timedelta(days=2)}
        for row in rng.choices(events, k=40)
    ]

    landing_events = rng.choices(events, k=60) + [
        _random_event(rng) for _ in range(100)
    ]
    landing_events += [
        {**row, "date": build.day(rng.choice([12, 60]))}
        for row in rng.choices(landing_events, k=40)
    ]
    overrides = [{}] * len(landing_events) + [{"datetime": text} for text in TIME_TEXTS]
    overrides += [{rng.choice(["message_from", "user"]): text} for text in ID_TEXTS * 2]
    landing_events += [build.message(1, place=ALDER)] * (
        len(overrides) - len(landing_events)
    )
    delivery_ids = rng.sample(range(1000), len(landing_events))
    landing = [
        build.make_delivery(n, row, **fields)
        for n, row, fields in zip(delivery_ids, landing_events, overrides)
    ]

    positions = (_random_position(rng) for _ in range(90))
    city_lines = [
        f"{rng.randrange(90)};Place;{lat:f};{lon:f};UTC" for lat, lon in positions
    ]
    lines = MALFORMED_LINES + [line.replace(".", ",", 1) for line in city_lines]
    return build.write_snapshot(
        output_dir, events, landing=landing, lines=lines, requests=REQUESTS
    )
