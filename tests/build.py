"""Builders for test input rows. All cities, users and messages are synthetic."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonemarts.functions.geo import EARTH_RADIUS_KM

DEGREES_PER_KM = math.degrees(1 / EARTH_RADIUS_KM)

# Birch and Cedar share a latitude, and their ids sort differently as strings and as numbers.
ALDER = (-35.0, 138.5)
BIRCH = (-25.25, 143.47)
CEDAR = (-25.25, 143.53)
DATELINE = (-16.5, 179.999)
NORTHCAP = (89.5, 10.0)
MIDWAY = (-25.25, 143.5)
CITIES = [
    ("10", "Cedar", "-25,25", "143,53", "Australia/Brisbane"),
    ("9", "Birch", "-25,25", "143,47", "Australia/Lord_Howe"),
    ("1", "Alder", "-35", "138,5", "Australia/Adelaide"),
    ("4", "Dateline", "-16,5", "179,999", "Pacific/Chatham"),
    ("70000", "Nørth Cap's", "89,5", "10", "America/St_Johns"),
]

_ID_FIELDS = ("message_from", "message_to", "user", "subscription_channel")


def _log_fields(id_type: pa.DataType, time_type: pa.DataType) -> list[tuple]:
    event_fields = [*((name, id_type) for name in _ID_FIELDS), ("datetime", time_type)]
    return [
        ("event", pa.struct([*event_fields, ("message", pa.string())])),
        ("event_type", pa.string()),
        ("lat", pa.float64()),
        ("lon", pa.float64()),
        ("date", pa.date32()),
    ]


_FIELDS = {
    "geo_events": _log_fields(pa.int64(), pa.timestamp("us")),
    "landing_events": [
        ("delivery_id", pa.int64()),
        ("arrived_at", pa.timestamp("us")),
        *_log_fields(pa.string(), pa.string()),
    ],
    "cities": [
        (name, pa.string()) for name in ("id", "city", "lat", "lng", "timezone")
    ],
    "place_lines": [("line_no", pa.int64()), ("line", pa.string())],
    "run_requests": [
        ("request_id", pa.int64()),
        ("run_date", pa.string()),
        ("depth", pa.string()),
    ],
}


def day(day_number: int) -> dt.date:
    """Return the given day of March 2022, with rollover: 0 is 28 February and 32 is 1 April."""
    return dt.date(2022, 2, 28) + dt.timedelta(days=day_number)


def timestamp_at(day_number: int, time_of_day: str = "12:00") -> dt.datetime:
    return dt.datetime.combine(day(day_number), dt.time.fromisoformat(time_of_day))


def north_of(place: tuple[float, float], km: float) -> tuple[float, float]:
    return place[0] + km * DEGREES_PER_KM, place[1]


def event(kind, time=timestamp_at(1), place=(None, None), filed=None, **fields) -> dict:
    """Build an event log row. ``filed`` sets the ``date`` column and defaults to the event date."""
    return {
        "event": {"datetime": time, **fields},
        "event_type": kind,
        "lat": place[0],
        "lon": place[1],
        "date": filed or (time.date() if time else day(1)),
    }


def message(
    sender, time=timestamp_at(1), place=(None, None), to=None, **kwargs
) -> dict:
    return event("message", time, place, message_from=sender, message_to=to, **kwargs)


def subscription(
    user, channel, time=timestamp_at(1), place=(None, None), **kwargs
) -> dict:
    return event(
        "subscription", time, place, user=user, subscription_channel=channel, **kwargs
    )


def make_conversation(user_a: int, user_b: int) -> list[dict]:
    """Build one message in each direction so that the two users count as contacts."""
    return [message(user_a, to=user_b), message(user_b, to=user_a)]


def make_delivery(delivery_id: int, row: dict, arrived=None, **overrides) -> dict:
    """Convert a log row to a ``landing_events`` row, applying ``overrides`` to its event fields."""
    fields = row["event"] and {
        k: v if v is None else str(v) for k, v in row["event"].items()
    }
    arrived = arrived or dt.datetime.combine(row["date"], dt.time(23))
    return {
        **row,
        "event": fields and fields | overrides,
        "delivery_id": delivery_id,
        "arrived_at": arrived,
    }


def write_table(path: Path, name: str, rows: Iterable) -> None:
    schema = pa.schema(_FIELDS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_snapshot(
    folder: Path, log=(), cities=CITIES, landing=(), lines=(), requests=()
) -> str:
    tables = {
        "geo_events": log,
        "cities": cities,
        "landing_events": landing,
        "place_lines": enumerate(lines, start=1),
        "run_requests": [(i, *request) for i, request in enumerate(requests, start=1)],
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
