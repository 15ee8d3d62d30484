"""Generate a small edge-case export. All people, devices and malformed lines are synthetic."""

import json
import math
import random

from stridelake.functions.times import DAY_MS, HOUR_MS, LAST_CALENDAR_MS
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Source

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MIDNIGHT = 19_800 * DAY_MS

# Typical owners, edge-case keys, chained households, a multi-device account, a default serial.
_LINKS = [
    *((f"p{i}@x.example", f"sn-{i}") for i in range(8)),
    ("", ""),
    ("иван@x.example", "ñ-1"),
    ("padded@x.example ", " sn-padded"),
    *(
        (f"chain{i}@x.example", f"chain-{i + step}")
        for i in range(6)
        for step in (0, 1)
    ),
    *(("showroom@x.example", f"sn-{i}") for i in range(5, 17)),
    *((f"stock{i}@x.example", "0000") for i in range(14)),
    ("showroom@x.example", "0000"),
]

_SESSION_STARTS = [
    *(MIDNIGHT + day * DAY_MS + 9 * HOUR_MS for day in range(6)),
    MIDNIGHT - 3_000,
    MIDNIGHT + HOUR_MS - 3_000,
    MIDNIGHT + 65_000,
    -3_000,
    LAST_CALENDAR_MS - 3_000,
    LONG_MIN,
    LONG_MAX - 9_000,
]

_BLANK_LINES = ["", " \t"]
_MALFORMED_LINES = [
    "[]",
    "7",
    "null",
    "upload failed",
    '{"a":',
    "{} {}",
    '{"a":1} x',
    '"{}"',
]
_EDGE_CASE_OBJECTS = [
    "{}",
    ' {"Email": "a", "X": 1} ',
    '{"extra":{"x":[1,"2"]},"on":true,"":null}',
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "  ",
    "n/a",
    True,
    [1],
    {"value": 1},
    "007",
    "1.5",
    2**31,
    2**63,
    "NaN",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for the six export tables, keyed by table name."""
    rng = random.Random(seed)
    customers = _generate_customers(rng, _LINKS)
    phone_rows, device_rows = _generate_readings(rng)
    new_customers = (
        _generate_customers(rng, [*_LINKS[::2], ("late@x.example", "sn-late")])
        + customers[::5]
    )
    new_phone_rows, new_device_rows = _generate_readings(rng)
    return {
        "customer_landing": customers,
        "accelerometer_landing": phone_rows,
        "step_trainer_landing": device_rows,
        "customer_lines": _lines(rng, CUSTOMER, new_customers),
        "accelerometer_lines": _lines(
            rng, ACCELEROMETER, new_phone_rows[::3] + phone_rows[::9]
        ),
        "step_trainer_lines": _lines(
            rng, STEP_TRAINER, new_device_rows[::3] + device_rows[::9]
        ),
    }


def _perturb_key(rng: random.Random, key: str) -> str | None:
    return rng.choices([key, key.upper(), f"{key} ", None], [30, 8, 1, 1])[0]


def _generate_customers(
    rng: random.Random, links: list[tuple[str, str]]
) -> list[tuple]:
    dates = [None, 0, -1, MIDNIGHT, MIDNIGHT + 3 * DAY_MS, LONG_MIN, LONG_MAX]
    names = [None, "", 'A "B"\tC\n', "Ünï 🙂", "￿", "\\"]
    birthdays = [
        None,
        "",
        "1950-01-01",
        "2009-99-99",
        "1899-01-01",
        "01/02/1970",
        "1980-01-01\n",
    ]
    rows = []
    for email, serial in links:
        for _ in range(rng.choice([1, 2, 3])):
            contact_fields = (
                rng.choice(names),
                _perturb_key(rng, email),
                rng.choice([None, "555"]),
            )
            string_fields = (
                *contact_fields,
                rng.choice(birthdays),
                _perturb_key(rng, serial),
            )
            record = (*string_fields, *rng.choices(dates, k=5))
            rows += [record] * rng.choice([1, 1, 2])
    return [*rows, (None,) * 10, (None, None, None, None, "sn-lost", *[1] * 5)]


def _generate_readings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    unregistered_links = [
        ("p1@x.example", "sn-new"),
        ("late@x.example", "sn-late"),
        ("nobody", "sn-lost"),
    ]
    phone_rows = [(None,) * 5, ("p0@x.example", 5, 1e200, 0.0, 0.0)]
    device_rows = [(None,) * 3]
    for email, serial in [*_LINKS[:-8], *_LINKS[:4], *_LINKS[-2:], *unregistered_links]:
        start = rng.choice(_SESSION_STARTS)
        clock_offset = rng.choice([0, 0, 0, 0, 0, 100, 150, 700])
        is_stuck = rng.random() < 0.2
        has_phone = rng.random() < 0.9
        for sample in range(31):
            timestamp, wave = start + 300 * sample, math.sin(sample)
            for _ in range(rng.choice([1, 1, 1, 2]) * has_phone):
                axes = [
                    _random_axis_value(rng, mean) for mean in (0, wave / 2, 9.8 + wave)
                ]
                reading = (_perturb_key(rng, email), _maybe_null(rng, timestamp), *axes)
                phone_rows += [reading] * rng.choice([1, 1, 1, 2])
            for _ in range(rng.choice([1, 1, 1, 2])):
                distances = [int(300 - 150 * wave), 250, -1, 8190, None]
                (distance,) = rng.choices(distances, [30, 1, 1, 1, 1])
                device_timestamp = _maybe_null(
                    rng, min(timestamp + clock_offset, LONG_MAX)
                )
                device_rows.append(
                    (
                        device_timestamp,
                        _perturb_key(rng, serial),
                        400 if is_stuck else distance,
                    )
                )
    return phone_rows, device_rows


def _random_axis_value(rng: random.Random, mean: float) -> float | None:
    if rng.random() < 0.05:
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0, 39.0])
    return rng.gauss(mean, 0.3)


def _maybe_null(rng: random.Random, timestamp: int) -> int | None:
    return None if rng.random() < 0.02 else timestamp


def _lines(rng: random.Random, source: Source, records: list[tuple]) -> list[tuple]:
    lines = [
        *_BLANK_LINES,
        *_MALFORMED_LINES,
        *_EDGE_CASE_OBJECTS,
        json.dumps({source.json_keys[0]: None}),
    ]
    for record in records:
        entries = [
            (key, _maybe_stringify(rng, value))
            for key, value in zip(source.json_keys, record)
        ]
        sampled_entries = rng.sample(entries, len(entries) - (rng.random() < 0.05))
        lines.append(json.dumps(dict(sampled_entries), ensure_ascii=rng.random() < 0.5))
    rng.shuffle(lines)
    landing_times = [
        MIDNIGHT + 9 * HOUR_MS,
        MIDNIGHT + 2 * DAY_MS,
        -1,
        LONG_MIN,
        LONG_MAX,
    ]
    return [
        (
            f"{source.name}/landing/{i // 40}.json",
            i % 40 + 1,
            rng.choice(landing_times),
            line,
        )
        for i, line in enumerate(lines)
    ]


def _maybe_stringify(rng: random.Random, value: object) -> object:
    if rng.random() < 0.04 or (isinstance(value, float) and not math.isfinite(value)):
        return rng.choice(_EDGE_CASE_VALUES)
    return str(value) if value is not None and rng.random() < 0.1 else value
