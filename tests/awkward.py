"""Small random tables covering edge cases that rarely occur in realistic data.

Timestamps fall on a coarse grid, or one microsecond off it, so ties and exact boundaries are
common. The data is skewed toward one user, product, service and order. All content, including the
malformed messages, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import DataFolder, utc_time, serialize_event

USERS = ["guest"] * 6 + ["ann", "Ann", "ann ", "", "bob", "cy", "Ｚ", "😀", None]
PRODUCTS = ["pen"] * 4 + ["ink", "pad", "map", "mug", "cap", "", "Ｚ", "😀", None]
PRICES = [10.0] * 12 + [
    10.125,
    2.5,
    2.49,
    40.0,
    40.01,
    1234.5,
    0.0,
    -0.75,
    -0.125,
    None,
]
STATUSES = [
    "CREATED",
    "CREATED",
    "SHIPPED",
    "CANCELLED",
    " cancelled ",
    "straße",
    "",
    None,
]
URLS = [
    "/page/home",
    "/page/home?from=letter",
    "/page/home#x?from=nowhere",
    "/page/search?q=red pen&from=banner&from=second",
    "/page/search/?faq=1&q=茶%20+#top",
    "/page/search?q=&q=ink",
    "/page/product/pen/",
    "/page/product/a",
    "/page/product/b?ref=1#top",
    "/page/product/b#x?y",
    "/page/cart",
    "/page/cart/?step=2",
    "/page/checkout",
    "/page/Cart",
    " /page/home",
    "",
    None,
]
DEVICES = ["mobile", " MOBILE", "desktop", "Ärmel", " ", None]
SERVICES = ["till"] * 4 + ["mail", "mail", "Till", "", None]
SEVERITIES = ["FATAL"] * 4 + ["ERROR", "WARN", "fatal", "FATAL ", None]
MESSAGES = [
    "slot 12 full",
    " SLOT\t7  full",
    'É "q" \\ 3\n\tat line 4',
    "Ｚ",
    "😀",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "ping",
    "null",
    "42",
    "[]",
    "{}",
    '[{"a": 1}]',
    '{"order_id": "x',
]
HALF_HOUR = timedelta(minutes=30)
OUTLIER_TIMESTAMPS = [
    datetime(2000, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 45, 5, tzinfo=UTC),
]


def write_edge_case_data(folder: DataFolder, seed: int) -> str:
    """Populate every table in ``folder`` and return its path."""
    rng = random.Random(seed)
    for event_type, make_event in (
        ("order", _random_order),
        ("click", _random_click),
        ("error", _random_error),
    ):
        batch_events = [
            make_event(rng, _random_batch_timestamp(rng)) for _ in range(1500)
        ]
        batch_events += [make_event(rng, ts) for ts in OUTLIER_TIMESTAMPS] + [
            dict.fromkeys(batch_events[0])
        ]
        folder.add(f"{event_type}_events", _with_duplicates(rng, batch_events))
        stream_events = [
            make_event(rng, _random_stream_timestamp(rng))
            for _ in range(60 if event_type == "order" else 300)
        ]
        folder.add(
            f"{event_type}_messages",
            _to_kafka_records(rng, _with_duplicates(rng, stream_events)),
        )
    folder.add(
        "order_changes",
        _with_duplicates(rng, [_random_change(rng, n) for n in range(400)]),
    )
    folder.add("service_incidents", [_random_incident(rng, n) for n in range(30)])
    folder.add(
        "service_requests", _with_duplicates(rng, [_report(rng, n) for n in range(900)])
    )
    return folder.path


def _random_batch_timestamp(rng: random.Random) -> datetime | None:
    """Return None or a timestamp near one of the week's midnights, with a burst before the last."""
    if rng.random() < 0.03:
        return None
    if rng.random() < 0.15:
        return utc_time("23:54", 9) + timedelta(seconds=10 * rng.randrange(14))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    day = rng.randrange(4, 11)
    half_minutes = rng.randrange(-150, 1 if day == 10 else 90)
    return utc_time("00:00", day) + timedelta(seconds=30 * half_minutes) + jitter


def _random_stream_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.03:
        return None
    minutes = 2 * rng.randrange(181)
    return utc_time("00:00") + timedelta(
        minutes=minutes, seconds=rng.choice([0, 0, 0, 30])
    )


def _random_id(rng: random.Random, prefix: str, cardinality: int = 300) -> str | None:
    return None if rng.random() < 0.05 else f"{prefix}-{rng.randrange(cardinality)}"


def _random_order(rng: random.Random, ts: datetime | None) -> dict:
    has_non_finite_price = ts is not None and ts.day in (5, 6) and rng.random() < 0.02
    return {
        "order_id": _random_id(rng, "ORD"),
        "user_id": rng.choice(USERS),
        "product_id": rng.choice(PRODUCTS),
        "quantity": rng.choice([1, 1, 1, 2, 5, -1, None]),
        "price": rng.choice([math.nan, math.inf] if has_non_finite_price else PRICES),
        "status": rng.choice(STATUSES),
        "order_ts": ts,
    }


def _random_click(rng: random.Random, ts: datetime | None) -> dict:
    return {
        "click_id": _random_id(rng, "CLK", 40),
        "user_id": rng.choice(USERS),
        "url": rng.choice(URLS),
        "device_type": rng.choice(DEVICES),
        "click_ts": ts,
    }


def _random_error(rng: random.Random, ts: datetime | None) -> dict:
    return {
        "error_id": _random_id(rng, "ERR"),
        "service_name": rng.choice(SERVICES),
        "error_message": rng.choice(MESSAGES),
        "severity": rng.choice(SEVERITIES),
        "error_ts": ts,
    }


def _with_duplicates(rng: random.Random, events: list[dict]) -> list[dict]:
    all_events = events + rng.sample(events, len(events) // 10)
    rng.shuffle(all_events)
    return all_events


def _to_kafka_records(rng: random.Random, events: list[dict]) -> list[dict]:
    messages = [
        (list(event.values())[-1] or utc_time("01:00"), _random_payload(rng, event))
        for event in events
    ]
    messages += [(utc_time("02:00"), value) for value in MALFORMED_PAYLOADS]
    offsets = [65_500, 0, 3_000_000_000]
    records = []
    for ts, value in messages:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 5, 200_000])
        lag = timedelta(seconds=rng.choice([0, 0, 0, 0, -30, 30, 120, 150, 240, 3600]))
        records.append(
            {
                "msg_offset": offsets[partition],
                "msg_partition": partition,
                "broker_ts": ts + lag,
                "value": value,
            }
        )
    return records


def _random_payload(rng: random.Random, event: dict) -> str:
    schema_drift = [
        {"extra": {"severity": "FATAL"}},
        {"tags": [1], "gift": True},
        {"quantity": 2.0},
    ]
    schema_drift += [{"price": "1.5"}, {"user_id": 7}, {"USER_ID": "shout"}]
    payload = serialize_event({**event, **rng.choice([{}] * 20 + schema_drift)})
    return payload + rng.choice([""] * 20 + ['{"a": 1}'])


def _random_change(rng: random.Random, index: int) -> dict:
    op = rng.choice("ccuuuuudr")
    row_after = _random_order(
        rng, rng.choice([None, *(utc_time(f"0{hour}:30", 8) for hour in range(8))])
    )
    return {
        # Sequence numbers form dense runs separated by large gaps, as in a database log.
        "change_seq": index // 40 * 10**9 + index,
        "order_id": (
            "ORD-1" if rng.random() < 0.35 else f"ORD-{rng.randrange(270, 330)}"
        ),
        "op": op,
        "changed_at": utc_time("12:00", 8)
        + HALF_HOUR * (index // 40 * 9 + rng.randrange(-5, 1)),
        "row_after": None if op == "d" or rng.random() < 0.05 else row_after,
    }


def _random_incident(rng: random.Random, incident_id: int) -> dict:
    started_at = utc_time("23:00", rng.randrange(3, 10)) + timedelta(
        seconds=30 * rng.randrange(150)
    )
    duration_secs = rng.choice([-60, 0, 20, 300, 630, 1800, 1800, 90_000, None])
    return {
        "incident_id": incident_id,
        "service_name": rng.choice([*SERVICES, "idle"]),
        "started_at": started_at,
        "ended_at": (
            None
            if duration_secs is None
            else started_at + timedelta(seconds=duration_secs)
        ),
    }


def _report(rng: random.Random, instance_id: int) -> dict:
    return {
        "instance_id": instance_id,
        "minute_start": utc_time("23:00", rng.randrange(3, 10))
        + timedelta(minutes=rng.randrange(90)),
        "service_name": rng.choice([*SERVICES, " TILL"]),
        "requests": rng.choice([1, 7, 300, 0, -5, None]),
    }
