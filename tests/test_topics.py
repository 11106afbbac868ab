"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import math
from datetime import UTC, datetime

import pytest

from eventpulse.sources.recorded import read_events, read_records
from eventpulse.sources.topics import ORDERS, TOPICS, decode, encode
from tests.support import (
    assert_results_equal,
    utc_time,
    serialize_event,
    order,
    records,
)


@pytest.fixture
def decode_orders(spark, folder):
    def send_and_decode(*payloads):
        folder.send("order", *payloads)
        orders = decode(read_records(spark, folder.path, ORDERS), ORDERS).orderBy(
            "msg_offset"
        )
        return records(orders.select(*ORDERS.event_columns))

    return send_and_decode


def test_malformed_messages_decode_to_null_rows(decode_orders):
    valid_json = serialize_event(order(utc_time("00:00")))
    payloads = [
        None,
        "",
        "   ",
        "ping",
        "null",
        "42",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:30],
    ]
    assert decode_orders(*payloads) == [dict.fromkeys(ORDERS.event_columns)] * len(
        payloads
    )


def test_type_mismatch_nulls_only_the_affected_field(decode_orders):
    invalid_fields = [
        ("quantity", value) for value in ("3", 2.0, True, 4_000_000_000, {"n": 1}, [1])
    ]
    invalid_fields += [("price", value) for value in ("1.5", "NaN", "", False)]
    actual = decode_orders(
        *(order(utc_time("00:00"), **{name: value}) for name, value in invalid_fields)
    )
    assert actual == [
        order(utc_time("00:00"), **{name: None}) for name, _ in invalid_fields
    ]


def test_decode_matches_keys_exactly_and_parses_only_the_first_object(decode_orders):
    payloads = [
        '{"ORDER_ID": "A", "more": {"order_id": "B"}}',
        ' {"order_id": 7}',
        '{"order_id": " \\u00e9\\n"}{"order_id": "second"}',
    ]
    assert [row["order_id"] for row in decode_orders(*payloads)] == [None, "7", " é\n"]


def test_event_timestamp_parsing(decode_orders):
    expected_by_input = {
        "2025-03-10T01:02:03": utc_time("01:02:03"),
        "2025-03-10 01:02:03.5": utc_time("01:02:03.5"),
        "2025-03-10T01:02:03.000890Z": utc_time("01:02:03.000890"),
        "2025-03-10T01:02:03.123456789": utc_time("01:02:03.123456"),
        "2025-03-10T06:32:03+05:30": utc_time("01:02:03"),
        "2025-03-09T20:02:03-0500": utc_time("01:02:03"),
        "2025-03-10T01:02": utc_time("01:02"),
        "2025-03-10T03:02+02": utc_time("01:02"),
        "2025-03-09T02:30:00": utc_time("02:30", 9),
        **dict.fromkeys(
            ["2025-02-30T01:02:03", "2025-03-10T25:00:00", "10/03/2025 01:20"]
        ),
        **dict.fromkeys(["2025", "12:30", "now", "", 1741570000123]),
    }
    actual = decode_orders(
        *({"order_time": raw_time} for raw_time in expected_by_input)
    )
    assert (
        dict(zip(expected_by_input, (row["order_ts"] for row in actual)))
        == expected_by_input
    )


@pytest.mark.parametrize("topic", TOPICS, ids=lambda topic: topic.stream)
def test_encode_decode_round_trip(spark, sample, topic):
    events = read_events(spark, sample, topic)
    assert_results_equal(
        decode(encode(events, topic), topic).select(*events.columns), events.toArrow()
    )


def test_encode_formats_timestamps_and_omits_non_finite_prices(spark, folder):
    events = [
        {"order_ts": utc_time("05:06:07.000890", 4), "price": math.nan},
        {"order_ts": utc_time("02:30", 9), "price": -math.inf},
        {"order_ts": datetime(1969, 12, 31, 23, 59, 59, 500000, UTC), "price": 1.5},
        {},
    ]
    folder.add("order_events", events)
    encoded_rows = records(encode(read_events(spark, folder.path, ORDERS), ORDERS))
    assert [row["value"] for row in encoded_rows] == [
        '{"order_time":"2025-03-04T05:06:07.000890"}',
        '{"order_time":"2025-03-09T02:30:00"}',
        '{"price":1.5,"order_time":"1969-12-31T23:59:59.500000"}',
        "{}",
    ]
