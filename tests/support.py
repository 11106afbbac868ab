"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from eventpulse.definitions import load_definition

TIMESTAMP = pa.timestamp("us", tz="UTC")
STRING = pa.string()
_ORDER_FIELDS = [
    ("user_id", STRING),
    ("product_id", STRING),
    ("quantity", pa.int32()),
    ("price", pa.float64()),
    ("status", STRING),
    ("order_ts", TIMESTAMP),
]
_KAFKA_RECORD_FIELDS = [
    ("msg_offset", pa.int64()),
    ("msg_partition", pa.int64()),
    ("broker_ts", TIMESTAMP),
    ("value", STRING),
]
SCHEMAS = {
    "order_messages": _KAFKA_RECORD_FIELDS,
    "click_messages": _KAFKA_RECORD_FIELDS,
    "error_messages": _KAFKA_RECORD_FIELDS,
    "order_events": [("order_id", STRING), *_ORDER_FIELDS],
    "click_events": [
        *((name, STRING) for name in ("click_id", "user_id", "url", "device_type")),
        ("click_ts", TIMESTAMP),
    ],
    "error_events": [
        *(
            (name, STRING)
            for name in ("error_id", "service_name", "error_message", "severity")
        ),
        ("error_ts", TIMESTAMP),
    ],
    "order_changes": [
        ("change_seq", pa.int64()),
        ("order_id", STRING),
        ("op", STRING),
        ("changed_at", TIMESTAMP),
        ("row_before", pa.struct(_ORDER_FIELDS)),
        ("row_after", pa.struct(_ORDER_FIELDS)),
    ],
    "service_incidents": [
        ("incident_id", pa.int64()),
        ("service_name", STRING),
        ("started_at", TIMESTAMP),
        ("ended_at", TIMESTAMP),
    ],
    "service_requests": [
        ("instance_id", pa.int64()),
        ("minute_start", TIMESTAMP),
        ("service_name", STRING),
        ("requests", pa.int64()),
    ],
}


def utc_time(time_of_day: str, day: int = 10) -> datetime:
    """Return a UTC datetime on the given day of March 2025, e.g. ``utc_time("00:01:30")``."""
    return datetime.fromisoformat(f"2025-03-{day:02}T{time_of_day}").replace(tzinfo=UTC)


def order(ts: datetime | None, **changes) -> dict:
    defaults = {
        "order_id": "ORD-1",
        "user_id": "ann",
        "product_id": "pen",
        "status": "CREATED",
    }
    return {**defaults, "quantity": 1, "price": 10.0, "order_ts": ts, **changes}


def click(ts: datetime | None, **changes) -> dict:
    defaults = {
        "click_id": "CLK-1",
        "user_id": "ann",
        "url": "/page/home",
        "device_type": "mobile",
    }
    return {**defaults, "click_ts": ts, **changes}


def error(ts: datetime | None, **changes) -> dict:
    defaults = {"error_id": "ERR-1", "service_name": "till", "error_message": "down"}
    return {**defaults, "severity": "FATAL", "error_ts": ts, **changes}


def make_change(
    seq: int, op: str, row_after: dict | None, order_id: str = "ORD-1"
) -> dict:
    return {
        "change_seq": seq,
        "order_id": order_id,
        "op": op,
        "changed_at": utc_time("00:00") + timedelta(seconds=seq),
        "row_after": row_after,
    }


def serialize_event(event: dict) -> str:
    """Serialize an event to the producer's JSON format."""
    fields = {name.replace("_ts", "_time"): value for name, value in event.items()}
    return json.dumps(fields, default=lambda ts: ts.replace(tzinfo=None).isoformat())


class DataFolder:
    """A directory of initially empty Parquet tables. Each write appends one file."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._numbers = itertools.count()
        for table in SCHEMAS:
            self.add(table, [])

    def add(self, table: str, rows: Iterable[dict]) -> None:
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))
        # Streams ignore hidden files, so writing then renaming prevents partial reads.
        pq.write_table(arrow_table, table_dir / ".incoming")
        (table_dir / ".incoming").rename(
            table_dir / f"part-{next(self._numbers):05}.parquet"
        )

    def send(self, event_type: str, *events: dict | str | None) -> None:
        """Append events or raw payloads to the topic for ``event_type`` (order, click or error)."""
        records = [
            {
                "msg_offset": next(self._numbers),
                "msg_partition": 0,
                "broker_ts": utc_time("00:00"),
                "value": serialize_event(event) if isinstance(event, dict) else event,
            }
            for event in events
        ]
        self.add(f"{event_type}_messages", records)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    utc_fields = [
        (f.name, TIMESTAMP if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as sorted tuples."""
    selected = df.select(*columns) if columns else df
    return sort_null_safe(tuple(row.values()) for row in records(selected))


def sort_null_safe(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples that may contain nulls."""
    return sorted(tuples, key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` and return its result."""
    return run_sql(load_definition(name), data_dir)


def assert_results_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual.cast(expected.schema)), _sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"


def pair_rows_by_key(
    df: DataFrame, expected: pa.Table, *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair actual and expected rows one-to-one on ``key_columns``."""
    expected_by_key = {
        tuple(row[name] for name in key_columns): row for row in expected.to_pylist()
    }
    pairs = [
        (row, expected_by_key.pop(tuple(row[name] for name in key_columns)))
        for row in records(df)
    ]
    assert not expected_by_key
    return pairs


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_null_safe(tuple(row.values()) for row in table.to_pylist())


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
