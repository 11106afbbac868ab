"""The three event topics and their JSON message format."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.clock import format_iso, parse_iso
from eventpulse.functions.money import is_finite, order_total

POSITION_KEYS = ("msg_partition", "msg_offset")

# Without this option, the string "NaN" would be parsed as a valid price.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


@dataclass(frozen=True, eq=False)
class Topic:
    """An event type with its message schema and derived columns."""

    event: str
    payload: Mapping[str, str]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def stream(self) -> str:
        """The stream name used in reports, such as ``orders``."""
        return f"{self.event}s"

    @property
    def name(self) -> str:
        """The topic name on the broker."""
        return f"{self.stream}_topic"

    @property
    def id_column(self) -> str:
        """The column that holds the producer-assigned event ID."""
        return f"{self.event}_id"

    @property
    def time_field(self) -> str:
        """The JSON field that holds the event time as a string."""
        return f"{self.event}_time"

    @property
    def time_column(self) -> str:
        """The column that holds the event time as a timestamp."""
        return f"{self.event}_ts"

    @property
    def message_fields(self) -> dict[str, str]:
        """The field names and types of a JSON message."""
        return {**self.payload, self.time_field: "STRING"}

    @property
    def event_columns(self) -> dict[str, str]:
        """The column names and types of a decoded event."""
        return {**self.payload, self.time_column: "TIMESTAMP"}

    def with_derived(self, events: DataFrame) -> DataFrame:
        """Add the derived columns to decoded events."""
        return events.withColumns(
            {name: build_expr() for name, build_expr in self.derived.items()}
        )


# Payload schemas of the messages sent by the shop's producers, excluding the event time.
ORDERS = Topic(
    "order",
    {
        "order_id": "STRING",
        "user_id": "STRING",
        "product_id": "STRING",
        "quantity": "INT",
        "price": "DOUBLE",
        "status": "STRING",
    },
    derived={"order_total": order_total},
)
CLICKS = Topic(
    "click",
    {
        "click_id": "STRING",
        "user_id": "STRING",
        "url": "STRING",
        "device_type": "STRING",
    },
)
ERRORS = Topic(
    "error",
    {
        "error_id": "STRING",
        "service_name": "STRING",
        "error_message": "STRING",
        "severity": "STRING",
    },
)
TOPICS = (ORDERS, CLICKS, ERRORS)


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def decode(
    records: DataFrame, topic: Topic, only: Sequence[str] | None = None
) -> DataFrame:
    """Parse each record's JSON ``value`` into additional typed columns, in batch or streaming.

    No record is dropped: a malformed message yields all nulls, while a missing or mistyped field
    nulls only that column. ``only`` limits parsing to the event time and the given fields.
    """
    payload = (
        topic.payload if only is None else {name: topic.payload[name] for name in only}
    )
    schema = to_ddl_schema({**payload, topic.time_field: "STRING"})
    # Exploding a single-element array parses each string once. With a plain projection, Catalyst
    # would duplicate the parse expression in every pushed-down filter.
    parsed = records.select(
        "*", F.inline(F.array(F.from_json("value", schema, JSON_OPTIONS)))
    )
    events = parsed.withColumn(
        topic.time_column, F.explode(F.array(parse_iso(topic.time_field)))
    )
    return topic.with_derived(events) if only is None else events


def may_contain(substring: str) -> Column:
    """Return a raw-message prefilter that is false only if ``substring`` is definitely absent."""
    value = F.col("value")
    return value.contains(substring) | value.contains("\\u00")


def encode(events: DataFrame, topic: Topic) -> DataFrame:
    """Serialize each event to a single-line JSON ``value`` that round-trips via :func:`decode`."""
    fields = [
        (
            F.when(is_finite(name), F.col(name)).alias(name)
            if data_type == "DOUBLE"
            else name
        )
        for name, data_type in topic.payload.items()
    ]
    message = F.struct(*fields, format_iso(topic.time_column).alias(topic.time_field))
    return events.select(F.to_json(message).alias("value"))
