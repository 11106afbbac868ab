"""Audit the raw topics for what the streams don't report: schema drift, offset gaps and load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, floor_time
from eventpulse.functions.columns import sum_or_zero
from eventpulse.operators.joins import union_all
from eventpulse.operators.ordered import position_block, with_next_row
from eventpulse.sources.recorded import EventStore, read_records
from eventpulse.sources.topics import JSON_OPTIONS, TOPICS

# Maps Spark variant type names to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def profile_message_fields(records: DataFrame) -> DataFrame:
    """Count messages by ``topic``, top-level key and JSON type, with first and last arrival times.

    A value that isn't a JSON object counts as ``unreadable``, with a null field. ``expected``
    indicates whether the topic's schema accepts the key with that type.
    """
    entries = F.map_entries(F.from_json("value", "MAP<STRING, VARIANT>", JSON_OPTIONS))
    null_placeholder = F.array(F.lit(None).cast("STRUCT<key: STRING, value: VARIANT>"))
    return (
        records.select(
            "topic", "broker_ts", F.inline(F.coalesce(entries, null_placeholder))
        )
        .withColumn(
            "variant_type", F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
        )
        .groupBy("topic", F.col("key").alias("field"), _json_type().alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("expected", _is_expected_field())
    )


def _json_type() -> Column:
    json_type = F.when(F.isnull("key"), "unreadable")
    for variant_type, name in _JSON_TYPES.items():
        json_type = json_type.when(F.col("variant_type").startswith(variant_type), name)
    return json_type.otherwise("number")


def _is_expected_field() -> Column:
    expected_fields = [
        f"{topic.name} {json_type} {name}"
        for topic in TOPICS
        for name, data_type in topic.message_fields.items()
        for json_type in ("null", "string" if data_type == "STRING" else "number")
    ]
    return F.concat_ws(" ", "topic", "json_type", "field").isin(expected_fields)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two records of a ``topic`` partition."""
    partition_keys = ["topic", "msg_partition"]
    position_columns = ["msg_offset", "broker_ts"]
    offset = F.col("msg_offset")
    next_offset = F.col("next.msg_offset")
    block = position_block("msg_offset")
    return (
        with_next_row(
            records.select(*partition_keys, *position_columns),
            partition_keys,
            ["msg_offset"],
            block,
            position_columns,
        )
        .filter(next_offset - offset > 1)
        .select(
            *partition_keys,
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - offset - 1).alias("missing"),
            F.col("broker_ts").alias("before_ts"),
            F.col("next.broker_ts").alias("after_ts"),
        )
    )


def compute_input_rates(records: DataFrame) -> DataFrame:
    """Compute message count, bytes and the busiest partition's share, per ``topic`` and minute."""
    message_count = F.sum("records")
    busiest_partition = F.min_by(
        "msg_partition", F.struct(-F.col("records"), "msg_partition")
    )
    return (
        records.withColumn("minute_start", floor_time("broker_ts", MINUTE))
        .groupBy("topic", "minute_start", "msg_partition")
        .agg(
            F.count("*").alias("records"), F.sum(F.octet_length("value")).alias("bytes")
        )
        .groupBy("topic", "minute_start")
        .agg(
            message_count.alias("messages"),
            (message_count / MINUTE.seconds).alias("per_second"),
            sum_or_zero("bytes").alias("value_bytes"),
            F.count("*").alias("active_partitions"),
            busiest_partition.alias("busiest_partition"),
            (F.max("records") / message_count).alias("busiest_share"),
        )
    )


def message_schema_drift(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the keys and value types in raw messages, flagging those that don't match the schema.

    The streams ignore unknown keys and read mismatched types as null, which hides producer changes.
    """
    return profile_message_fields(_read_all_records(spark, data))


def offset_gap_audit(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the offset ranges of lost records, which the streams silently skip to keep running."""
    return find_offset_gaps(_read_all_records(spark, data))


def topic_input_rates(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report input rate, volume and partition skew per topic and minute, for sizing the streams."""
    return compute_input_rates(_read_all_records(spark, data))


def _read_all_records(spark: SparkSession, data: EventStore) -> DataFrame:
    return union_all(
        read_records(spark, data, topic).withColumn("topic", F.lit(topic.name))
        for topic in TOPICS
    )
