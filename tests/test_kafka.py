"""Tests for the Kafka broker, using a fake data source with the connector's options and schema."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventpulse.plans.maintenance.publish import publish_events
from eventpulse.session import register_pickle_by_value
from eventpulse.sources import brokers
from eventpulse.sources.tables import ALERTS
from eventpulse.streaming.alerts import start_alerts
from eventpulse.streaming.runner import StreamRunner
from tests.support import utc_time, error, order, rows

register_pickle_by_value(__name__)


class FakeKafkaDataSource(DataSource):
    """Stores each topic as newline-delimited files under the ``kafka.bootstrap.servers`` path."""

    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        return FakeKafkaReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, iterator):
        self.topic.mkdir(exist_ok=True)
        lines = "".join(f"{row.value}\n" for row in iterator)
        (self.topic / uuid.uuid4().hex).write_bytes(lines.encode())
        return WriterCommitMessage()


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        values = b"".join(
            file.read_bytes() for file in self.topic.iterdir()
        ).splitlines()
        records = [
            (None, value, 0, offset, datetime.now(UTC))
            for offset, value in enumerate(values)
        ]
        return iter(records[start["next"] :]), {"next": len(values)}


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(brokers, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    return brokers.KafkaBroker(spark, str(tmp_path), start=brokers.EARLIEST)


def test_published_error_triggers_alert(spark, folder, warehouse, broker):
    folder.add("order_events", [order(utc_time("01:00"))])
    folder.add(
        "error_events",
        [error(utc_time("01:00"), error_message="é\n"), error(None, severity="")],
    )
    publish_events(spark, folder.path, broker)
    StreamRunner(broker, warehouse).run(start_alerts)
    assert rows(warehouse.read(ALERTS), "description", "alert_timestamp") == [
        ("Fatal error in service: till - é\n", utc_time("01:00"))
    ]
