"""Deployment settings for the message source, warehouse and checkpoints."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import SparkSession

from eventpulse.session import LOCAL_DISK_CONF
from eventpulse.sources.brokers import (
    EARLIEST,
    LATEST,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from eventpulse.sources.warehouse import ICEBERG, Warehouse

# Maps storage credential environment variables to their Hadoop config keys.
_CREDENTIAL_CONF_BY_ENV_VAR = {
    "AWS_ACCESS_KEY_ID": "spark.hadoop.fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "spark.hadoop.fs.s3a.secret.key",
    "AWS_SESSION_TOKEN": "spark.hadoop.fs.s3a.session.token",
}


@dataclass(frozen=True)
class Settings:
    """One deployment. ``settings.example.toml`` explains each field."""

    warehouse: str | None = None
    namespace: str = "shop"
    checkpoint_root: str | None = None
    local_disk: bool = False
    catalog: str | None = None
    catalog_options: Mapping[str, str] = field(default_factory=dict)
    storage_endpoint: str | None = None

    kafka_servers: str | None = None
    topic_folder: str | None = None
    start: str | None = None
    broker_options: Mapping[str, str] = field(default_factory=dict)

    interval: str = "10 seconds"
    state_partitions: int | None = None
    spark_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in (None, EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}."
            )
        if self.kafka_servers and self.topic_folder:
            raise ValueError("Set kafka_servers or topic_folder, not both.")
        if self.catalog and not self.warehouse:
            raise ValueError("A catalog needs a warehouse location.")

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        """Load a TOML file, rejecting unknown keys so typos don't fall back to defaults."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**values)

    def spark_conf(self, environment: Mapping[str, str] = os.environ) -> dict[str, str]:
        """Build the Spark catalog and storage config, with credentials from ``environment``."""
        conf = {
            key: environment[name]
            for name, key in _CREDENTIAL_CONF_BY_ENV_VAR.items()
            if name in environment
        }
        catalog_conf = {"warehouse": self.warehouse}
        if self.storage_endpoint:
            conf["spark.hadoop.fs.s3a.endpoint"] = self.storage_endpoint
            conf["spark.hadoop.fs.s3a.path.style.access"] = "true"
            catalog_conf |= {
                "s3.endpoint": self.storage_endpoint,
                "s3.path-style-access": "true",
            }
        if self.catalog:
            prefix = f"spark.sql.catalog.{self.catalog}"
            conf[prefix] = "org.apache.iceberg.spark.SparkCatalog"
            conf["spark.sql.extensions"] = (
                "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"
            )
            for option, value in {**catalog_conf, **self.catalog_options}.items():
                conf[f"{prefix}.{option}"] = value
        if self.local_disk:
            conf |= LOCAL_DISK_CONF
        return conf | dict(self.spark_options)

    def open_warehouse(
        self, spark: SparkSession, namespace: str | None = None
    ) -> Warehouse:
        """Open a namespace's warehouse, using Iceberg if a catalog is set and Parquet otherwise."""
        if not self.warehouse:
            raise ValueError("Set warehouse to the folder that holds the tables.")
        namespace = namespace or self.namespace
        checkpoint_root = self.checkpoint_root or f"{self.warehouse}/_checkpoints"
        return Warehouse(
            spark,
            f"{self.catalog}.{namespace}" if self.catalog else namespace,
            location=f"{self.warehouse}/{namespace}",
            checkpoint_root=f"{checkpoint_root}/{namespace}",
            provider=ICEBERG if self.catalog else "parquet",
        )

    def open_broker(self, spark: SparkSession) -> Broker:
        """Create the broker. ``start`` defaults to latest for Kafka and earliest for a folder."""
        if self.kafka_servers:
            return KafkaBroker(
                spark, self.kafka_servers, self.start or LATEST, self.broker_options
            )
        if self.topic_folder:
            start = self.start or EARLIEST
            return FolderBroker(spark, self.topic_folder, start, self.broker_options)
        raise ValueError("Set kafka_servers or topic_folder.")
